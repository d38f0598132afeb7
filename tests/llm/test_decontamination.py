import hashlib
import re

from verbaspark.llm.decontamination import contaminated_documents, contamination
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list, items: list, size: int = 10) -> list:
    runs = [(str(i), split(t)[s:s + size]) for i, t in items if i is not None and split(t)
            for s in range(max(1, len(split(t)) - size + 1))]
    out = []
    for doc_id, text in docs:
        found = split(text)
        hits = [(item, s, len(run)) for item, run in runs for s in range(len(found)) if found[s:s + len(run)] == run]
        out.append((doc_id, len(found), len({s + k for _, s, n in hits for k in range(n)}), sorted({h[0] for h in hits})))
    return sorted(out, key=str)


def test_documents_match_brute_force(spark):
    folder = data_dir("sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(i, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
            for i, n, hit, found in brute_force(docs, items)]
    assert sorted((tuple(r)[:6] for r in contaminated_documents(spark, folder).collect()), key=str) == want


def test_odd_rows_short_items_and_overlaps(spark, odd_documents):
    items = [(1, "one short LINE"), (10, "no id on this row"), (2, "b a b"), (2, "É x"), (None, "plain words"), (3, None), (4, "!"),
             (5, " ".join(f"word{i}" for i in range(40, 60)))]
    extra = spark.createDataFrame([(20, "a b a b a b", "en", "a", 0), (21, "É x é x", "en", "a", 0)], odd_documents.schema)
    docs = odd_documents.union(extra)
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == brute_force(rows, items)
    assert all(set(r["items"]) <= set(r.near_items) for r in got.collect())


def test_proximity_match_tolerates_an_inserted_word(spark):
    docs = spark.createDataFrame([(1, "quick brown very fox"), (2, "quick and then so much later brown fox")], "doc_id long, text string")
    got = {r.doc_id: r for r in contamination(docs, spark.createDataFrame([(7, "quick brown fox")], "item_id long, text string")).collect()}
    assert (got[1].n_hit, got[1].near_items) == (0, ["7"]) and got[2].near_items == []


def test_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(odd_documents.limit(0), items).collect() == []
    assert {r.n_hit for r in contamination(odd_documents, items).collect()} == {0}
