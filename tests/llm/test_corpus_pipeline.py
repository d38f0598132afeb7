from collections import Counter

from corpus_pipeline import STAGES, decontamination, line_dedup, near_dedup, quality_rules, run, source_mixing
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed: int, words: int = 60) -> str:
    return " ".join(f"w{seed}x{i * i % 97}" for i in range(words))


def test_documents_keep_their_own_text_beside_a_long_shared_passage(spark):
    shared = "shared passage " * 60
    rows = [(i, f"{shared}\nOwn text {i}" if i % 2 else f"{shared}\n--", f"site{i}", 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r.text for r in line_dedup(spark, docs, "").collect()}
    assert got == {0: f"{shared}\n--"} | {i: f"Own text {i}" for i in range(1, 12, 2)}


def test_one_document_of_each_group_stays(spark):
    """Repeated rows, repeated ids and missing ids included."""
    rows = [(7, text(1)), (7, text(1)), (None, text(1)), (None, text(1)), (3, text(2)), (3, text(3)), (None, text(4)), (None, text(4)), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], SCHEMA)
    got = near_dedup(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(7, text(1)), (3, text(2)), (3, text(3)), (None, text(4)), (8, "")])


def test_only_documents_with_benchmark_passages_go(spark, tmp_path):
    """A clean row stays though another has its id; a row without an id goes like any other."""
    spark.createDataFrame([(1, text(5, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{text(1)} {text(5, 12)}"
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in [(1, leak), (1, text(2)), (None, leak), (None, text(3)), (2, None)]], SCHEMA)
    got = decontamination(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, text(2)), (None, text(3)), (2, None)])


def test_all_stages_over_a_corpus(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [stage for _, stage in STAGES] == [quality_rules, line_dedup, near_dedup, decontamination, source_mixing]
    result = run(spark, folder)
    rows, known = result.collect(), {r.doc_id for r in docs.collect()}
    assert set(docs.columns) <= set(result.columns) and rows and {r.doc_id for r in rows} <= known
    assert all(len(r.text.split()) > 0 for r in rows)
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
