import random

import xxhash
from pyspark.sql import functions as F

from verbaspark.llm.components import connected_components
from verbaspark.llm.near_duplicates import links, near_duplicate_documents, near_duplicates
from tests.conftest import data_dir


def simhash(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(marks: dict, distance: int) -> dict:
    """Smallest reachable id by comparing every pair."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if bin(marks[a] ^ marks[b]).count("1") <= distance and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_documents_match_brute_force(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    marks = {i: simhash(t, 4) for i, t in texts.items()}
    want = components(marks, 4)
    got = near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{m:016x}", want[i]) for i, m in marks.items()}


def test_shingle_hash_is_the_sql_hash(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b ü d")).alias("h")).first()
    assert row.h % 2**64 == xxhash.xxh64_intdigest("a b ü d".encode(), seed=42)


def test_every_link_within_the_distance_is_found(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)]
    marks = {b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 5))) for b in base for _ in range(8)}
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    for distance in (0, 3, 4, 7):
        want = {frozenset((signed(a), signed(b))) for a in marks for b in marks if a != b and bin(a ^ b).count("1") <= distance}
        found = links(spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long"), distance).collect()
        assert {frozenset((r.a, r.b)) for r in found} == want


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(9, i) for i in range(1, 9)] + [(9, 9), (1, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 10)}}


def test_odd_rows(spark, odd_documents):
    got = near_duplicates(odd_documents, 4, 4).collect()
    assert len(got) == odd_documents.count()
    assert {r.component_id for r in got if r.fingerprint == 0} == {2}
    assert near_duplicates(odd_documents.limit(0), 4, 4).collect() == []
