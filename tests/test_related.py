"""Related documents against comparing every pair."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from verbaspark.operators import related
from verbaspark.operators.related import related_documents


def every_pair(docs: list, hours: int = 24, k: int = 5, min_doc_freq: int = 3) -> dict:
    found = Counter(t for _, _, words in docs for t in set(words))
    idf = {t: math.log((len(docs) + 1) / (n + 1)) if n >= min_doc_freq else 0.0 for t, n in found.items()}
    vectors = {}
    for key, at, words in docs:
        vector = {t: n * idf[t] for t, n in Counter(words).items() if idf[t] > 0}
        vectors[key] = at, vector, math.sqrt(sum(w * w for w in vector.values()))
    best = {}
    for a, (at, x, length) in vectors.items():
        near = [(-round(sum(w * y[t] for t, w in x.items() if t in y) / length / other, 6), b) for b, (then, y, other) in vectors.items()
                if a != b and length and other and abs(at - then) <= dt.timedelta(hours=hours)]
        best[a] = [(b, -s) for s, b in sorted(near) if s < 0][:k]
    return best


def by_document(rows: list) -> dict:
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r[0], []).append((r.related_id, r.similarity))
        assert len(got[r[0]]) == r["rank"]
    return got


def test_dense_periods_copies_and_ties(spark):
    """Many documents at the same time, copies among them, one exactly a day away and one a second further."""
    start = dt.datetime(2026, 9, 1, 12)
    docs = [(i, start, [f"w{i % 7}", f"v{i % 5}", f"u{i % 11}", "common"] * (1 + i % 3)) for i in range(80)]
    docs += [(100, start + dt.timedelta(days=1), docs[0][2]), (101, start + dt.timedelta(days=1, seconds=1), docs[0][2]), (102, start, ["common"]), (103, start, ["once"])]
    table = spark.createDataFrame(docs, "id long, at timestamp, words array<string>")
    want = {a: partners for a, partners in every_pair(docs).items() if partners}
    for rare in (1, 12):
        assert by_document(related_documents(table, "id", "at", "words", rare_words=rare).collect()) == want
    assert related_documents(table.limit(0), "id", "at", "words").collect() == []


def test_what_a_task_returns_grows_with_the_documents_and_not_with_their_pairs(spark):
    start = dt.datetime(2026, 9, 1, 12)
    docs = [(i, start + dt.timedelta(hours=i % 40), [f"w{i % 7}", f"v{i % 5}", f"u{i % 11}", "common"]) for i in range(300)]
    table = spark.createDataFrame(docs, "id long, at timestamp, words array<string>")
    assert by_document(related_documents(table, "id", "at", "words", block=40).collect()) == every_pair(docs)
    words = related.weighted_words(table, "id", "at", "words", 3).withColumn("own", F.lit(0)).withColumn("first", F.lit(0))
    assert related.compare_blocks(words.toArrow(), 10**12, 5, 1).num_rows == 5 * len(docs)
