import random

import numpy as np
from pyspark.sql import functions as F

from verbaspark.llm.minhash import BINS, as_hex, fingerprint, likeness, mixed, shingle_hashes, text_fingerprint


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_shared_shingles(spark):
    draw = random.Random(4)
    rows = []
    for size in (12, 60, 300, 2000, 20_000):
        for kept in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(4):
                first = [f"w{draw.randrange(10**6)}" for _ in range(size)]
                second = first[:int(size * kept)] + [f"w{draw.randrange(10**6)}" for _ in range(size - int(size * kept))]
                a, b = " ".join(first), " ".join(second)
                rows.append((a, b, len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))))
    marks = spark.createDataFrame(rows, "a string, b string, jaccard double").select(
        "jaccard", text_fingerprint("a").alias("a"), text_fingerprint("b").alias("b")).select("jaccard", likeness("a", "b").alias("found"))
    errors = np.array([r.found - r.jaccard for r in marks.collect()])
    assert np.abs(errors).max() < 0.12 and abs(errors.mean()) < 0.01


def test_fingerprint_matches_a_plain_version():
    """Each bin's smallest hash, found without sorting; bins of a dense text need no densification."""
    hashes = shingle_hashes(" ".join(f"w{i}" for i in range(40_000)).encode())
    smallest = {}
    for h in map(int, hashes):
        smallest[h >> 55] = min(h, smallest.get(h >> 55, h))
    assert len(smallest) == BINS
    digits = "".join(f"{int(mixed(np.array([smallest[b] + b], dtype=np.uint64))[0]) & 15:x}" for b in range(BINS))
    assert "".join(f"{int(word):016x}" for word in fingerprint(hashes)) == digits


def test_odd_texts(spark):
    """Null, empty and blank texts are alike and unlike any other; case and spacing don't matter; ties agree."""
    texts = [None, "", " \n\t", "One", "one", "a b c d e f", "A  b\nc d e f ", "b" * 200_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "key long, text string").select("key", text_fingerprint("text").alias("mark"))
    other = rows.select(F.col("key").alias("other"), F.col("mark").alias("mark2"))
    found = {(r.key, r.other): r.found for r in rows.crossJoin(other).select("key", "other", likeness("mark", "mark2").alias("found")).collect()}
    groups = [0, 0, 0, 1, 1, 2, 2, 3]
    assert all(found[a, b] == 1 if groups[a] == groups[b] else found[a, b] < 0.15 for a, b in found)
    digits = {r.key: r.digits for r in rows.select("key", as_hex("mark").alias("digits")).collect()}
    assert {len(d) for d in digits.values()} == {BINS} and digits[0] == "0" * BINS and digits[5] == digits[6]
    assert rows.where("key < 0").select(likeness("mark", "mark")).collect() == []
