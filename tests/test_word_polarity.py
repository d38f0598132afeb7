"""Spread polarity against the direct solution of its equations."""

import numpy as np
import pytest

from tests.conftest import data_dir
from verbaspark.operators import word_polarity
from verbaspark.operators.word_polarity import spread_polarity
from verbaspark.plans.tweets import tweets_word_polarity


def solved(pairs: set, listed: dict) -> dict:
    posts, words = sorted({p for p, _ in pairs}), sorted({w for _, w in pairs})
    holds = np.zeros((len(posts), len(words)))
    for p, w in pairs:
        holds[posts.index(p), words.index(w)] = 1
    means = 0.85 * (holds / holds.sum(axis=0)).T @ (holds / holds.sum(axis=1, keepdims=True))
    given = np.zeros(len(words))
    for i, w in enumerate(words):
        if w in listed:
            means[i], given[i] = 0, listed[w]
    return dict(zip(words, np.linalg.solve(np.eye(len(words)) - means, given)))


@pytest.mark.parametrize("seed", [1, 2])
def test_equations_are_solved(spark, seed):
    rng = np.random.default_rng(seed)
    pairs = {(int(p), f"w{int(w)}") for p, w in zip(rng.integers(0, 60, 400), rng.zipf(1.4, 400) % 50)} | {(p, "common") for p in range(60)}
    listed = {"w1": 0.8, "w7": -0.9, "w9": 0.3, "unseen": 1.0}
    rows = spread_polarity(spark.createDataFrame(sorted(pairs), "post long, word string"),
                           spark.createDataFrame(list(listed.items()), "word string, polarity double")).collect()
    want = solved(pairs, listed)
    assert {r.word: r.polarity for r in rows} == pytest.approx(want, abs=2e-5) and len(rows) == len(want)
    assert all(r.listed == (r.word in listed) and r.posts == sum(w == r.word for _, w in pairs) for r in rows)


def test_more_words_than_are_sent_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(word_polarity, "WORDS_SENT", 1)
    pairs = {(p, w) for p in range(6) for w in ("good", f"w{p % 3}", f"w{p % 2}")}
    rows = spread_polarity(spark.createDataFrame(sorted(pairs), "post long, word string"), spark.createDataFrame([("good", 0.5)], "word string, polarity double"))
    assert {r.word: r.polarity for r in rows.collect()} == pytest.approx(solved(pairs, {"good": 0.5}), abs=2e-5)


def test_no_posts_and_no_unlisted_words(spark):
    pairs = spark.createDataFrame([(1, "good")], "post long, word string")
    listed = spark.createDataFrame([("good", 0.5)], "word string, polarity double")
    assert [tuple(r) for r in spread_polarity(pairs, listed).collect()] == [("good", True, 1, 0.5)]
    assert spread_polarity(pairs.limit(0), listed).collect() == []


def test_words_of_posts(spark):
    rows = tweets_word_polarity(spark, data_dir("odd")).collect()
    assert rows and len({r.word for r in rows}) == len(rows)
    assert all(abs(r.polarity) <= (1 if r.listed else 0.85) and r.posts > 0 for r in rows)
