"""Exact AUC against a brute-force count over all positive/negative pairs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from verbaspark.operators.evaluate import auc_value


def brute(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg)) if pos and neg else None


def test_hand_worked_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "s double, y int")
    assert auc_value(df, "s", "y") == (0.875, 2, 2)


def test_one_class_gives_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "s double, y int")
    assert auc_value(df, "s", "y") == (None, 2, 0)


def test_many_ties_and_buckets(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 40)), rng.randint(0, 1)) for _ in range(3000)]
    rows += [(None, 1), (0.3, None), (0.2, 2)]  # ignored rows
    df = spark.createDataFrame(rows, "s double, y int")
    auc, n_pos, n_neg = auc_value(df, "s", "y", buckets=16)
    clean = [r for r in rows if r[0] is not None and r[1] in (0, 1)]
    assert abs(auc - brute(clean)) < 1e-12
    assert n_pos + n_neg == len(clean)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5).map(float), st.integers(0, 1)), min_size=2, max_size=60))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "s double, y int")
    auc, _, _ = auc_value(df, "s", "y", buckets=4)
    want = brute(rows)
    assert (auc is None and want is None) or abs(auc - want) < 1e-12
