"""Bootstrap intervals of AUC on made-up scores."""

import math
import random

import pytest

from verbaspark.operators.intervals import auc_intervals


def made_up(spark, n: int, good: float, poor: float):
    draw = random.Random(8)
    rows = []
    for i in range(n):
        label = int(draw.random() < 0.4)
        rows += [(i, float(label), "good", draw.gauss(good * label, 1)), (i, float(label), "poor", draw.gauss(poor * label, 1))]
    return spark.createDataFrame(rows, "id long, label double, model string, score double")


@pytest.mark.parametrize("size", [600, 3000])
def test_intervals_have_the_known_width(spark, size):
    got = {r.model: r for r in auc_intervals(made_up(spark, size, 1.2, 0.2), "id", draws=400).collect()}
    assert got["good"].best_share == 1 and got["poor"].best_share == 0
    for r in got.values():
        a, p, n = r.auc, r.n_pos, r.n_neg
        error = math.sqrt((a * (1 - a) + (p - 1) * (a / (2 - a) - a * a) + (n - 1) * (2 * a * a / (1 + a) - a * a)) / (p * n))
        assert p + n == size and r.auc_low < a < r.auc_high and 3.2 * error < r.auc_high - r.auc_low < 4.7 * error
        true = 0.5 * (1 + math.erf({"good": 1.2, "poor": 0.2}[r.model] / 2))
        assert r.auc_low - error < true < r.auc_high + error


def test_one_class_only_gives_nulls(spark):
    rows = made_up(spark, 20, 1, 1).where("label = 1")
    got = auc_intervals(rows, "id", draws=5).collect()
    assert len(got) == 2 and all(r.auc is r.auc_low is r.auc_high is r.best_share is None and r.n_neg == 0 for r in got)
    assert auc_intervals(rows.limit(0), "id").collect() == []
