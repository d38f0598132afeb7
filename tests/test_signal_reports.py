"""Threshold report, weekly backtest and clusters of sensor readings."""

import math

from tests.conftest import data_dir
from verbaspark.plans.common import table
from verbaspark.plans.signals import signals_clusters, signals_model_selection, signals_threshold_report, signals_weekly_backtest


def test_threshold_report_adds_up(spark):
    rows = sorted(signals_threshold_report(spark, data_dir("sf0.01")).collect(), key=lambda r: r.threshold_pct)
    assert [r.threshold_pct for r in rows] == list(range(5, 100, 5))
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))
    assert [r.threshold_pct for r in rows if r.best] == [max(rows, key=lambda r: (r.f1, -r.threshold_pct)).threshold_pct]
    middle = rows[9]
    assert (middle.tp + middle.tn) / (middle.tp + middle.tn + middle.fp + middle.fn) >= 0.8


def test_backtest_trains_on_what_had_arrived_in_any_time_zone(spark):
    rows = {str(r.week_start): r for r in signals_weekly_backtest(spark, data_dir("sf0.001")).collect()}
    valid = table(spark, data_dir("sf0.001"), "signals").where(
        "abs(x) < double('inf') AND abs(y) < double('inf') AND abs(z) < double('inf') AND class IN (0, 1)")
    week = sorted(rows)[len(rows) // 2]
    start = f"timestamp'{week} 00:00:00+00:00'"
    assert rows[week].n_train == valid.where(f"recorded_at < {start} AND received_at < {start}").count()
    assert rows[week].n_test == valid.where(f"recorded_at >= {start} AND recorded_at < {start} + INTERVAL 7 DAYS").count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = {str(r.week_start): r for r in signals_weekly_backtest(spark, data_dir("sf0.001")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {w: (r.n_train, r.n_test) for w, r in elsewhere.items()} == {w: (r.n_train, r.n_test) for w, r in rows.items()}


def test_clusters_are_near_their_means(spark):
    found = signals_clusters(spark, data_dir("sf0.01")).join(table(spark, data_dir("sf0.01"), "signals"), "signal_id")
    rows = [(r.cluster, (r.x, r.y, r.z)) for r in found.select("cluster", "x", "y", "z").collect()]
    mean = lambda points: [sum(p) / len(points) for p in zip(*points)]
    means = [mean([p for c, p in rows if c == cluster]) for cluster in (0, 1)]
    centre = mean([p for _, p in rows])
    inside = sum(math.dist(p, means[c]) ** 2 for c, p in rows)
    assert inside <= 0.7 * sum(math.dist(p, centre) ** 2 for _, p in rows)
    near = sum(math.dist(p, means[c]) <= math.dist(p, means[1 - c]) for c, p in rows)
    assert near >= 0.99 * len(rows) and {c for c, _ in rows} == {0, 1}


def test_model_selection_judges_on_unseen_sensors(spark):
    rows = signals_model_selection(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 18 and len({(r.model, r.depth, r.fold) for r in rows}) == 18
    assert len({r.n_train + r.n_test for r in rows}) == 1
    means = {}
    for r in rows:
        means[r.model, r.depth] = means.get((r.model, r.depth), 0) + r.auc / 3
    best = {(r.model, r.depth) for r in rows if r.best}
    assert len(best) == 1 and sum(r.best for r in rows) == 3
    assert means[best.pop()] >= max(0.9, max(means.values()) - 1e-9)
