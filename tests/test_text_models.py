"""Classifiers of statements and posts, and the correction of their probabilities."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from verbaspark.operators.classify import calibrated
from verbaspark.operators.sketches import heavy_hitters
from verbaspark.plans.statements import authenticity_auc_intervals, authenticity_classification, labelled_documents, statements_calibrated_scores
from verbaspark.plans.tweets import two_corpus_analysis


def test_authenticity_models_share_one_split(spark):
    folder = data_dir("sf0.01")
    rows = {r.model: r for r in authenticity_classification(spark, folder).collect()}
    assert set(rows) == {"naive_bayes", "random_forest", "gradient_boosted_trees"}
    sizes = {r.train: r["count"] for r in labelled_documents(spark, folder).groupBy("train").count().collect()}
    assert {(r.n_train, r.n_test) for r in rows.values()} == {(sizes[True], sizes[False])}
    assert rows["naive_bayes"].auc >= 0.75


def test_two_corpora_are_told_apart(spark):
    rows = {r.model: r for r in two_corpus_analysis(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {"naive_bayes", "random_forest"}
    assert all(0 <= r.auc <= 1 and r.n_train > 2 * r.n_test > 0 for r in rows.values())


def test_calibration_corrects_overconfident_scores(spark):
    """Made-up scores near 0 and 1 whose true chances are 0.3 and 0.7."""
    draw = random.Random(2)
    made = [(s := draw.random() ** 4 / 2, int(draw.random() < 0.3 + 0.4 * s)) if draw.random() < 0.5
            else (s := 1 - draw.random() ** 4 / 2, int(draw.random() < 0.3 + 0.4 * s)) for _ in range(6000)]
    rows = spark.createDataFrame(made, "score double, label int")
    known, fresh = rows.limit(3000), rows.subtract(rows.limit(3000))
    got = calibrated(known, fresh, "score", "label", "p").orderBy("score").collect()
    assert all(0 <= a.p <= b.p <= 1 for a, b in zip(got, got[1:]))
    error = lambda name: sum((r[name] - r.label) ** 2 for r in got) / len(got)
    assert error("p") < error("score") - 0.02
    assert [r.p for r in calibrated(known.limit(0), fresh.limit(3), "score", "label", "p").collect()] == pytest.approx([r.score for r in fresh.limit(3).collect()])


def test_calibrated_statement_scores(spark):
    rows = statements_calibrated_scores(spark, data_dir("sf0.01")).orderBy("raw_probability").collect()
    assert len(rows) == len({r.statement_id for r in rows}) > 0
    assert all(0 <= a.probability <= b.probability <= 1 for a, b in zip(rows, rows[1:]))


def test_heavy_hitters_within_bounded_memory(spark):
    """Five frequent items among 20,000 rare ones, with room for 512."""
    rare = spark.range(20_000).select(F.lit("g").alias("group"), F.concat(F.lit("r"), "id").alias("item"))
    often = spark.range(5000).select(F.lit("g").alias("group"), F.concat(F.lit("f"), F.col("id") % 5).alias("item"))
    got = {r.item: r.est_count for r in heavy_hitters(rare.union(often).repartition(7), "group", "item", 5, tracked=512).collect()}
    assert set(got) == {f"f{i}" for i in range(5)} and all(abs(n - 1000) <= 25_000 * 3.5 / 512 for n in got.values())


def test_authenticity_intervals(spark):
    rows = authenticity_auc_intervals(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 3 and sum(r.best_share for r in rows) == pytest.approx(1)
    assert all(r.auc_low <= r.auc <= r.auc_high and r.n_pos > 0 < r.n_neg for r in rows)
