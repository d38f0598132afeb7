"""Confidence intervals of ROC AUC by a Poisson bootstrap.

A bootstrap draws as many test rows as there are, with replacement, many times over.  For
large tests the number of times a row is drawn follows a Poisson distribution, whatever
happens to other rows (Chamandy et al., 2012), so every row takes its counts from a hash of
its key and the draw: one pass over the rows serves all draws, and all models see the same ones.
"""

from __future__ import annotations

from math import exp, factorial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.operators.evaluate import auc_value

DRAWS = 1000
BINS = 1024  # of scores per model; rows in one bin count as ties
MOST = 12  # times a row is drawn; more happens once in 10**10


def times_drawn(key: Column, draw: Column) -> Column:
    """How often a draw picks the row: Poisson distributed with mean 1."""
    u = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), key, draw), 11) / F.lit(2.0**53)
    shares = [exp(-1) / factorial(n) for n in range(MOST)]
    return sum((u >= sum(shares[:n + 1])).cast("int") for n in range(MOST))


def binned(scores: DataFrame, model: str) -> DataFrame:
    """One model's rows with ``bin``, rising with the score; each score has its own if there are fewer than BINS rows."""
    rows = scores.where(F.col("model") == model)
    error = 0.0 if rows.count() < BINS else 1 / (4 * BINS)
    cuts = sorted(set(rows.approxQuantile("score", [i / BINS for i in range(BINS + 1)], error)))
    return Bucketizer(splits=[float("-inf"), *(cuts or [0.0]), float("inf")], inputCol="score", outputCol="bin").transform(rows)


def auc_intervals(scores: DataFrame, key: str, label: str = "label", draws: int = DRAWS) -> DataFrame:
    """(model, auc, auc_low, auc_high, best_share, n_pos, n_neg) for each model of ``scores`` (key, label, model, score).

    ``auc`` is exact; 95 % of the draws fall between ``auc_low`` and ``auc_high``, and
    ``best_share`` is the share of draws in which the model ranks best (of equals the
    first by name).  Draws with one class only don't count; if the rows have one
    class only, all these are null.
    """
    spark = scores.sparkSession
    models = sorted(r.model for r in scores.select("model").distinct().collect())
    exact = spark.createDataFrame([(m, *auc_value(scores.where(F.col("model") == m), "score", label)) for m in models],
                                  "model string, auc double, n_pos long, n_neg long")
    per_draw = None
    for model in models:
        drawn = (binned(scores, model).select("model", "bin", label, key, F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
                 .withColumn("n", times_drawn(F.col(key), F.col("draw"))).where("n > 0"))
        bins = drawn.groupBy("model", "draw", "bin").agg(F.sum(F.when(F.col(label) == 1, F.col("n")).otherwise(0)).alias("pos"),
                                                         F.sum(F.when(F.col(label) == 0, F.col("n")).otherwise(0)).alias("neg"))
        per_draw = bins if per_draw is None else per_draw.unionByName(bins)
    if per_draw is None:
        return exact.selectExpr("model", "auc", "auc AS auc_low", "auc AS auc_high", "auc AS best_share", "n_pos", "n_neg")
    below = F.coalesce(F.sum("neg").over(Window.partitionBy("model", "draw").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wins = (per_draw.withColumn("wins", F.col("pos") * (below + F.col("neg") / 2)).groupBy("model", "draw")
            .agg(F.sum("wins").alias("wins"), (F.sum("pos") * F.sum("neg")).alias("pairs")).where("pairs > 0")
            .select("model", "draw", (F.col("wins") / F.col("pairs")).alias("drawn_auc")))
    place = F.row_number().over(Window.partitionBy("draw").orderBy(F.desc("drawn_auc"), "model"))
    spread = wins.withColumn("best", (place == 1).cast("int")).groupBy("model").agg(
        F.percentile("drawn_auc", F.lit(0.025)).alias("auc_low"), F.percentile("drawn_auc", F.lit(0.975)).alias("auc_high"), F.avg("best").alias("best_share"))
    return exact.join(spread, "model", "left").select("model", "auc", "auc_low", "auc_high", "best_share", "n_pos", "n_neg")
