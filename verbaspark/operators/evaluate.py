"""Exact ROC AUC as a distributed job.

AUC is the Mann-Whitney statistic: the chance that a random positive row
scores higher than a random negative one, ties counting half.  Rows are first
reduced to one row per distinct score (a partial + final aggregate).  The
distinct scores are cut into range buckets at approximate quantiles, so the
buckets are balanced whatever the score distribution; within a bucket a
window sums the negatives below each score.  Each bucket then reduces to three
numbers (positives, negatives, wins within the bucket), and only those rows
-- one per bucket -- reach the driver, which adds the wins across buckets
(positives of a bucket beat every negative of the buckets below it).  No task
holds more than one bucket of distinct scores, and the result is exact
whatever the buckets are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUC_BUCKETS = 64  # at least
SCORES_PER_BUCKET = 1_000_000
AUC_SCHEMA = T.StructType([T.StructField("auc", T.DoubleType()), T.StructField("n_pos", T.LongType()),
                           T.StructField("n_neg", T.LongType())])


def auc_value(df: DataFrame, score: str | Column, label: str | Column,
              buckets: int = AUC_BUCKETS) -> tuple[float | None, int, int]:
    """(auc, n_pos, n_neg); auc is None unless both classes occur.

    There are ``buckets`` buckets, or more if one would hold over SCORES_PER_BUCKET
    distinct scores.  ``label`` must be 1 for positives and 0 for negatives; other rows and
    rows with a null score are ignored.
    """
    score_c = F.col(score) if isinstance(score, str) else score
    label_c = F.col(label) if isinstance(label, str) else label
    rows = (df.select(score_c.cast("double").alias("s"), label_c.cast("int").alias("y"))
            .where(F.col("s").isNotNull() & F.col("y").isin(0, 1)))
    per_score = rows.groupBy("s").agg(F.sum(F.col("y")).cast("long").alias("pos"),
                                      F.sum(1 - F.col("y")).cast("long").alias("neg")).persist()
    try:
        buckets = max(buckets, per_score.count() // SCORES_PER_BUCKET)
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(per_score.approxQuantile("s", probs, 1.0 / (4 * buckets))))
        if cuts:
            bucketed = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="s", outputCol="b",
                                  handleInvalid="keep").transform(per_score)
        else:
            bucketed = per_score.withColumn("b", F.lit(0.0))
        below = F.coalesce(F.sum("neg").over(
            Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        per_bucket = (bucketed.withColumn("w", F.col("pos") * (below + 0.5 * F.col("neg")))
                      .groupBy("b").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                                        F.sum("w").alias("w"))
                      .collect())
    finally:
        per_score.unpersist()
    wins, neg_before, n_pos, n_neg = 0.0, 0, 0, 0
    for r in sorted(per_bucket, key=lambda r: r.b):
        wins += r.w + r.pos * neg_before
        neg_before += r.neg
        n_pos += r.pos
        n_neg += r.neg
    auc = wins / (n_pos * n_neg) if n_pos and n_neg else None
    return auc, n_pos, n_neg


def roc_auc(df: DataFrame, score: str | Column, label: str | Column, buckets: int = AUC_BUCKETS) -> DataFrame:
    """One row (auc, n_pos, n_neg); auc is null unless both classes occur."""
    return df.sparkSession.createDataFrame([auc_value(df, score, label, buckets)], AUC_SCHEMA)
