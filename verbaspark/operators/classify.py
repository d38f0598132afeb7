"""Fitting classifiers on one split and comparing them by held-out ROC AUC."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verbaspark.operators.evaluate import auc_value
from verbaspark.session import stored

TASK_BYTES = 64_000_000  # of training features in one partition

AUC_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
])


def probability_of_one(probability: str = "probability") -> Column:
    """The predicted probability of class 1 from a probability vector column."""
    return F.get(vector_to_array(F.col(probability)), 1)


def calibrated(known: DataFrame, rows: DataFrame, score: str, label: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the share of positives among ``known`` rows of about that score, never falling as it rises.

    Fitted by isotonic regression; ``label`` is 0 or 1.  Scores between two known ones are
    interpolated.  With no known row ``out`` is the score itself.
    """
    known = known.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)).persist()
    try:
        if known.isEmpty():
            return rows.withColumn(out, F.col(score))
        model = IsotonicRegression(featuresCol=score, labelCol=label, predictionCol=out).fit(known)
    finally:
        known.unpersist()
    return model.transform(rows)


def fit_and_score(train: DataFrame, test: DataFrame, stages: list) -> tuple[PipelineModel, DataFrame]:
    """Fit feature stages and a model as one pipeline on ``train``; score ``test``."""
    model = Pipeline(stages=stages).fit(train)
    return model, model.transform(test)


def partitions_needed(rows: int, features: int) -> int:
    """Partitions over which ``rows`` must be dealt so that none exceeds TASK_BYTES in a tree learner.

    Tree learners expand every row, however sparse, to a 4-byte number per feature.
    """
    return ceil(rows * features * 4 / TASK_BYTES)


@contextmanager
def prepared(train: DataFrame, test: DataFrame, feature_stages: list | None, fit_features, column: str = "features"):
    """Both parts with features fitted on training rows, cached, and their sizes.

    Training rows with many features in ``column`` are dealt over more partitions.
    """
    raw_train = train.persist()
    try:
        features = None
        if fit_features is not None:
            features = fit_features(raw_train)
        elif feature_stages:
            features = Pipeline(stages=feature_stages).fit(raw_train)
        if features is not None:
            train, test = features.transform(raw_train), features.transform(test)
        train = train.persist()
        test = test.persist()
        n_train, n_test = train.count(), test.count()  # fills the caches from the raw rows
    finally:
        raw_train.unpersist()
    parts = partitions_needed(n_train, train.first()[column].size) if n_train else 0
    if parts > train.rdd.getNumPartitions():
        few, train = train, train.repartition(parts).persist()
        train.count()
        few.unpersist()
    try:
        yield train, test, n_train, n_test
    finally:
        train.unpersist()
        test.unpersist()


def compare_models(spark: SparkSession, train: DataFrame, test: DataFrame,
                   estimators: dict[str, Estimator], label: str = "label",
                   feature_stages: list | None = None, fit_features=None) -> DataFrame:
    """Fit each estimator on ``train`` and report its AUC on ``test``.

    Feature stages are fitted once, on training rows only, and their output is
    cached so that every model reads the same features without recomputing
    the text work.  ``fit_features`` may instead be a function fitting a
    feature model on the training rows.  Returns one row per model:
    (model, auc, n_train, n_test).
    """
    rows = []
    column = next(iter(estimators.values())).getFeaturesCol()
    with prepared(train, test, feature_stages, fit_features, column) as (train, test, n_train, n_test):
        for name, est in estimators.items():
            scored = est.fit(train).transform(test)
            auc, _, _ = auc_value(scored, probability_of_one(), label)
            rows.append((name, auc, n_train, n_test))
    return spark.createDataFrame(rows, AUC_SCHEMA)


def model_scores(train: DataFrame, test: DataFrame, estimators: dict[str, Estimator], key: str, label: str = "label",
                 feature_stages: list | None = None, fit_features=None) -> DataFrame:
    """(key, label, model, score): the probability of class 1 that each model gives each test row, stored."""
    column = next(iter(estimators.values())).getFeaturesCol()
    with prepared(train, test, feature_stages, fit_features, column) as (train, test, _, _):
        scored = [est.fit(train).transform(test).select(key, label, F.lit(name).alias("model"), probability_of_one().alias("score"))
                  for name, est in estimators.items()]
        return stored(reduce(DataFrame.unionByName, scored), "model_scores")
