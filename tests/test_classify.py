"""Classifiers that are fitted on many features."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from verbaspark.operators import classify
from verbaspark.operators.features import fit_hashed_tfidf


def test_training_rows_with_many_features_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(classify, "TASK_BYTES", 8_000)
    rows = spark.range(400).select("id", (F.col("id") % 2).cast("double").alias("label"),
                                   F.transform(F.sequence(F.lit(1), F.lit(6)), lambda k: F.concat(F.lit("w"), F.col("id") * k % 50)).alias("words"))
    train, test = rows.where("id < 300").coalesce(1), rows.where("id >= 300")
    fit = lambda docs: fit_hashed_tfidf(docs, "words")
    with classify.prepared(train, test, None, fit) as (dealt, _, n_train, n_test):
        width = dealt.first().features.size
        assert dealt.rdd.getNumPartitions() == -(-300 * width * 4 // 8_000) > 4
        assert (n_train, n_test, dealt.count()) == (300, 100, 300)
    result = classify.compare_models(spark, train, test, {"forest": RandomForestClassifier(numTrees=3, seed=1)}, fit_features=fit).first()
    assert (result.model, result.n_train, result.n_test) == ("forest", 300, 100) and result.auc > 0.5
