import pytest
from pyspark.sql import functions as F

from verbaspark.llm.mixing import leaf_budgets, mix

NONE = {}


def budgets(spark, leaves, total, weights=NONE, epochs=1):
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    return {r.source: r.budget for r in leaf_budgets(df, total, weights, max_epochs=epochs).collect()}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = [("d1", "en", "a", 10), ("d1", "en", "b", 500), ("d1", "de", "c", 500), ("d2", "en", "e", 500), ("d2", None, None, 500)]
    got = budgets(spark, leaves, 400)
    assert got == pytest.approx({"a": 10, "b": 90, "c": 100, "e": 100, None: 100})
    short = [("d1", "en", "a", 10), ("d1", "de", "c", 20), ("d2", "en", "e", 500), ("d2", "en", "f", 500)]
    assert budgets(spark, short, 400) == pytest.approx({"a": 10, "c": 20, "e": 185, "f": 185})


def test_weights_epochs_and_full_supply(spark):
    leaves = [("d1", "en", "a", 100), ("d1", "de", "b", 100)]
    assert budgets(spark, leaves, 120, {"lang": {"en": 3}}) == pytest.approx({"a": 90, "b": 30})
    assert budgets(spark, leaves, 240, {"lang": {"en": 5}}, epochs=2) == pytest.approx({"a": 200, "b": 40})
    assert budgets(spark, leaves, 900) == pytest.approx({"a": 100, "b": 100})


def test_leaves_meet_their_budgets_with_prefixes_of_epochs(spark):
    rows = [(i, "w " * (1 + i % 5), "d", "en", "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    mixed = mix(docs, total_share=1.2, seed=3).withColumn("n", F.size(F.split(F.trim("text"), " ")))
    total = sum(1 + i % 5 for i in range(3000))
    for source in ("big", "small"):
        got = mixed.where(F.col("source") == source)
        assert 0 <= got.agg(F.sum("n")).first()[0] - 0.6 * total <= 5
        assert got.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    small = {r.epoch: r["count"] for r in mixed.where("source = 'small'").groupBy("epoch").count().collect()}
    assert small[0] == 1000 and 700 < small[1] < 900 and len(small) == 2
    again = mix(docs.repartition(7), total_share=1.2, seed=3)
    assert sorted(map(tuple, again.select("doc_id", "epoch").collect())) == sorted(map(tuple, mixed.select("doc_id", "epoch").collect()))


def test_odd_rows(spark, odd_documents):
    docs = odd_documents.withColumn("domain", F.lit("d"))
    got = mix(docs, total_share=4.0, max_epochs=1)
    assert got.columns == [*docs.columns, "epoch"] and got.count() == docs.count()
    assert mix(docs.limit(0)).collect() == []
