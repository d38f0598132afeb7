"""Learning tests: models beat a floor on the sensor signal and fall to chance on
permuted labels; splits do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from verbaspark.functions.hashing import train_part, unit_hash
from verbaspark.plans import signals
from verbaspark.plans.common import table


def test_signal_models_learn(spark):
    res = {r.model: r for r in signals.signal_classification(spark, data_dir("sf0.01")).collect()}
    assert set(res) == {"logistic_regression", "decision_tree", "gradient_boosted_trees"}
    for r in res.values():
        assert r.auc >= 0.90 and r.n_train > 2 * r.n_test > 0


def test_signal_models_fall_to_chance_on_permuted_labels(spark):
    sig = table(spark, data_dir("sf0.01"), "signals")
    # class is replaced by a hash of the id: a label unrelated to the readings
    shuffled = sig.withColumn("class", F.when(F.col("class").isin(0, 1),
                                              (unit_hash(F.col("signal_id"), "permute") < 0.5).cast("int"))
                              .otherwise(F.col("class")))
    for r in signals.classify_signals(spark, shuffled, ("logistic_regression", "decision_tree")).collect():
        assert 0.40 <= r.auc <= 0.60, r


def test_split_is_unchanged_by_repartitioning(spark):
    sig = table(spark, data_dir("sf0.01"), "signals").select("signal_id")
    a = {r.signal_id for r in sig.where(train_part(F.col("signal_id"), 0.7)).collect()}
    b = {r.signal_id for r in sig.repartition(7).where(train_part(F.col("signal_id"), 0.7)).collect()}
    assert a == b and 0.65 < len(a) / sig.count() < 0.75


@pytest.mark.parametrize("key,salt,expected", [(1, "split", 0.36869733)])
def test_unit_hash_value(spark, key, salt, expected):
    import hashlib
    want = int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32
    got = spark.range(1).select(unit_hash(F.lit(key), salt).alias("u")).first().u
    assert abs(got - want) < 1e-12
