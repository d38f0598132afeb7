"""Sensor-signal jobs: validation, features, classifiers and profiling.

A reading is *valid* when x, y and z are present and finite and its class is
0 or 1.  Training and test parts come from a hash of ``signal_id`` (70/30), so
they are repeatable and independent of partitioning.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbaspark.functions.hashing import train_part, unit_hash
from verbaspark.operators.classify import compare_models, probability_of_one
from verbaspark.operators.evaluate import auc_value
from verbaspark.plans import sql_fragments as _q
from verbaspark.plans.common import table
from verbaspark.session import work_dir

AXES = ("x", "y", "z")
TRAIN_FRACTION = 0.7
SEED = 100
THRESHOLDS = range(5, 100, 5)  # percent
FOLDS, DEPTHS = 3, (3, 5, 7)  # of the model selection
WEEK, FIRST_MONDAY = 7 * 86400, 4 * 86400  # in seconds; 5 January 1970 was a Monday

STATUS_VALID = "valid"
CLASS_COUNT_SQL = "SELECT class, count(class) AS class_count FROM signals GROUP BY class"


def _finite(c: Column) -> Column:
    return F.abs(c) < F.lit(float("inf"))


def signal_status(df: DataFrame) -> Column:
    """The first failing check: missing_value, non_finite, bad_class, else valid."""
    missing = F.lit(False)
    for c in (*AXES, "class"):
        missing = missing | F.col(c).isNull()
    non_finite = F.lit(False)
    for c in AXES:
        non_finite = non_finite | ~_finite(F.col(c))
    return (F.when(missing, F.lit("missing_value"))
            .when(non_finite, F.lit("non_finite"))
            .when(~F.col("class").isin(0, 1), F.lit("bad_class"))
            .otherwise(F.lit(STATUS_VALID)))


def valid_signals(signals: DataFrame) -> DataFrame:
    return signals.where(signal_status(signals) == STATUS_VALID)


def labelled_points(signals: DataFrame) -> DataFrame:
    """Valid readings with a ``features`` vector, a double ``label`` and a ``train`` flag."""
    valid = valid_signals(signals)
    assembled = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(valid)
    return (assembled.withColumn("label", F.col("class").cast("double"))
            .withColumn("train", train_part(F.col("signal_id"), TRAIN_FRACTION)))


def models(which: tuple[str, ...] = ("logistic_regression", "decision_tree", "gradient_boosted_trees")):
    all_models = {
        "logistic_regression": LogisticRegression(maxIter=10, regParam=0.0, standardization=True,
                                                  fitIntercept=True),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=SEED),
        "gradient_boosted_trees": GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, seed=SEED),
    }
    return {k: all_models[k] for k in which}


def classify_signals(spark: SparkSession, signals: DataFrame, which: tuple[str, ...]) -> DataFrame:
    points = labelled_points(signals).select("signal_id", "features", "label", "train")
    return compare_models(spark, points.where("train"), points.where("not train"), models(which))


def write_validation(signals: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows and quarantined rows (with reason) to separate tables.

    Returns the per-status counts, read back from what was written.
    """
    judged = signals.withColumn("status", signal_status(signals))
    judged.where(F.col("status") == STATUS_VALID).drop("status").write.mode("overwrite").parquet(f"{out_dir}/valid")
    judged.where(F.col("status") != STATUS_VALID).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = signals.sparkSession
    valid = spark.read.parquet(f"{out_dir}/valid").select("signal_id", F.lit(STATUS_VALID).alias("status"))
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").select("signal_id", "status")
    return valid.unionByName(quarantined)


# -- registered jobs ---------------------------------------------------------

def signal_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression, a depth-5 tree and boosted trees compared by held-out AUC.

    Before training it writes the per-class counts of the input and sets
    invalid readings aside in a quarantine table.
    """
    signals = table(spark, folder, "signals")
    out = work_dir(spark, "signal_classification")
    signals.groupBy("class").count().write.mode("overwrite").parquet(f"{out}/class_counts")
    judged = signals.withColumn("status", signal_status(signals))
    # only the failing rows are set aside; valid rows go straight to training
    judged.where(F.col("status") != STATUS_VALID).write.mode("overwrite").parquet(f"{out}/quarantine")
    judged.groupBy("status").count().write.mode("overwrite").parquet(f"{out}/status_counts")
    return classify_signals(spark, signals, ("logistic_regression", "decision_tree", "gradient_boosted_trees"))


def signals_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return classify_signals(spark, table(spark, folder, "signals"), ("logistic_regression",))


def signals_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return classify_signals(spark, table(spark, folder, "signals"), ("decision_tree",))


def signals_gradient_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return classify_signals(spark, table(spark, folder, "signals"), ("gradient_boosted_trees",))


def signals_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """(signal_id, status) for every reading; valid and quarantined rows are written apart."""
    signals = table(spark, folder, "signals")
    out = work_dir(spark, "signals_validate_quarantine")
    judged = write_validation(signals, out)
    judged.groupBy("status").count().write.mode("overwrite").parquet(f"{out}/status_counts")
    return judged


def signals_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    valid = valid_signals(table(spark, folder, "signals"))
    return valid.select("signal_id", F.array(*[F.col(a) for a in AXES]).alias("features"),
                        F.col("class").alias("label"))


def signals_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """How well each raw axis alone ranks valid readings by class (no split)."""
    valid = valid_signals(table(spark, folder, "signals")).select(*AXES, "class")
    valid = valid.persist()
    try:
        rows = [(axis, *auc_value(valid, axis, "class")) for axis in AXES]
    finally:
        valid.unpersist()
    return spark.createDataFrame(rows, "feature string, auc double, n_pos bigint, n_neg bigint")


def signals_approx_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per class and axis with mergeable quantile sketches.

    The axes are unpivoted so one aggregation covers all six groups; each
    group's sketch is built per partition and merged, so memory stays bounded
    by ``accuracy`` (rank error at most n / accuracy) whatever the group size.
    """
    valid = valid_signals(table(spark, folder, "signals"))
    long = valid.select("class", F.explode(F.array(*[
        F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in AXES])).alias("p"))
    q = F.percentile_approx("p.v", [0.25, 0.5, 0.75], accuracy)
    agg = long.groupBy("class", F.col("p.axis").alias("axis")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("class", "axis", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def signals_class_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Per class value (null its own group), the count of non-null class values, via SQL."""
    table(spark, folder, "signals").createOrReplaceTempView("signals")
    return spark.sql(CLASS_COUNT_SQL)


def signals_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Error counts of the logistic regression on held-out readings at thresholds of 5 to 95 percent.

    Readings are first counted by how many thresholds their probability reaches, so
    only a few rows are left to add up.
    """
    points = labelled_points(table(spark, folder, "signals")).select("features", "label", "train")
    model = models(("logistic_regression",))["logistic_regression"].fit(points.where("train"))
    reached = F.size(F.filter(F.array(*[F.lit(t / 100) for t in THRESHOLDS]), lambda t: probability_of_one() >= t))
    counts = (model.transform(points.where("not train")).groupBy(reached.alias("reached"), F.col("label").cast("int").alias("class"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = F.posexplode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("place", "threshold_pct")
    judged = counts.select("reached", "class", "n", grid).withColumn("said", (F.col("reached") > F.col("place")).cast("int"))
    total = lambda said, real: F.sum(F.when((F.col("said") == said) & (F.col("class") == real), F.col("n")).otherwise(0))
    errors = judged.groupBy("threshold_pct").agg(total(1, 1).alias("tp"), total(1, 0).alias("fp"),
                                                 total(0, 0).alias("tn"), total(0, 1).alias("fn"))
    rated = errors.select("*", F.try_divide("tp", F.expr("tp + fp")).alias("precision"), F.try_divide("tp", F.expr("tp + fn")).alias("recall"),
                          F.try_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")).alias("f1"))
    first = F.row_number().over(Window.orderBy(F.col("f1").desc_nulls_last(), "threshold_pct"))  # one row per threshold
    return rated.withColumn("best", (first == 1) & F.col("f1").isNotNull())


def signals_weekly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's readings scored by a model trained on what had been recorded and received before it.

    Weeks start on Monday, 00:00 UTC.  Weeks before which not both classes had arrived are left out.
    """
    week = lambda time: F.floor((F.unix_seconds(time) - FIRST_MONDAY) / WEEK)
    seen = F.when(F.col("received_at").isNotNull(), F.greatest(week(F.col("recorded_at")), week(F.col("received_at"))))
    points = (labelled_points(table(spark, folder, "signals"))
              .select("features", "label", week(F.col("recorded_at")).alias("week"), seen.alias("seen")).persist())
    try:
        tests = {r.week: r["count"] for r in points.where("week IS NOT NULL").groupBy("week").count().collect()}
        arrived = points.where("seen IS NOT NULL").groupBy("seen", "label").count().collect()  # two rows per week
        rows = []
        for start, n_test in sorted(tests.items()):
            before = [r for r in arrived if r.seen < start]
            if len({r.label for r in before}) == 2:
                model = models(("logistic_regression",))["logistic_regression"].fit(points.where(F.col("seen") < start))
                auc, _, _ = auc_value(model.transform(points.where(F.col("week") == start)), probability_of_one(), "label")
                rows.append((start, sum(r["count"] for r in before), n_test, auc))
    finally:
        points.unpersist()
    found = spark.createDataFrame(rows, "week long, n_train long, n_test long, auc double")
    day = F.date_from_unix_date(((F.col("week") * WEEK + FIRST_MONDAY) / 86400).cast("int"))
    return found.select(day.alias("week_start"), "n_train", "n_test", "auc")


def signals_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Two clusters of readings by their axes alone; the class is not looked at."""
    signals = table(spark, folder, "signals")
    usable = reduce(and_, [_finite(F.col(axis)) & ~F.isnan(axis) for axis in AXES])
    points = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(signals.where(usable)).select("signal_id", "features")
    model = KMeans(k=2, seed=SEED, maxIter=50).fit(points)
    return model.transform(points).select("signal_id", F.col("prediction").alias("cluster"))


def signals_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Tree models of several depths cross-validated on sensors not seen in training.

    All readings of a sensor share a fold.  The candidate with the highest mean AUC is
    refitted on all valid readings and saved.
    """
    fold = F.floor(FOLDS * unit_hash(F.col("sensor_id"), "fold")).cast("int")
    points = labelled_points(table(spark, folder, "signals")).select("features", "label", fold.alias("fold")).persist()
    trees = models(("decision_tree", "gradient_boosted_trees"))
    candidates = {(name, depth): tree.copy({tree.maxDepth: depth}) for name, tree in trees.items() for depth in DEPTHS}
    try:
        sizes = {r.fold: r["count"] for r in points.where("fold IS NOT NULL").groupBy("fold").count().collect()}
        rows = []
        for number, n_test in sorted(sizes.items()):
            train, test = points.where(F.col("fold") != number), points.where(F.col("fold") == number)
            for (name, depth), tree in candidates.items():
                auc, _, _ = auc_value(tree.fit(train).transform(test), probability_of_one(), "label")
                rows.append((name, depth, number, auc, sum(sizes.values()) - n_test, n_test))
        total = lambda candidate: sum(r[3] or 0.0 for r in rows if r[:2] == candidate)
        best = max(candidates, key=total)
        candidates[best].fit(points).save(work_dir(spark, "signals_model_selection"))
    finally:
        points.unpersist()
    return spark.createDataFrame([(*r, r[:2] == best) for r in rows],
                                 "model string, depth int, fold int, auc double, n_train long, n_test long, best boolean")


# -- reference SQL (DuckDB) ----------------------------------------------------

SIGNAL_STATUS_SQL = """
SELECT signal_id,
       CASE WHEN x IS NULL OR y IS NULL OR z IS NULL OR class IS NULL THEN 'missing_value'
            WHEN isnan(x) OR isinf(x) OR isnan(y) OR isinf(y) OR isnan(z) OR isinf(z) THEN 'non_finite'
            WHEN class NOT IN (0, 1) THEN 'bad_class'
            ELSE 'valid' END AS status
FROM signals"""

SIGNAL_FEATURES_SQL = f"""
SELECT signal_id, [x, y, z] AS features, class AS label FROM signals WHERE {_q.VALID_SIGNAL}"""

SIGNAL_FEATURE_AUC_SQL = f"""
WITH v AS (SELECT x, y, z, class FROM signals WHERE {_q.VALID_SIGNAL}),
long AS (SELECT 'x' AS feature, x AS val, class FROM v UNION ALL
         SELECT 'y', y, class FROM v UNION ALL SELECT 'z', z, class FROM v),
ranked AS (SELECT feature, class,
                  rank() OVER (PARTITION BY feature ORDER BY val)
                  + (count(*) OVER (PARTITION BY feature, val) - 1) / 2.0 AS r
           FROM long)
SELECT feature,
       (sum(CASE WHEN class = 1 THEN r END) - count_if(class = 1) * (count_if(class = 1) + 1) / 2.0)
         / (count_if(class = 1) * count_if(class = 0)) AS auc,
       count_if(class = 1) AS n_pos, count_if(class = 0) AS n_neg
FROM ranked GROUP BY feature"""
