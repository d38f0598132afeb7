"""Streaming jobs over the sensor feed: validation with re-send removal, and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verbaspark.functions.times import utc_day
from verbaspark.operators.classify import probability_of_one
from verbaspark.plans.signals import STATUS_VALID, labelled_points, signal_status
from verbaspark.sources.tables import SIGNALS_SCHEMA
from verbaspark.streaming.common import FILES_PER_BATCH, batch_path, file_stream, run_available

READING = ["sensor_id", "recorded_at", "x", "y", "z", "class"]
SEEN_SCHEMA = T.StructType([f for f in SIGNALS_SCHEMA.fields if f.name in READING]
                           + [T.StructField("batch_id", T.IntegerType()),
                              T.StructField("recorded_day", T.DateType())])


def validate_signals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Drop re-sent readings, then write valid and quarantined rows to separate tables.

    A reading is re-sent when an earlier-received row has the same sensor,
    recorded_at, x, y, z and class (null equals null, NaN equals NaN).  Each
    micro-batch keeps the earliest-received row of every reading it holds,
    then drops readings already recorded in the ``seen`` table by earlier
    batches.  ``seen`` is partitioned by recording day, and a re-send has the
    original's recorded_at, so only the batch's own days are read however
    late a re-send arrives.  Batch outputs go to folders named by batch id, so
    a replayed batch overwrites its own rows and ignores its own ``seen`` rows.
    """
    stream = file_stream(spark, source_dir, SIGNALS_SCHEMA, files_per_batch)
    seen_root = f"{out_dir}/seen"
    spark.createDataFrame([], SEEN_SCHEMA).write.mode("ignore").parquet(seen_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("recorded_day", utc_day(F.col("recorded_at")))
        first = (batch.withColumn("_r", F.row_number().over(
            Window.partitionBy(*READING).orderBy("received_at", "signal_id")))
            .where(F.col("_r") == 1).drop("_r"))
        days = [r[0] for r in first.select("recorded_day").distinct().collect()]
        seen = (spark.read.schema(SEEN_SCHEMA).parquet(seen_root)
                .where((F.col("batch_id") < batch_id) & F.col("recorded_day").isin(days)))
        cond = [first[c].eqNullSafe(seen[c]) for c in READING]
        fresh = first.join(seen, cond, "left_anti").persist()
        try:
            (fresh.select(*READING, "recorded_day").write.mode("overwrite").partitionBy("recorded_day")
             .parquet(batch_path(seen_root, batch_id)))
            judged = fresh.withColumn("status", signal_status(fresh)).drop("recorded_day")
            judged.where(F.col("status") == STATUS_VALID).drop("status").write.mode("overwrite") \
                .parquet(batch_path(f"{out_dir}/clean", batch_id))
            judged.where(F.col("status") != STATUS_VALID).write.mode("overwrite") \
                .parquet(batch_path(f"{out_dir}/quarantine", batch_id))
        finally:
            fresh.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    run_available(writer)


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """(signal_id, sensor_id, status) of every kept reading."""
    clean = spark.read.parquet(f"{out_dir}/clean").select("signal_id", "sensor_id",
                                                          F.lit(STATUS_VALID).alias("status"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("signal_id", "sensor_id", "status")
    return clean.unionByName(bad)


def fit_signal_model(signals: DataFrame, model_path: str, estimator) -> None:
    """Fit ``estimator`` on the training part of the valid readings and save it."""
    from pyspark.ml import Pipeline
    points = labelled_points(signals).where("train")
    Pipeline(stages=[estimator]).fit(points).write().overwrite().save(model_path)


def score_signals(spark: SparkSession, source_dir: str, model_path: str, table_dir: str,
                  checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Score every valid test-part reading as it arrives with a saved model.

    The model is loaded once, before the stream starts, and applied to each
    micro-batch as an ordinary transformation; the file sink commits each
    batch once, so a restart scores every row exactly once.
    """
    model = PipelineModel.load(model_path)
    stream = file_stream(spark, source_dir, SIGNALS_SCHEMA, files_per_batch)
    points = labelled_points(stream).where(~F.col("train"))
    scored = model.transform(points).select(
        "signal_id", probability_of_one().alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    run_available(writer)
