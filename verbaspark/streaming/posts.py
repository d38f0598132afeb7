"""Streaming jobs over the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.functions.text import basic_tokens
from verbaspark.operators.lexicon import ContentLexicon, with_content_words
from verbaspark.operators.sentiment import PolarityLexicon, tone, with_polarity
from verbaspark.sources.tables import TWEETS_SCHEMA
from verbaspark.streaming.common import FILES_PER_BATCH, batch_path, file_stream, run_available

# A post first collected up to this long after it was written still counts in
# its window; later re-collections of a counted post never count again.
DEFAULT_LATENESS = "10 days"


def ingest_posts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append arriving posts to a table exactly once.

    Exact repeat deliveries share (tweet_id, campaign, collected_at) and are
    written once; distinct versions are all kept, however late they arrive.  For
    that the state holds the key of every version written: keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``) for large feeds.
    """
    stream = file_stream(spark, source_dir, TWEETS_SCHEMA, files_per_batch)
    deduped = stream.dropDuplicates(["tweet_id", "campaign", "collected_at"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    run_available(writer)


def hourly_tone_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       content: ContentLexicon, polarity: PolarityLexicon,
                       lateness: str = DEFAULT_LATENESS, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep hourly (created_at) tone counts per campaign from the post feed.

    Each (tweet_id, campaign) counts once, at its first arrival: the
    deduplication key includes created_at (constant for a post) so its state
    is dropped once the watermark passes.  Tone is computed inside each row,
    so the only state is the deduplication keys and one counter per window.
    Every micro-batch writes the windows it changed to its own folder;
    ``read_hourly_tone`` takes each window's latest count.
    """
    stream = file_stream(spark, source_dir, TWEETS_SCHEMA, files_per_batch)
    posts = (stream.withWatermark("created_at", lateness)
             .dropDuplicates(["tweet_id", "campaign", "created_at"]))
    posts = with_content_words(posts, basic_tokens(F.col("tweet")), content, "words")
    posts = with_polarity(posts.where(F.col("words").isNotNull()), "words", polarity, "polarity")
    counts = (posts.withColumn("tone", tone(F.col("polarity")))
              .groupBy(F.window("created_at", "1 hour").alias("w"), "campaign", "tone")
              .agg(F.count(F.lit(1)).alias("posts")))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "campaign", "tone", "posts")
         .write.mode("overwrite").parquet(batch_path(f"{out_dir}/updates", batch_id)))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint_dir))
    run_available(writer)


def read_hourly_tone(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of every (window_start, campaign, tone): its latest update."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy("window_start", "campaign", "tone").agg(
        F.max_by("posts", "batch_id").alias("posts"))
    return latest.select("window_start", "campaign", "tone", F.col("posts").cast("long"))
