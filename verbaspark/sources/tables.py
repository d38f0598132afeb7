"""Named tables stored as one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATA_TABLES = ("tweets", "labelled_posts", "statements", "articles", "signals")
LEXICON_TABLES = ("stop_words", "english_words", "tagged_words", "sentiment_lexicon", "modifiers")

TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("user_followers", T.LongType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("lang", T.StringType()),
])

SIGNALS_SCHEMA = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("class", T.IntegerType()),
])

STATEMENTS_SCHEMA = T.StructType([
    T.StructField("statement_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("split", T.StringType()),
])

# Labelled posts as they arrive from a header CSV: every column is text.
LABELLED_POSTS_CSV_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("post_id", "keyword", "location", "text", "target", "split")
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; a declared schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
