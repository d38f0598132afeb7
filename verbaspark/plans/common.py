"""Shared inputs of the jobs: tables, word lists and label rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.operators import lexicon, sentiment
from verbaspark.operators.lexicon import ContentLexicon, bounded_words, non_content_words
from verbaspark.operators.sentiment import PolarityLexicon
from verbaspark.sources.tables import read_table


TEXT_TABLES = ("tweets", "labelled_posts", "statements", "articles")


# A scan of fewer partitions than this is small and is dealt out again, over a number of
# partitions that does not depend on the cluster, so that row order doesn't either.
FEW_PARTITIONS, SPREAD_OVER = 8, 16


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small scan over more tasks.

    A small Parquet file of long texts can be a single row group, read by one
    task, while cleaning is CPU-bound.  Larger tables are never shuffled.
    """
    return df.repartition(SPREAD_OVER) if df.rdd.getNumPartitions() < FEW_PARTITIONS else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = read_table(spark, folder, name)
    return spread(df) if name in TEXT_TABLES else df


# Word lists change rarely: each is loaded once per application and content, then reused by every job.
_LEXICONS: dict[tuple, object] = {}


def _cached(spark: SparkSession, folder: str, tables: tuple[str, ...], key: tuple, load):
    stamps = [read_table(spark, folder, name).agg(F.count("*"), F.sum(F.xxhash64("*") % 1_000_003)).first() for name in tables]
    full = (spark.sparkContext.applicationId, folder, *key, *map(tuple, stamps), lexicon.INLINE_LIMIT, sentiment.POLAR_INLINE_LIMIT)
    if full not in _LEXICONS:
        _LEXICONS[full] = load()
    return _LEXICONS[full]


def content_lexicon(spark: SparkSession, folder: str, min_chars: int = 4) -> ContentLexicon:
    return _cached(spark, folder, ("stop_words", "english_words", "tagged_words"), ("content", min_chars), lambda: ContentLexicon.load(
        table(spark, folder, "stop_words"), table(spark, folder, "english_words"),
        table(spark, folder, "tagged_words"), min_chars=min_chars))


def polarity_lexicon(spark: SparkSession, folder: str) -> PolarityLexicon:
    return _cached(spark, folder, ("sentiment_lexicon", "modifiers"), ("polarity",), lambda: PolarityLexicon.load(
        table(spark, folder, "sentiment_lexicon"), table(spark, folder, "modifiers")))


def word_list(spark: SparkSession, folder: str, name: str) -> list[str] | DataFrame:
    """A word list table (stop_words, english_words) as the token filters take it."""
    return _cached(spark, folder, (name,), ("words", name), lambda: bounded_words(table(spark, folder, name)))


def non_content_list(spark: SparkSession, folder: str) -> list[str] | DataFrame:
    return _cached(spark, folder, ("tagged_words",), ("non_content",), lambda: bounded_words(
        non_content_words(table(spark, folder, "tagged_words"))))


def parse_int_label(target: Column) -> Column:
    """A text label read as a base-10 integer, or null.

    Surrounding spaces are ignored; an optional sign and ASCII digits only,
    within the 32-bit range.  '1.0', 'yes', '' and null give null.
    """
    trimmed = F.trim(target)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def binary_target(target: Column) -> Column:
    """1 or 0 when the trimmed target is exactly '1' or '0', else null."""
    trimmed = F.trim(target)
    return F.when(trimmed == "1", F.lit(1)).when(trimmed == "0", F.lit(0))
