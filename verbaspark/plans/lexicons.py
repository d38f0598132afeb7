"""Jobs that build reference word tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verbaspark.operators.lexicon import word_pos_tags as most_frequent_tags
from verbaspark.plans.common import table
from verbaspark.plans.sql_fragments import WORD_TAGS as _WORD_TAGS


def word_pos_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The part-of-speech lexicon: each observed word's most frequent tag (ties: first tag)."""
    return most_frequent_tags(table(spark, folder, "tagged_words"))


# Reference SQL (DuckDB).

WORD_POS_TAGS_SQL = f"WITH {_WORD_TAGS.strip()}\nSELECT word, tag, observations, total FROM word_tags"
