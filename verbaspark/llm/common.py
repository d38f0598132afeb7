"""Helpers shared by the corpus operators: word columns, saved tables, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.session import ship, work_dir

# Runs of ASCII letters and digits and of every character beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone; null becomes ''."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def words(text: Column) -> Column:
    """The lower-cased words of a text in order; none for null."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), F.lit(0))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder on the session's shared storage and read it back.

    Several later steps then reuse the rows without computing them again, also
    after an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``max_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 texts of an Arrow column one by one; b'' for null."""
    return (v.as_py() or b"" for v in column)


ship(__name__)
