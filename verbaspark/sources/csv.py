"""Header CSV files that keep every value intact.

Text with newlines, carriage returns, commas, quotes, tabs and leading or
trailing spaces must come back unchanged, and null must stay distinct from
the empty string.  The writer quotes fields that need it and doubles embedded
quotes; null is written as an empty unquoted field and '' as a quoted empty
field (``""``).  The reader maps only the unquoted empty field to null: its
null marker is a string no text contains, which the parser substitutes for
unquoted empty fields, while a quoted empty field reads as ''.
The reader parses quoted newlines (``multiLine``), so one file is read by one
task: files are written in many parts and the read is repartitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
# Stands for null while reading; never part of real text.
READ_NULL_MARKER = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    (df.write.mode(mode).options(**CSV_OPTIONS)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\n")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read header CSV with a declared schema; quoted newlines stay inside fields."""
    return (spark.read.options(**CSV_OPTIONS)
            .option("nullValue", READ_NULL_MARKER)
            .option("emptyValue", "")
            .option("multiLine", "true" if multi_line else "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .schema(schema).csv(path))
