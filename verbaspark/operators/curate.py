"""Keeping a table of the newest version of each keyed row.

The latest version per key is chosen with ``max_by`` over the version column:
a partial + final aggregate, so each partition sends at most one candidate
per key to the shuffle instead of every version (a window would shuffle and
sort them all).

``upsert_latest`` merges later rows into a stored table without a table
format that supports MERGE.  The table is partitioned by a date column that
never changes for a key; only the partitions that incoming rows touch are
read, merged, staged and then swapped in with dynamic partition overwrite, so
the cost follows the size of the change, not of the table.  Merging the same
rows twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties: any one)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, whole: bool = False) -> None:
    """Write (or rewrite) a table; with ``partition_by`` only the written partitions are replaced unless ``whole``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(partition_by)
    writer.parquet(path)


def upsert_latest(spark: SparkSession, table_path: str, incoming: DataFrame, keys: list[str],
                  version: str, partition_by: str, staging_path: str) -> None:
    """Merge ``incoming`` into the keyed table at ``table_path``: newer versions win, new keys are added.

    ``partition_by`` must be a column whose value a key never changes.
    """
    touched = [r[0] for r in incoming.select(partition_by).distinct().collect()]
    if not touched:
        return
    current = spark.read.parquet(table_path).where(F.col(partition_by).isin(touched))
    merged = latest_per_key(current.unionByName(incoming.select(*current.columns)), keys, version)
    merged.write.mode("overwrite").partitionBy(partition_by).parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    write_table(staged.select(*current.columns), table_path, partition_by)
