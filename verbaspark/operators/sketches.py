"""Profiling with mergeable sketches and bounded top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.functions.sqltext import quote_name


def approx_distinct(df: DataFrame, groups: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group (relative s.d. ``rsd``).

    Each partition builds a fixed-size register array per group and the
    arrays are merged, so memory does not depend on how many values there are.
    """
    return df.groupBy(*groups).agg(F.approx_count_distinct(column, rsd).alias("approx"))


def heavy_hitters(items: DataFrame, group: str, item: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` heaviest items per group with estimated counts: (group, item, est_count).

    Each partition keeps a sketch of at most ``tracked`` items per group, and sketches are
    merged (frequent items; Misra and Gries, 1982), so memory does not depend on how many
    items there are.  A count is off by at most 3.5 / ``tracked`` of the group's items, and
    exact while a group has fewer than ``tracked`` different ones.
    """
    heaviest = F.expr(f"approx_top_k({quote_name(item)}, {min(2 * k, tracked)}, {tracked})")
    order = Window.partitionBy(group).orderBy(F.desc("est_count"), item)
    return (items.groupBy(group).agg(heaviest.alias("top")).select(group, F.explode("top").alias("top"))
            .select(group, F.col("top.item").alias(item), F.col("top.count").alias("est_count"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))
