"""Boilerplate lines that stand on many sites, removed from every document but the first.

How many sites hold a line is estimated with a HyperLogLog sketch per line hash;
sketches of different tasks merge by aggregation.  Lines whose estimate is near the
threshold get an exact count of distinct sites, so the estimate never decides alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, small_side
from verbaspark.llm.decontamination import row_key

MIN_SITES = 10
SKETCH_BITS = 11  # log2 of the sketch's buckets: a standard error of about 2.3 %
MARGIN = 0.1  # estimates this near the threshold are counted exactly
BROADCAST_ROWS = 1_000_000


def line_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """(line, key, id, place, site): the hash and place of every line that is not blank, stored once.

    Lines that differ only in white space at the ends are the same line.
    """
    lines = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(site_col).alias("site"),
                        F.posexplode(F.split(text_col, "\n")).alias("place", "text"))
    lines = lines.withColumn("text", F.btrim("text", F.lit(" \t\r\x0b\x0c"))).where("text <> ''")
    return saved(lines.select(F.xxhash64("text").alias("line"), "key", "id", "place", "site"), "lines")


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, n_sites): lines that stand on at least ``min_sites`` distinct sites; null sites don't count.

    ``n_sites`` is exact near the threshold and an estimate above it.
    """
    often = saved(lines.groupBy("line").agg(F.count("site").alias("n")).where(F.col("n") >= min_sites).select("line"), "often")
    repeated = lines.join(small_side(often, BROADCAST_ROWS), "line", "left_semi")
    spread = saved(repeated.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
                   .select("line", F.hll_sketch_estimate("sketch").alias("n_sites")), "spread")
    close = spread.where(F.abs(F.col("n_sites") - min_sites) <= F.greatest(F.lit(1.0), F.lit(MARGIN * min_sites)))
    exact = (repeated.join(small_side(close.select("line"), BROADCAST_ROWS), "line", "left_semi")
             .select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("n_exact")))
    counted = spread.join(exact, "line", "left").select("line", F.coalesce("n_exact", "n_sites").alias("n_sites"))
    return counted.where(F.col("n_sites") >= min_sites)


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id",
                       text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without lines that stand on ``min_sites`` sites or more, and the number removed as ``n_removed``.

    The document with the smallest id keeps its first copy of such a line, so no
    content leaves the corpus altogether.  Blank lines stay; null texts stay null; a
    text of which nothing is left is empty.
    """
    lines = line_places(docs, id_col, text_col, site_col)
    wide = saved(widespread_lines(lines, min_sites).select("line"), "boilerplate")
    found = lines.join(small_side(wide, BROADCAST_ROWS), "line", "left_semi").select("line", "key", "id", "place")
    first = found.groupBy("line").agg(F.min(F.struct("id", "key", "place")).alias("first"))
    extra = (found.join(small_side(first, BROADCAST_ROWS), "line")
             .where(F.struct("id", "key", "place") != F.col("first")))
    removed = extra.groupBy("key").agg(F.collect_set("place").alias("removed_places"))
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(removed, "key", "left")
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("removed_places", place))
    cleaned = F.when(F.col("removed_places").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return rows.select(*[(cleaned if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns],
                       F.coalesce(F.size("removed_places"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its cross-site boilerplate lines."""
    return remove_boilerplate(documents(spark, folder)).withColumn("n_chars", F.length("text").cast("long"))
