"""Prepare a training corpus: quality, boilerplate, near duplicates, benchmark leaks, mixture.

``run`` applies STAGES in order to the ``documents`` table of a folder.  Each stage
takes (spark, docs, folder); its result is written and read back before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, small_side
from verbaspark.llm.decontamination import contamination
from verbaspark.llm.line_dedup import remove_boilerplate
from verbaspark.llm.mixing import mix, with_domain
from verbaspark.llm.near_duplicates import near_duplicates
from verbaspark.llm.quality import fit_quality, keep_documents, trusted_documents

BROADCAST_ROWS = 1_000_000


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a stored table with a number for each row in ``__row``, since ids may be missing or repeated."""
    return saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``numbered`` documents without the rows whose ``__row`` is in ``rows``."""
    return docs.join(small_side(saved(rows, "dropped"), BROADCAST_ROWS), "__row", "left_anti").drop("__row")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or read unlike trusted text."""
    return keep_documents(docs, fit_quality(docs, trusted_documents(spark, sf_dir)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand on many sites, all but their first copy, and documents that are left without words."""
    left = remove_boilerplate(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates; one without an id only if none has one."""
    rows = numbered(docs)
    found = near_duplicates(rows, shingle_words=4, max_distance=4, id_col="__row").select(F.col("id").alias("__row"), "component_id")
    known = saved(found.join(rows.select("__row", "doc_id"), "__row"), "groups")
    first = known.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row")).alias("first"), F.count("*").alias("n"))
    others = known.join(first.where("n > 1"), "component_id").where("__row <> first.__row")
    return without(rows, others.select("__row"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = numbered(docs)
    found = contamination(rows, documents(spark, sf_dir, "benchmark"), id_col="__row")
    return without(rows, found.where("n_hit > 0").select("__row"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill the target shares of domains, languages and sources; adds domain and epoch."""
    return mix(with_domain(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The finished corpus of the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
