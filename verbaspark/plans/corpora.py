"""Compare text corpora that arrive as CSV files with column names of their own."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verbaspark.functions.hashing import composite_key, train_part
from verbaspark.functions.text import basic_tokens
from verbaspark.operators.classify import compare_models
from verbaspark.operators.lexicon import ContentLexicon, with_content_words, with_value
from verbaspark.operators.sentiment import PolarityLexicon, tone, with_polarity
from verbaspark.plans.statements import TRAIN_FRACTION, fit_tfidf, text_models
from verbaspark.sources.csv import CSV_OPTIONS, read_csv


@dataclass(frozen=True)
class CsvCorpus:
    """A header CSV file or folder, the name of its corpus, and its id and text columns."""
    path: str
    name: str
    id_col: str
    text_col: str


def read_corpus(spark: SparkSession, corpus: CsvCorpus) -> DataFrame:
    """(corpus, id, text) of every record; no other column of the file matters."""
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(corpus.path).columns
    rows = read_csv(spark, corpus.path, T.StructType([T.StructField(name, T.StringType()) for name in header]))
    return rows.select(F.lit(corpus.name).alias("corpus"), rows[corpus.id_col].cast("long").alias("id"),
                       rows[corpus.text_col].alias("text"))


def compare_corpora(spark: SparkSession, corpora: list[CsvCorpus], content: ContentLexicon,
                    polar: PolarityLexicon, out_dir: str) -> DataFrame:
    """(corpus, id, polarity, tone) of every record with content words.

    ``out_dir`` also receives the held-out AUC of a naive Bayes classifier that tells
    the corpus whose name sorts last from the others, so the order of files is of no effect.
    """
    texts = reduce(DataFrame.unionByName, [read_corpus(spark, corpus) for corpus in corpora]).where("text IS NOT NULL")
    docs = with_value(with_content_words(texts, basic_tokens(F.col("text")), content, "words"), "words")
    scored = with_polarity(docs, "words", polar, "polarity").withColumn("tone", tone(F.col("polarity")))
    scored.select("corpus", "id", "words", "polarity", "tone").write.parquet(f"{out_dir}/documents")
    written = spark.read.parquet(f"{out_dir}/documents")
    last = max(corpus.name for corpus in corpora)
    rows = written.select("words", (F.col("corpus") == last).cast("double").alias("label"),
                          train_part(composite_key(F.col("corpus"), F.col("id")), TRAIN_FRACTION).alias("train"))
    compare_models(spark, rows.where("train"), rows.where("not train"), text_models(("naive_bayes",)),
                   fit_features=fit_tfidf).write.parquet(f"{out_dir}/auc")
    return written.select("corpus", "id", "polarity", "tone")
