"""Benchmark passages inside training documents, found with a positional inverted index.

The index lists where each benchmark word stands in each document.  A phrase is
looked up from its rarest words: their lists, shifted by the words' places in the
phrase, meet where the phrase can start.  Places where the shifted lists meet
exactly are checked against the text and are exact matches; places where they meet
within a few words are proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, small_side, words

PHRASE_WORDS = 10
RAREST = 3  # lists that are intersected per phrase
SLACK = 2  # words by which they may miss each other in a proximity match
BROADCAST_ROWS = 1_000_000
END = ""  # listed once per document, at the place after its last word


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart also where ids are null or repeated; equal rows share a key and a result."""
    return F.xxhash64(id_col, text_col)


def phrases(items: DataFrame, size: int = PHRASE_WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(phrase_id, terms, items): each distinct run of ``size`` words and the ids of the items that hold it.

    An item of fewer words is one phrase; one without words or without an id has none.
    """
    item = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    runs = (item.where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("start"))
            .select("item", F.slice("w", F.col("start"), F.lit(size)).alias("terms")))
    distinct = runs.groupBy("terms").agg(F.collect_set("item").alias("items"))
    return saved(distinct.select(F.monotonically_increasing_id().alias("phrase_id"), "terms", "items"), "phrases")


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored postings (id, key, term, position) of the given terms in all documents, and each document's end."""
    listed = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"),
                         F.posexplode(F.concat(words(F.col(text_col)), F.array(F.lit(END)))).alias("position", "term"))
    wanted = terms.union(docs.sparkSession.createDataFrame([(END,)], "term string"))
    return saved(listed.join(small_side(wanted, BROADCAST_ROWS), "term", "left_semi"), "postings")


def meeting_places(index: DataFrame, phrase: DataFrame, rarest: int = RAREST, slack: int = SLACK) -> DataFrame:
    """(key, phrase_id, start, exact): where the shifted lists of each phrase's rarest words meet within ``slack`` words."""
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("phrase_id").orderBy(F.coalesce("n", F.lit(0)), "place"))
    anchors = (phrase.select("phrase_id", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))
               .join(frequency, "term", "left").withColumn("rank", rank).where(F.col("rank") <= rarest)
               .withColumn("lists", F.least("size", F.lit(rarest))))
    anchors = saved(anchors.select("term", "phrase_id", "place", "rank", "lists"), "anchors")
    shifted = (index.join(small_side(anchors, BROADCAST_ROWS), "term")
               .select("key", "phrase_id", "rank", "lists", (F.col("position") - F.col("place")).alias("start")))
    nearby = Window.partitionBy("key", "phrase_id").orderBy("start")
    found = shifted.select("key", "phrase_id", "start", "rank", "lists",
                           F.size(F.collect_set("rank").over(nearby.rangeBetween(-slack, slack))).alias("near"),
                           F.size(F.collect_set("rank").over(nearby.rangeBetween(0, 0))).alias("here"))
    return (found.where("rank = 1 AND near = lists").distinct()
            .select("key", "phrase_id", "start", (F.col("here") == F.col("lists")).alias("exact")))


def exact_matches(docs: DataFrame, places: DataFrame, phrase: DataFrame,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, start, size, items): the exact meeting places where all words of the phrase stand in the text."""
    candidates = places.where("exact").join(small_side(phrase, BROADCAST_ROWS), "phrase_id").drop("exact")
    keys = small_side(candidates.select("key").distinct(), BROADCAST_ROWS)
    text = (docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
            .join(keys, "key", "left_semi").dropDuplicates(["key"]).select("key", words(F.col("text")).alias("w")))
    here = (F.col("start") >= 0) & (F.slice("w", F.greatest("start", F.lit(0)) + 1, F.size("terms")) == F.col("terms"))
    return text.join(candidates, "key").where(here).select("key", "start", F.size("terms").alias("size"), "items")


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, near_items) for every row of ``docs``.

    ``n_hit`` counts the words inside any exact match; ``items`` lists the benchmark
    items with one, and ``near_items`` those with a proximity match, exact ones included.
    Null text has no words.
    """
    phrase = phrases(items, size)
    index = build_index(docs, phrase.select(F.explode("terms").alias("term")).distinct(), id_col, text_col)
    places = saved(meeting_places(index, phrase), "places")
    spans = exact_matches(docs, places, phrase, id_col, text_col)
    earlier = Window.partitionBy("key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max(F.col("start") + F.col("size")).over(earlier), F.lit(0)), "start")
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    exact = (spans.withColumn("new", F.greatest(F.col("start") + F.col("size") - reached, F.lit(0)))
             .groupBy("key").agg(F.sum("new").alias("n_hit"), merged.alias("items")))
    near = (places.select("key", "phrase_id").distinct().join(small_side(phrase, BROADCAST_ROWS), "phrase_id")
            .groupBy("key").agg(merged.alias("near_items")))
    ends = index.where(F.col("term") == END).select("id", "key", F.col("position").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (ends.join(near.join(exact, "key", "left"), "key", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items it holds."""
    found = contamination(documents(spark, folder), documents(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
