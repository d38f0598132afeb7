"""Term features as DataFrame aggregations: hashed counts, vocabulary, IDF and
the closed form of multinomial naive Bayes.

Documents are rows with a key and a token array.  Every aggregation here is
a partial + final hash aggregate keyed by term or (document, term), so the
shuffle carries pre-combined counts rather than raw tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.session import checkpoint_root

HASH_BUCKETS = 262_144


def bucket_tokens(tokens: str, out: str, buckets: int = HASH_BUCKETS):
    """A pipeline stage replacing each token by its hash bucket id (as text).

    The bucket is ``pmod(hash(term), buckets)`` -- the same one
    ``hashed_term_counts`` reports.
    """
    from pyspark.ml.feature import SQLTransformer
    return SQLTransformer(statement=(
        f"SELECT *, transform(`{tokens}`, t -> CAST(pmod(hash(t), {int(buckets)}) AS STRING)) AS `{out}` "
        f"FROM __THIS__"))


def fit_hashed_tfidf(train: DataFrame, tokens: str, out: str = "features", buckets: int = HASH_BUCKETS,
                     min_doc_freq: int = 3):
    """Hashed term counts times IDF, fitted on ``train`` and stored compactly.

    Tokens are hashed into ``buckets`` buckets; only the buckets that occur in
    the training rows become vector columns, ordered by bucket id so the
    layout is the same on every run.  A bucket absent from training has
    document frequency 0 and so IDF weight 0, so leaving it out loses nothing
    -- but it keeps tree learners from expanding every row to a dense array of
    all ``buckets`` features.  The list of active buckets has at most
    ``buckets`` entries, a bound fixed in advance, so it may be collected.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import CountVectorizerModel, IDF
    bucketer = bucket_tokens(tokens, "_buckets", buckets)
    bucketed = bucketer.transform(train)
    active = sorted(int(r[0]) for r in bucketed.select(F.explode("_buckets")).distinct().collect())
    counter = CountVectorizerModel.from_vocabulary([str(b) for b in active] or ["-1"], inputCol="_buckets",
                                                   outputCol="_bucket_tf")
    idf = IDF(inputCol="_bucket_tf", outputCol=out, minDocFreq=min_doc_freq).fit(counter.transform(bucketed))
    return PipelineModel(stages=[bucketer, counter, idf])


def term_counts(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, count): occurrences of each term in each document."""
    return (docs.select(key, F.explode(tokens).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def hashed_term_counts(docs: DataFrame, key: str, tokens: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """(key, term, bucket, count); the bucket is a Murmur3 hash of the term modulo ``buckets``."""
    counts = term_counts(docs, key, tokens)
    return counts.select(key, "term", F.pmod(F.hash("term"), F.lit(buckets)).cast("int").alias("bucket"),
                         "count")


def vocabulary(docs: DataFrame, key: str, tokens: str, max_size: int | None = HASH_BUCKETS) -> DataFrame:
    """(term, corpus_count, doc_count, term_index) for the ``max_size`` most frequent terms, or for all.

    The cut is a distributed top-k (each partition keeps its best ``max_size``
    terms), so only a bounded number of rows is ever ranked in one place.
    """
    per_doc = term_counts(docs, key, tokens)
    stats = per_doc.groupBy("term").agg(F.sum("count").alias("corpus_count"),
                                        F.count(F.lit(1)).alias("doc_count"))
    if max_size is None:
        return numbered(stats)
    top = stats.orderBy(F.col("corpus_count").desc(), F.col("term").asc()).limit(max_size)
    return top.withColumn("term_index", (F.row_number().over(
        Window.orderBy(F.col("corpus_count").desc(), F.col("term").asc())) - 1).cast("int"))


def numbered(stats: DataFrame) -> DataFrame:
    """``stats`` with ``term_index``: the place of each term by falling corpus_count, then by term.

    Terms are ranked among those with the same count and first letters; only the sizes of
    these groups are added up in one place.
    """
    stats = stats.withColumn("__head", F.substring("term", 1, 3))
    group = ["corpus_count", "__head"]
    before = Window.orderBy(F.col("corpus_count").desc(), "__head").rowsBetween(Window.unboundedPreceding, -1)
    starts = stats.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("term")) - 1
    return (stats.withColumn("__place", place).join(starts, group)
            .select("term", "corpus_count", "doc_count", (F.col("__start") + F.col("__place")).cast("int").alias("term_index")))


def term_idf(docs: DataFrame, key: str, tokens: str, min_doc_freq: int = 0) -> DataFrame:
    """(term, doc_freq, idf) with idf = ln((N + 1) / (doc_freq + 1)), 0 below ``min_doc_freq``."""
    n_docs = docs.count()
    df_counts = (docs.select(key, F.explode(F.array_distinct(tokens)).alias("term"))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))
    return df_counts.select("term", "doc_freq",
                            F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(F.lit(0.0)).alias("idf"))


def naive_bayes_table(train_docs: DataFrame, key: str, tokens: str, label: str,
                      min_doc_freq: int = 3, smoothing: float = 1.0,
                      labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Multinomial naive Bayes on TF-IDF term weights, in closed form.

    For classes c, terms w (V distinct training terms), weights
    x = count * idf, T_cw = sum of x over class-c documents, T_c = sum_w T_cw:
    log_prior = ln((n_c + s) / (N + K s)) and
    log_weight = ln((T_cw + s) / (T_c + V s)).  Returns (label, term,
    log_prior, log_weight) for every class and training term.
    """
    docs = train_docs.select(key, tokens, F.col(label).cast("int").alias("label")).persist()
    counts = idf = None
    try:
        n_docs = docs.count()
        # added up per label and term before the IDF is joined, so that frequent words are no hot keys
        counts = (docs.select(key, "label", F.explode(tokens).alias("term"))
                  .groupBy(key, "label", "term").agg(F.count(F.lit(1)).alias("count"))
                  .groupBy("label", "term").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("docs")).persist())
        idf_expr = F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))
        idf = (counts.groupBy("term").agg(F.sum("docs").alias("doc_freq"))
               .select("term", F.when(F.col("doc_freq") >= min_doc_freq, idf_expr).otherwise(F.lit(0.0)).alias("idf")).persist())
        n_terms = idf.count()
        weights = counts.join(idf, "term").select("label", "term", (F.col("count") * F.col("idf")).alias("t_cw"))
        class_docs = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
        class_tot = weights.groupBy("label").agg(F.sum("t_cw").alias("t_c"))
        k = len(labels)
        label_arr = F.array(*[F.lit(v) for v in labels])
        grid = idf.select("term", F.explode(label_arr).alias("label"))
        out = (grid.join(weights, ["label", "term"], "left")
               .join(F.broadcast(class_docs), "label", "left")
               .join(F.broadcast(class_tot), "label", "left"))
        t_cw = F.coalesce(F.col("t_cw"), F.lit(0.0))
        t_c = F.coalesce(F.col("t_c"), F.lit(0.0))
        n_c = F.coalesce(F.col("n_c"), F.lit(0))
        result = out.select(
            "label", "term",
            F.log((n_c + smoothing) / F.lit(n_docs + k * smoothing)).alias("log_prior"),
            F.log((t_cw + smoothing) / (t_c + F.lit(n_terms * smoothing))).alias("log_weight"))
        # cut the lineage in the shared checkpoint folder so the cached inputs can be released
        checkpoint_root(train_docs.sparkSession)
        result = result.checkpoint()
    finally:
        for cached in (docs, counts, idf):
            if cached is not None:
                cached.unpersist()
    return result
