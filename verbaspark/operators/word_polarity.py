"""Polarity of words that a sentiment lexicon lacks, spread from listed words through the texts they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.session import stored

DAMPING = 0.85
TOLERANCE = 1e-5
WORDS_SENT = 1_000_000  # unlisted words whose polarities are sent to every task, at most; more are joined by a shuffle


def spread_polarity(words: DataFrame, listed: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(word, listed, posts, polarity) for every word of ``words``.

    ``words`` holds distinct (post, word) pairs, ``listed`` one (word, polarity) a word.  A post's
    polarity is the mean over its words; an unlisted word's is ``damping`` times the mean over its
    posts.  These linear equations are solved by Chebyshev's iteration, which more than halves the
    error in each step whatever the texts: the matrix is similar to a symmetric one with
    eigenvalues between 0 and ``damping``.  No value is off by more than the largest residual
    over 1 - ``damping``, so the steps end when that is within ``tolerance``.

    The words of a post are kept together, so that a step only shuffles sums per word, which are
    combined first: a word in very many posts is no burden.
    """
    post = Window.partitionBy("post")
    marked = words.join(listed, "word", "left").select(
        "*", F.count("*").over(post).alias("n"), F.coalesce(F.sum("polarity").over(post), F.lit(0.0)).alias("known")).persist()
    try:
        return stored(solved(marked, damping, tolerance), "word_polarity")
    finally:
        marked.unpersist()


def solved(marked: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """The result of ``spread_polarity`` for pairs with the size ``n`` and the sum of listed polarities ``known`` of their post."""
    post = Window.partitionBy("post")
    pairs = marked.where("polarity IS NULL").select("post", "word", "n", "known")
    base = pairs.groupBy("word").agg(F.count("*").alias("posts"), (damping * F.avg(F.col("known") / F.col("n"))).alias("base"))

    centre, radius = 1 - damping / 2, damping / 2  # of the eigenvalues of the equations' matrix
    state = stored(base.select("*", F.lit(0.0).alias("polarity"), (F.col("base") / centre).alias("step")), "polarity")
    sent = F.broadcast if state.count() <= WORDS_SENT else lambda df: df
    factor = radius / centre
    while True:
        moved = state.withColumn("polarity", F.col("polarity") + F.col("step"))
        shares = pairs.join(sent(moved.select("word", "polarity")), "word").select("word", (F.sum("polarity").over(post) / F.col("n")).alias("share"))
        received = shares.groupBy("word").agg(F.sum("share").alias("sum"))
        missing = F.col("base") + damping * F.col("sum") / F.col("posts") - F.col("polarity")
        before, factor = factor, 1 / (2 * centre / radius - factor)
        state = stored(moved.join(received, "word").withColumn("missing", missing)
                       .select("word", "posts", "base", "polarity", "missing",
                               (factor * before * F.col("step") + 2 * factor / radius * F.col("missing")).alias("step")), "polarity")
        worst = state.agg(F.max(F.abs("missing"))).first()[0]
        if worst is None or worst <= tolerance * (1 - damping):
            break
        state = state.drop("missing")
    known = marked.where("polarity IS NOT NULL").groupBy("word").agg(F.count("*").alias("posts"), F.first("polarity").alias("polarity"))
    return (known.select("word", F.lit(True).alias("listed"), "posts", "polarity")
            .unionByName(state.select("word", F.lit(False).alias("listed"), "posts", "polarity")))
