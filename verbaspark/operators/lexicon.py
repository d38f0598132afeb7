"""Word lists and token filters.

Word lists (stop words, a dictionary, part-of-speech tags, sentiment words)
are small side tables whose size does not grow with the corpus.  A list whose
size is checked to be within ``INLINE_LIMIT`` distinct words is inlined into
the filter expression, where Catalyst turns membership into a hash-set lookup
(``InSet``) evaluated inside the row: filtering then needs no shuffle and no
join, and token order and repeats are untouched.  A list beyond the limit stays
a table and is applied with one explode, join and regroup instead; every filter
takes either form and gives the same tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.functions.sqltext import quote_name, sql_in

# Largest word list inlined into an expression; longer lists are joined.
INLINE_LIMIT = 200_000
CONTENT_TAG_PREFIXES = ("N", "J", "V")


def bounded_words(words: DataFrame, column: str = "word", limit: int | None = None) -> list[str] | DataFrame:
    """The distinct non-null words of a list; beyond ``limit`` (INLINE_LIMIT) as a table with one column, word.

    At most ``limit + 1`` rows ever reach the driver, so the transfer is
    bounded whatever the table holds.
    """
    limit = INLINE_LIMIT if limit is None else limit
    distinct = words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
    rows = distinct.limit(limit + 1).collect()
    return distinct if len(rows) > limit else sorted(r.word for r in rows)


def token_key(tokens: Column | str) -> Column:
    """Identifies a token array by its content: equal arrays give equal results."""
    return F.md5(F.to_json(F.array(tokens)))


def token_filter(df: DataFrame, tokens: Column | str, out: str, keep: list[list[str] | DataFrame] = (),
                 drop: list[list[str] | DataFrame] = (), min_chars: int | None = None,
                 null_if_empty: bool = False) -> DataFrame:
    """Adds ``out``: the tokens that are in every ``keep`` list and in no ``drop`` list.

    All tests are per-token predicates combined in one ``filter``, so order
    and repeats survive.  The lists are written into one SQL expression and
    become hash-set lookups.  Lists that are tables are joined to the exploded
    tokens of each distinct token array.
    """
    tmp = "__tokens"
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    joins = ([(words, "left_semi") for words in keep if isinstance(words, DataFrame)]
             + [(words, "left_anti") for words in drop if isinstance(words, DataFrame)])
    if joins:
        short = token_filter(df, tok, "__short", [w for w in keep if isinstance(w, list)],
                             [w for w in drop if isinstance(w, list)], min_chars)
        return _filter_by_join(short, "__short", out, joins, null_if_empty)
    preds = [sql_in("t", words) for words in keep]
    preds += [f"NOT {sql_in('t', words)}" for words in drop]
    if min_chars:
        preds.append(f"char_length(t) >= {int(min_chars)}")
    body = " AND ".join(f"({p})" for p in preds) or "true"
    expr = f"filter({quote_name(tmp)}, t -> {body})"
    if null_if_empty:
        expr = f"CASE WHEN size({expr}) > 0 THEN {expr} END"
    return df.withColumn(tmp, tok).withColumn(out, F.expr(expr)).drop(tmp)


def _filter_by_join(df: DataFrame, tokens: str, out: str, joins: list[tuple[DataFrame, str]], null_if_empty: bool) -> DataFrame:
    keyed = df.withColumn("__key", token_key(tokens))
    each = (keyed.where(F.col(tokens).isNotNull()).select("__key", tokens).dropDuplicates(["__key"])
            .select("__key", F.posexplode(tokens).alias("__at", "word")))
    for words, how in joins:
        each = each.join(words.select("word").distinct(), "word", how)
    kept = (each.groupBy("__key").agg(F.array_sort(F.collect_list(F.struct("__at", "word"))).alias("__kept"))
            .select("__key", F.col("__kept.word").alias("__kept")))
    empty = F.lit(None) if null_if_empty else F.when(F.col(tokens).isNotNull(), F.array().cast("array<string>"))
    return (keyed.join(kept, "__key", "left").withColumn(out, F.coalesce("__kept", empty.cast("array<string>")))
            .drop("__key", "__kept", tokens))


def with_value(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not null.

    A plain filter would be pushed below the projection that computes the column
    and compute it twice; a generator is not.
    """
    present = F.explode(F.filter(F.array(column), lambda value: value.isNotNull()))
    return df.withColumn("__value", present).drop(column).withColumnRenamed("__value", column).select(*df.columns)


def word_pos_tags(tagged_words: DataFrame) -> DataFrame:
    """Each observed word's most frequent tag; ties go to the alphabetically first tag.

    Returns (word, tag, observations, total).  Both aggregations combine
    partially before the shuffle, so the shuffle carries one row per distinct
    (word, tag) and then per word, however many observations there are.
    """
    counts = tagged_words.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("word").agg(
        F.min_by(F.struct("tag", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("tag"))).alias("best"),
        F.sum("n").alias("total"))
    return best.select("word", F.col("best.tag").alias("tag"),
                       F.col("best.n").alias("observations"), F.col("total"))


def non_content_words(tagged_words: DataFrame, prefixes=CONTENT_TAG_PREFIXES) -> DataFrame:
    """Words whose most frequent tag is not a noun, adjective or verb tag.

    A token passes the part-of-speech filter unless it is listed here; words
    never observed are tagged NN and therefore pass.
    """
    tags = word_pos_tags(tagged_words)
    return tags.where(~F.substring("tag", 1, 1).isin(*prefixes)).select("word")


def content_vocabulary(stop_words: DataFrame, english_words: DataFrame, tagged_words: DataFrame,
                       min_chars: int = 4) -> DataFrame:
    """The words a content word may be: dictionary words of at least ``min_chars``
    characters that are neither stop words nor tagged with a non-content tag.

    Every content-word test is a test of the token's value, so the three lists
    fold into this one, computed by anti joins of the (small) word tables.
    """
    words = english_words.select("word").where(F.col("word").isNotNull()).distinct()
    return (words.where(F.length("word") >= min_chars)
            .join(stop_words.select("word"), "word", "left_anti")
            .join(non_content_words(tagged_words), "word", "left_anti"))


@dataclass(frozen=True)
class ContentLexicon:
    """The words a content word may be: a list, or a table if there are too many."""

    allowed: tuple[str, ...] | DataFrame
    min_chars: int = 4

    @staticmethod
    def load(stop_words: DataFrame, english_words: DataFrame, tagged_words: DataFrame,
             min_chars: int = 4, limit: int | None = None) -> "ContentLexicon":
        allowed = bounded_words(content_vocabulary(stop_words, english_words, tagged_words, min_chars),
                                limit=limit)
        return ContentLexicon(tuple(allowed) if isinstance(allowed, list) else allowed, min_chars)

    def filter_sql(self, tokens: str) -> str:
        cache = self.__dict__.setdefault("_sql", {})
        if tokens not in cache:
            kept = f"filter({quote_name(tokens)}, t -> {sql_in('t', list(self.allowed))})"
            cache[tokens] = f"CASE WHEN size({kept}) > 0 THEN {kept} END"
        return cache[tokens]

    def filter_column(self) -> Column:
        """The content-word expression over the column ``__tokens``, parsed once."""
        cache = self.__dict__.setdefault("_col", {})
        if "c" not in cache:
            cache["c"] = F.expr(self.filter_sql("__tokens"))
        return cache["c"]


def with_content_words(df: DataFrame, tokens: Column | str, lex: ContentLexicon, out: str) -> DataFrame:
    """Adds ``out``: dictionary nouns, adjectives and verbs of at least ``min_chars`` characters.

    Stop words go, tokens must be dictionary words (case-sensitive) and their
    most frequent tag must start with N, J or V.  Order and repeats are kept;
    the result is null when nothing is left.  The test is one hash-set lookup
    per token inside the row: no shuffle, no join (unless the words are a table).
    """
    if isinstance(lex.allowed, DataFrame):
        return token_filter(df, tokens, out, keep=[lex.allowed], null_if_empty=True)
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    return df.withColumn("__tokens", tok).withColumn(out, lex.filter_column()).drop("__tokens")


def top_words(counts: DataFrame, group: str, word: str, count: str, k: int,
              salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent words per group, ties by word ascending; adds ``rank``.

    Groups are few and large (a campaign may hold a third of all words), so a
    single window per group would put a whole vocabulary into one task.
    Words are first ranked within ``salt_buckets`` hash slices of each group,
    keeping each slice's top ``k``; the exact top ``k`` of the group is among
    those candidates, which are ranked again per group.
    """
    order = [F.col(count).desc(), F.col(word).asc()]
    salted = counts.withColumn("_slice", F.pmod(F.xxhash64(word), F.lit(salt_buckets)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("rank") <= k))
