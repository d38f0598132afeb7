"""Lexicon sentiment: a polarity score per document and a three-way tone.

Scoring follows the pattern-lexicon approach (De Smedt and Daelemans, 2012):

1. A *polar* word is a sentiment-lexicon word that is not a modifier; it
   carries the mean polarity of its lexicon rows (one row per sense).
2. A polar word directly after an intensifier is multiplied by the
   intensifier's multiplier and clamped to [-1, 1].
3. A polar word directly after a negator, or after an intensifier that itself
   follows a negator, is multiplied by -0.5.
4. The document score is the mean over its polar tokens, 0.0 with none,
   rounded to 6 places before any threshold is applied.

The lexicon is small and fixed, so after a size check it is inlined into the
expression and each document is scored inside its own row: no explode, no
join and no shuffle, and the same expression works on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbaspark.functions.sqltext import quote_name, sql_double_map, sql_in
from verbaspark.operators.lexicon import token_key

POSITIVE_FROM = 0.1
NEGATIVE_FROM = -0.1
NEGATOR_FACTOR = -0.5
# Largest polar-word list scored inline; a map lookup is linear in its size.
POLAR_INLINE_LIMIT = 20_000


@dataclass(frozen=True)
class PolarityLexicon:
    """Polar words, intensifiers and negators; with too many of them, ``tables`` holds all as
    (polar: word, polarity) and (modifiers: word, kind, intensity) instead."""

    polar: dict[str, float]
    intensifiers: dict[str, float]
    negators: list[str]
    tables: tuple[DataFrame, DataFrame] | None = None

    @staticmethod
    def load(sentiment_lexicon: DataFrame, modifiers: DataFrame,
             limit: int | None = None) -> "PolarityLexicon":
        limit = POLAR_INLINE_LIMIT if limit is None else limit
        mods = modifiers.select("word", "kind", "intensity").where(F.col("word").isNotNull())
        mod_rows = mods.limit(limit + 1).collect()
        polar = (sentiment_lexicon.where(F.col("word").isNotNull() & F.col("polarity").isNotNull())
                 .join(mods.select("word"), "word", "left_anti")
                 .groupBy("word").agg(F.avg("polarity").alias("polarity")))
        polar_rows = polar.limit(limit + 1).collect()
        if len(polar_rows) > limit or len(mod_rows) > limit:
            return PolarityLexicon({}, {}, [], (polar, mods))
        intens = {r.word: float(r.intensity) for r in mod_rows
                  if r.kind == "intensifier" and r.intensity is not None}
        negators = sorted({r.word for r in mod_rows if r.kind == "negator"})
        return PolarityLexicon({r.word: float(r.polarity) for r in polar_rows}, intens, negators)

    def score_column(self) -> Column:
        """The polarity expression over the column ``__tokens``, parsed once."""
        cache = self.__dict__.setdefault("_col", {})
        if "c" not in cache:
            cache["c"] = F.expr(polarity_sql("__tokens", self))
        return cache["c"]


def polarity_sql(tokens: str, lex: PolarityLexicon) -> str:
    """SQL expression scoring the token array column ``tokens``."""
    tok = quote_name(tokens)
    polar_map = sql_double_map(lex.polar)
    intens_map = sql_double_map(lex.intensifiers)
    prev1, prev2 = f"get({tok}, i - 1)", f"get({tok}, i - 2)"
    is_intens = sql_in(prev1, sorted(lex.intensifiers))
    base = f"element_at({polar_map}, t)"
    boosted = f"greatest(-1.0D, least(1.0D, {base} * element_at({intens_map}, {prev1})))"
    negated_after_intens = f"CASE WHEN {sql_in(prev2, lex.negators)} THEN {boosted} * {NEGATOR_FACTOR}D ELSE {boosted} END"
    adjusted = (f"CASE WHEN {is_intens} THEN {negated_after_intens} "
                f"WHEN {sql_in(prev1, lex.negators)} THEN {base} * {NEGATOR_FACTOR}D ELSE {base} END")
    per_token = f"transform({tok}, (t, i) -> CASE WHEN {sql_in('t', sorted(lex.polar))} THEN {adjusted} END)"
    mean = (f"aggregate({per_token}, named_struct('s', 0.0D, 'n', 0L), "
            f"(acc, v) -> CASE WHEN v IS NULL THEN acc ELSE named_struct('s', acc.s + v, 'n', acc.n + 1L) END, "
            f"acc -> CASE WHEN acc.n = 0 THEN 0.0D ELSE acc.s / acc.n END)")
    return f"CASE WHEN {tok} IS NULL THEN CAST(NULL AS DOUBLE) ELSE round({mean}, 6) END"


def with_polarity(df: DataFrame, tokens: Column | str, lex: PolarityLexicon, out: str = "polarity") -> DataFrame:
    """Adds ``out``: the mean adjusted polarity of the polar tokens, 0.0 with none."""
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    if lex.tables:
        return _polarity_by_join(df.withColumn("__tokens", tok), out, *lex.tables).drop("__tokens")
    return df.withColumn("__tokens", tok).withColumn(out, lex.score_column()).drop("__tokens")


def _polarity_by_join(df: DataFrame, out: str, polar: DataFrame, modifiers: DataFrame) -> DataFrame:
    """The same score with joins, for lists of any size: polar tokens meet their one or two predecessors' modifiers."""
    keyed = df.withColumn("__key", token_key("__tokens"))
    near = F.transform("__tokens", lambda t, i: F.struct(
        t.alias("word"), F.get("__tokens", i - 1).alias("one"), F.get("__tokens", i - 2).alias("two")))
    each = (keyed.where(F.col("__tokens").isNotNull()).select("__key", "__tokens").dropDuplicates(["__key"])
            .select("__key", F.inline(near)).join(polar, "word"))
    boost = modifiers.where("kind = 'intensifier' AND intensity IS NOT NULL").select(F.col("word").alias("one"), "intensity")
    for place in ("one", "two"):
        negator = modifiers.where("kind = 'negator'").select(F.col("word").alias(place), F.lit(NEGATOR_FACTOR).alias("not_" + place)).distinct()
        each = each.join(negator, place, "left")
    boosted = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("polarity") * F.col("intensity")))
    value = (F.when(F.col("intensity").isNotNull(), boosted * F.coalesce("not_two", F.lit(1.0)))
             .otherwise(F.col("polarity") * F.coalesce("not_one", F.lit(1.0))))
    scores = each.join(boost, "one", "left").groupBy("__key").agg(F.round(F.avg(value), 6).alias("__score"))
    return (keyed.join(scores, "__key", "left")
            .withColumn(out, F.when(F.col("__tokens").isNotNull(), F.coalesce("__score", F.lit(0.0)))).drop("__key", "__score"))


def tone(score: Column) -> Column:
    """positive at >= 0.1, negative at <= -0.1, else neutral; null stays null."""
    return (F.when(score >= POSITIVE_FROM, F.lit("positive"))
            .when(score <= NEGATIVE_FROM, F.lit("negative"))
            .when(score.isNotNull(), F.lit("neutral")))
