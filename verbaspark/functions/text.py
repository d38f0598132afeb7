"""Text cleaning and tokenising as native Spark expressions.

Every function maps a string (or token array) Column to a new Column and
stays inside the JVM, so cleaning runs in whole-stage code generation with
no Python worker.  Patterns use Java regular expressions: ``\\s`` and ``\\S``
there mean ASCII whitespace (space, tab, LF, VT, FF, CR), while ``(?U)\\s``
means any Unicode white-space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as
# four code-point ranges.
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
# A run of Unicode white space / a run of anything else.
UNICODE_SPACE_RUN = r"(?U)\s+"
UNICODE_TOKEN = r"(?U)\S+"


def strip_urls(text: Column) -> Column:
    """Delete lower-case ``http`` and the non-whitespace run after it."""
    return F.regexp_replace(text, r"http\S+", "")


def strip_tags(text: Column) -> Column:
    """Delete ``<...>`` spans, leaving nothing in their place."""
    return F.regexp_replace(text, r"<[^>]+>", "")


def punct_to_space(text: Column, runs: bool = False) -> Column:
    """Replace each ASCII punctuation mark (or each run, with ``runs``) by a space."""
    return F.regexp_replace(text, ASCII_PUNCT + ("+" if runs else ""), " ")


def keep_alnum(text: Column) -> Column:
    """Delete everything but ASCII letters, ASCII digits and ASCII whitespace."""
    return F.regexp_replace(text, r"[^\sa-zA-Z0-9]", "")


def digits_to_space(text: Column) -> Column:
    """Replace each run of Unicode decimal digits by one space."""
    return F.regexp_replace(text, r"\p{Nd}+", " ")


def strip_digits(text: Column) -> Column:
    """Delete ASCII digits, joining the characters either side."""
    return F.regexp_replace(text, "[0-9]", "")


def normalize_space(text: Column) -> Column:
    """Collapse each run of Unicode white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(text, UNICODE_SPACE_RUN, " "))


def lower_split(text: Column) -> Column:
    """Lower-case and split into maximal runs of non-whitespace; no empty tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(UNICODE_TOKEN), 0)


def basic_tokens(text: Column) -> Column:
    """Punctuation and digit runs become spaces, then lower-case and split."""
    return lower_split(digits_to_space(punct_to_space(text)))


def plain_tokenize(text: Column) -> Column:
    """The plain tokenizer's rule: lower-case, split at every ASCII whitespace character.

    Empty tokens between separators and before a leading separator stay,
    trailing empty tokens are dropped, ``''`` gives ``['']`` and a text made
    only of whitespace gives ``[]`` (the rule of Java's ``String.split``).
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, r"\s+$", "")
    return (F.when(text.isNull(), F.lit(None))
            .when((F.length(lowered) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, r"\s", -1)))


def min_length(tokens: Column, n: int) -> Column:
    """Keep tokens of at least ``n`` characters (code points), in order."""
    return F.filter(tokens, lambda t: F.length(t) >= n)


def join_tokens(tokens: Column) -> Column:
    """Join tokens with single spaces; null when no token is left."""
    return F.when(F.size(tokens) > 0, F.array_join(tokens, " "))


def non_empty(tokens: Column) -> Column:
    """The token array itself, or null when it is empty."""
    return F.when(F.size(tokens) > 0, tokens)


def is_blank(text: Column) -> Column:
    """True for null, empty or Unicode-whitespace-only text."""
    return text.isNull() | F.regexp_like(text, F.lit(r"(?U)\A\s*\z"))
