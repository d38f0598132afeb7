"""Text expressions on hand-worked cases, including Unicode and empty input."""

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from verbaspark.functions import text as tx
from verbaspark.operators.sentiment import tone
from verbaspark.plans.common import binary_target, parse_int_label


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("fn,value,expected", [
    (tx.strip_urls, "see http://a.b/c now", "see  now"),
    (tx.strip_urls, "HTTP://a http", "HTTP://a http"),
    (tx.strip_urls, "xhttp://q\x0bz", "x\x0bz"),
    (tx.strip_tags, "a<br>b <i>c</i>", "ab c"),
    (tx.strip_tags, "a < b > c &amp;", "a  c &amp;"),
    (tx.punct_to_space, "don't--go_$5", "don t  go  5"),
    (tx.punct_to_space, "it’s", "it’s"),
    (lambda c: tx.punct_to_space(c, runs=True), "don't--go_$5", "don t go 5"),
    (tx.keep_alnum, "don't café#1", "dont caf1"),
    (tx.digits_to_space, "b2b a٣b", "b b a b"),
    (tx.strip_digits, "b2b a٣b", "bb a٣b"),
    (tx.normalize_space, " a  \t b\n", "a b"),
    (tx.normalize_space, "   ", ""),
    (tx.strip_urls, None, None),
])
def test_string_cleaning(spark, fn, value, expected):
    assert one(spark, fn, value) == expected


@pytest.mark.parametrize("value,expected", [
    (" A  b ", ["a", "b"]), ("", []), ("   ", []), ("ÉtÉ X", ["été", "x"]), (None, None),
])
def test_lower_split(spark, value, expected):
    assert one(spark, tx.lower_split, value) == expected


def test_basic_tokens_turn_punctuation_and_digit_runs_into_breaks(spark):
    assert one(spark, tx.basic_tokens, "The cats' well-known b2b plans") == ["the", "cats", "well", "known",
                                                                            "b", "b", "plans"]


def test_plain_tokenize_matches_the_ml_tokenizer(spark):
    texts = [" A  b ", "", " ", "a\tb\n", "x  ", "Àb C", "one", "\n\nz"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    ours = {r.id: r.tokens for r in df.select("id", tx.plain_tokenize(F.col("t")).alias("tokens")).collect()}
    theirs = {r.id: r.w for r in Tokenizer(inputCol="t", outputCol="w").transform(df).collect()}
    assert ours == theirs
    assert ours[0] == ["", "a", "", "b"] and ours[1] == [""]


def test_min_length_and_join(spark):
    df = spark.createDataFrame([(["bad", "good", "café"],), ([],)], "t array<string>")
    rows = df.select(tx.min_length(F.col("t"), 4).alias("k"), tx.join_tokens(F.col("t")).alias("j")).collect()
    assert rows[0].k == ["good", "café"] and rows[0].j == "bad good café"
    assert rows[1].k == [] and rows[1].j is None


@pytest.mark.parametrize("value,expected", [
    ("1", 1), (" 1", 1), ("-1", -1), ("+2", 2), ("1.0", None), ("yes", None), ("", None), (None, None),
    ("\t1", None), ("99999999999", None), ("١", None),
])
def test_parse_int_label(spark, value, expected):
    assert one(spark, parse_int_label, value) == expected


@pytest.mark.parametrize("value,expected", [("0", 0), (" 1 ", 1), ("1.0", None), ("O", None), (None, None)])
def test_binary_target(spark, value, expected):
    assert one(spark, binary_target, value) == expected


@pytest.mark.parametrize("value,expected", [
    (0.1, "positive"), (-0.1, "negative"), (0.099, "neutral"), (0.0, "neutral"), (None, None),
])
def test_tone_bounds_are_inclusive(spark, value, expected):
    assert one(spark, tone, value, "double") == expected


@pytest.mark.parametrize("value,expected", [(None, True), ("", True), (" 　\n", True), (" x ", False)])
def test_is_blank(spark, value, expected):
    assert one(spark, tx.is_blank, value) == expected
