"""Polarity rules on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from verbaspark.operators.sentiment import PolarityLexicon, with_polarity


@pytest.fixture(scope="module")
def lexicon(spark):
    senses = spark.createDataFrame(
        [("good", None, 0.6, 0.5, 1.0), ("bad", "a", -0.8, 0.5, 1.0), ("bad", "n", -0.8, 0.5, 1.0),
         ("very", None, 0.0, 0.3, 1.3), ("fine", "a", 0.2, 0.1, 1.0), ("fine", "n", 0.4, 0.1, 1.0)],
        "word string, pos string, polarity double, subjectivity double, intensity double")
    mods = spark.createDataFrame([("very", "intensifier", 1.5), ("not", "negator", None)],
                                 "word string, kind string, intensity double")
    return PolarityLexicon.load(senses, mods)


@pytest.mark.parametrize("tokens,expected", [
    (["good"], 0.6), (["very", "good"], 0.9), (["not", "good"], -0.3), (["good", "bad"], -0.1),
    (["zzq"], 0.0), ([], 0.0), (["not", "very", "good"], -0.45), (["very", "very"], 0.0),
    (["fine"], 0.3), (["very", "bad"], -1.0), (None, None),
])
def test_polarity(spark, lexicon, tokens, expected):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    got = with_polarity(df, F.col("t"), lexicon, "p").first().p
    assert got == expected if expected is None else abs(got - expected) < 1e-9


def test_intensifiers_do_not_score_on_their_own(lexicon):
    assert "very" not in lexicon.polar and lexicon.negators == ["not"]
