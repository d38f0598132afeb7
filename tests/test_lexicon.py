"""Word-list filters: order and repeats survive, and the join path equals the inline path."""

from pyspark.sql import functions as F

from verbaspark.functions.text import basic_tokens
from verbaspark.operators.lexicon import (ContentLexicon, bounded_words, token_filter,
                                          top_words, with_content_words, word_pos_tags)

DOCS = [(1, ["the", "cat", "the", "cat"]), (2, ["cat", "zzq", "cat"]), (3, []), (4, None), (5, ["zzq"])]


def words(spark, ws):
    return spark.createDataFrame([(w,) for w in ws], "word string")


def docs(spark):
    return spark.createDataFrame(DOCS, "id int, t array<string>")


def collect(df, col="t"):
    return {r.id: r[col] for r in df.collect()}


def test_drop_and_keep_lists(spark):
    d = docs(spark)
    assert collect(token_filter(d, "t", "t", drop=[["the"]]))[1] == ["cat", "cat"]
    kept = collect(token_filter(d, "t", "t", keep=[["cat"]]))
    assert kept[2] == ["cat", "cat"] and kept[3] == [] and kept[4] is None
    assert collect(token_filter(d, "t", "t", drop=[["cat"]]))[2] == ["zzq"]


def test_join_path_equals_inline_path(spark):
    d = docs(spark)
    lexicon = words(spark, ["cat", "cat", "the"])  # a word listed twice changes nothing
    for lists in ("keep", "drop"):
        inline = collect(token_filter(d, "t", "t", **{lists: [["cat", "the"]]}))
        assert collect(token_filter(d, "t", "t", **{lists: [lexicon]})) == inline


def test_a_list_beyond_the_limit_stays_a_table(spark):
    lexicon = words(spark, ["cat", "the", "dog", "dog"])
    assert bounded_words(lexicon, limit=3) == ["cat", "dog", "the"]
    assert bounded_words(lexicon, limit=2).count() == 3


def test_most_frequent_tag_ties_take_the_first_tag(spark):
    tagged = spark.createDataFrame(
        [("run", "VB"), ("run", "NN"), ("run", "NN"), ("run", "VB"), ("fast", "RB"), ("Cat", "NNP"),
         ("cat", "NN")], "word string, tag string")
    got = {r.word: (r.tag, r.observations, r.total) for r in word_pos_tags(tagged).collect()}
    assert got == {"run": ("NN", 2, 4), "fast": ("RB", 1, 1), "Cat": ("NNP", 1, 1), "cat": ("NN", 1, 1)}


def test_content_words_recipe(spark):
    stop = words(spark, ["the"])
    english = words(spark, ["cats", "well", "known", "plans"])
    tagged = spark.createDataFrame([("cats", "NNS"), ("well", "RB"), ("known", "VBN"), ("plans", "NNS")],
                                   "word string, tag string")
    lex = ContentLexicon.load(stop, english, tagged)
    df = spark.createDataFrame([(1, "The cats' well-known b2b plans"), (2, "the the 123")], "id int, text string")
    got = collect(with_content_words(df, basic_tokens(F.col("text")), lex, "w"), "w")
    assert got == {1: ["cats", "known", "plans"], 2: None}


def test_top_words_is_exact_per_group_with_ties(spark):
    rows = [("a", f"w{i:03d}", i % 7) for i in range(300)] + [("b", "x", 5), ("b", "y", 5), ("b", "z", 1)]
    counts = spark.createDataFrame(rows, "g string, word string, n long")
    got = top_words(counts, "g", "word", "n", 5, salt_buckets=8).collect()
    for g in ("a", "b"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        mine = sorted([r for r in got if r.g == g], key=lambda r: r["rank"])
        assert [(r.word, r.n) for r in mine] == [(w, n) for _, w, n in want]


def test_filters_return_subsequences(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(["a", "bb", "ccc", "dddd", "é", ""]), max_size=8), min_size=1,
                    max_size=5))
    def check(token_lists):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(token_lists)], "id int, t array<string>")
        out = collect(token_filter(df, "t", "k", keep=[["a", "dddd", "é"]], drop=[["é"]], min_chars=1), "k")
        for i, toks in enumerate(token_lists):
            assert out[i] == [t for t in toks if t in ("a", "dddd")]
    check()
