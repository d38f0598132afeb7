"""Term features in closed form."""

import math


from verbaspark.operators.features import hashed_term_counts, naive_bayes_table, term_idf, vocabulary

DOCS = [(1, ["a", "a", "b"]), (2, ["a", "c"]), (3, ["a", "b"]), (4, ["d"])]


def test_idf_with_minimum_document_frequency(spark):
    docs = spark.createDataFrame(DOCS, "id int, t array<string>")
    got = {r.term: (r.doc_freq, r.idf) for r in term_idf(docs, "id", "t", 2).collect()}
    assert got["a"] == (3, math.log(5 / 4)) and got["b"] == (2, math.log(5 / 3))
    assert got["c"] == (1, 0.0) and got["d"] == (1, 0.0)


def test_hashed_counts_sum_to_token_count_and_buckets_depend_on_term(spark):
    docs = spark.createDataFrame(DOCS, "id int, t array<string>")
    rows = hashed_term_counts(docs, "id", "t", 16).collect()
    per_doc = {}
    bucket_of = {}
    for r in rows:
        per_doc[r.id] = per_doc.get(r.id, 0) + r["count"]
        assert bucket_of.setdefault(r.term, r.bucket) == r.bucket and 0 <= r.bucket < 16
    assert per_doc == {i: len(t) for i, t in DOCS}


def test_vocabulary_orders_by_falling_frequency(spark):
    docs = spark.createDataFrame(DOCS, "id int, t array<string>")
    rows = sorted(vocabulary(docs, "id", "t").collect(), key=lambda r: r.term_index)
    assert [r.term_index for r in rows] == list(range(4))
    assert rows[0].term == "a" and rows[0].corpus_count == 4 and rows[0].doc_count == 3
    counts = [r.corpus_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_naive_bayes_closed_form(spark):
    docs = spark.createDataFrame([(1, ["a", "b"], 1), (2, ["a", "a"], 0), (3, ["c"], 1)],
                                 "id int, t array<string>, label int")
    got = {(r.label, r.term): (r.log_prior, r.log_weight)
           for r in naive_bayes_table(docs, "id", "t", "label", min_doc_freq=0).collect()}
    idf = {"a": math.log(4 / 3), "b": math.log(4 / 2), "c": math.log(4 / 2)}
    t = {(1, "a"): idf["a"], (1, "b"): idf["b"], (1, "c"): idf["c"], (0, "a"): 2 * idf["a"]}
    for label, n_c in ((0, 1), (1, 2)):
        t_c = sum(v for (c, _), v in t.items() if c == label)
        for term in "abc":
            prior, weight = got[(label, term)]
            assert math.isclose(prior, math.log((n_c + 1) / 5))
            assert math.isclose(weight, math.log((t.get((label, term), 0.0) + 1) / (t_c + 3)))
    assert len(got) == 6
