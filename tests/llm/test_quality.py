import re

import numpy as np
import pyarrow as pa

from verbaspark.llm.quality import BLOCK, add_blocks, fit_quality, keep_documents, log_ratios, ngram_counts, packed, score_documents, unpacked


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def corpus(spark):
    """Made-up sentences: good ones repeat one vocabulary, junk ones carry symbols on every word."""
    good = [(i, " ".join(f"{w}{(i + k * k + k // 7) % 11}" for k, w in enumerate("river stone light garden window paper music".split() * 5)), "x")
            for i in range(200)]
    junk = [(1000 + i, " ".join(f"{w}{(i + k * k + k // 3) % 11}$$#" for k, w in enumerate("zzq blip crun".split() * 9)), "x") for i in range(40)]
    return spark.createDataFrame(good + junk, "doc_id long, text string, id string"), [i for i, _, _ in good]


def test_junk_goes_and_good_text_stays(spark):
    docs, good = corpus(spark)
    trusted = spark.createDataFrame([(i,) for i in good if i % 2], "doc_id long")
    model = fit_quality(docs, trusted)
    kept = {r.doc_id for r in score_documents(docs, model).where("kept").collect()}
    assert kept == set(good)
    rows = keep_documents(docs, model)
    assert rows.columns == docs.columns and {r.doc_id for r in rows.collect()} == kept


def test_a_few_rejected_words_in_a_long_text_are_enough(spark):
    """Made-up texts of one vocabulary; some hold two words that trusted texts never use."""
    def text(i: int) -> str:
        words = [f"w{(i * 31 + k * k + k * i) % 397}" for k in range(120)]
        return " ".join(words[:60] + ["vile", "scum"] * (i % 10 == 0) + words[60:])

    docs = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(1000) if i % 10 and i % 2], "doc_id long")
    rejected = {r.doc_id for r in score_documents(docs, fit_quality(docs, trusted)).where("NOT kept AND NOT base_failed").collect()}
    assert rejected >= {i for i in range(1000) if i % 10 == 0}
    assert len(rejected) <= 110


def test_counts_match_plain_rules(spark, odd_documents):
    phrase = "one two three four five six seven eight"
    texts = [f"{phrase} gap {phrase}\nline\nline\n  \n  \nline ", "é# ü* x <b>|", f"{phrase} {phrase} {phrase}", "a " * 30]
    docs = spark.createDataFrame([(10 + i, t, None, None, None) for i, t in enumerate(texts)], odd_documents.schema).union(
        odd_documents.where("doc_id IS NULL OR doc_id <> 5"))
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long"))
    got = sorted(((r.doc_id, *r[1:6]) for r in score_documents(docs, model).collect()), key=str)
    assert got == sorted(((r.doc_id, *counts(r.text)) for r in docs.collect()), key=str)
    failed = {r.doc_id for r in score_documents(docs, model).where("base_failed").collect()}
    assert failed >= {2, 3, 4, 12, 13}


def test_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    model = fit_quality(none, none.select("doc_id"))
    assert score_documents(none, model).collect() == [] and keep_documents(none, model).collect() == []


def test_every_trusted_document_counts(spark):
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 25), k -> concat('w', (id * k) % 50))) AS text")
    trusted = docs.where("doc_id % 8 <> 0")
    model = fit_quality(docs, trusted.select("doc_id"))
    assert np.array_equal(model.log_ratio, log_ratios(ngram_counts(docs), ngram_counts(trusted)))


def test_counts_travel_in_as_few_bytes_as_they_need():
    few, many = np.arange(BLOCK) % 200, np.arange(BLOCK) * 70_000
    assert len(packed(few)) == BLOCK and len(packed(many)) == 4 * BLOCK
    total = add_blocks(pa.table({"block": [7, 7, 7], "counts": [packed(few), packed(few), packed(many)]}))
    assert total["block"].to_pylist() == [7] and np.array_equal(unpacked(total["counts"][0].as_py()), 2 * few + many)
