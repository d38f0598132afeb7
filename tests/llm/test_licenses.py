import random

from verbaspark.llm.decontamination import row_key
from verbaspark.llm.licenses import BLOCK, NAME_WORDS, PHRASES, TEMPLATES, document_licenses, license_scan, matching_blocks, template_hits, template_words
from tests.conftest import data_dir
from tests.llm.test_decontamination import split


def base(text: str | None) -> tuple:
    found = split(text)
    places = [(s, label) for label, phrase in PHRASES.items() for s in range(len(found)) if tuple(found[s:s + len(phrase)]) == phrase]
    starts = [s for s, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p for _, p in places}))


def test_base_columns_match_plain_search(spark, odd_documents):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id: tuple(r)[1:6] for r in document_licenses(spark, folder).collect()} == {i: base(t) for i, t in texts.items()}
    odd = odd_documents.union(spark.createDataFrame(
        [(30, "MIT\nLicense, mit license. General Public License", "en", "a", 0), (31, "license mit license", "en", "a", 0)], odd_documents.schema))
    want = sorted(((r.doc_id, *base(r.text)) for r in odd.collect()), key=str)
    assert sorted((tuple(r)[:6] for r in license_scan(odd).collect()), key=str) == want


def blocks(text: str | None) -> list[list[str]]:
    found = split(text)
    return [found[start:start + BLOCK] for start in range(0, len(found), BLOCK // 2)]


def share(template: list[str], block: list[str]) -> float:
    """The share of a template's words in a block; of a name's, in as many words side by side."""
    n = len(template) if len(template) <= NAME_WORDS else len(block)
    return max(len(set(template) & set(block[i:i + n])) for i in range(len(block))) / len(template)


def test_join_finds_every_block_above_the_threshold(spark):
    filler = " ".join(f"w{i}" for i in range(100))
    texts = [text for _, text in TEMPLATES] + [
        "released today under an MIT style license", "Released under MIT", "the terms of this file and the public license version 2 0 mozilla",
        "first line\nLicensed under the Apache License, Version 3\nlast", "nothing here", None, f"{filler} apache {filler} license 2 0 {filler}",
        f"{filler} the bsd w w w\nw license under {filler} {filler} Mozilla\n\n public {filler[:150]} license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    keys = {r.key: r.doc_id for r in docs.select("doc_id", row_key("doc_id", "text").alias("key")).collect()}
    hits = template_hits(docs)
    for threshold in (0.5, 0.8, 1.0):
        want = set()
        for i, text in enumerate(texts):
            for b, block in enumerate(blocks(text)):
                for number, (label, template) in enumerate(TEMPLATES):
                    known = template_words(template)
                    if share(known, block) >= threshold:
                        want.add((i, b, number, label, round(share(known, block), 9)))
        got = matching_blocks(hits, threshold=threshold).collect()
        assert {(keys[r.key], r.block, r.template, r.label, round(r.score, 9)) for r in got} == want and len(got) == len(want)


def test_labels_are_those_of_all_matching_blocks(spark):
    """With templates that share no words, none accounts for another."""
    templates = [("a", "one two three four five six seven"), ("b", "b1 b2 b3 b4 b5 b6"), ("c", "nine ten")]
    rng = random.Random(5)
    known = [w for _, text in templates for w in text.split()]
    texts = [" ".join(rng.choice(known) if rng.random() < 0.12 else "x" for _ in range(rng.choice([5, 60, 130, 400]))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.labels, round(r.score, 9)) for r in license_scan(docs, templates=templates).collect()}
    for i, text in enumerate(texts):
        shares = [(share(t.split(), block), label) for block in blocks(text) for label, t in templates]
        match = [(part, label) for part, label in shares if part >= 0.8]
        assert got[i] == (",".join(sorted({label for _, label in match})), round(max(match, default=(0.0,))[0], 9))


def test_method_adds_labels_and_keeps_base_ones(spark):
    docs = spark.createDataFrame([(1, "Intro\nLicensed under CC BY-NC 4.0."), (2, "see the MIT license")], "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan(docs).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].score) == ("", "cc-by-nc", 1.0)
    assert (got[2].labels, got[2].score) == ("mit", 0.0)
    assert license_scan(docs.limit(0)).collect() == []


def test_wrapped_notices_are_found(spark):
    texts = {"bsd": "x\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
             "mpl": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_scan(docs).collect()} == {label: label for label in texts}


def test_every_notice_of_a_line_counts_but_no_weaker_variant(spark):
    bsd, by = (next(text for label, text in TEMPLATES if label == name) for name in ("bsd", "cc-by"))
    texts = {"bsd,cc-by": f"{bsd}. {by}", "cc-by": "Licensed under CC BY 4.0.", "cc-by-nc": "Licensed under CC BY-NC 4.0.",
             "cc-by,cc-by-nc": "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.",
             "cc-by-nc,cc-by-sa": "Licensed under CC BY-SA 4.0. Licensed under CC BY-NC 4.0."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_scan(docs).collect()} == {label: label for label in texts}


def test_words_of_a_notice_may_stand_apart_and_repeat(spark):
    bsd = next(text for label, text in TEMPLATES if label == "bsd")
    texts = {"bsd": " and so on it goes ".join(bsd.split()[:13]), "cc-by-nc": "Licensed under CC BY-NC 4.0.\nOther words follow here.\n" * 40,
             "lgpl": "GNU Lesser General Public\nLicense", "apache,gpl": "Apache License, Version 2.0, or GNU General\nPublic License"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: r.labels for r in license_scan(docs).collect()}
    assert got == {label: label for label in texts} | {"lgpl": "gpl,lgpl"}


def test_short_words_near_a_notice_make_no_licence(spark):
    """German 'mit' before a notice of another licence, made up for the test."""
    texts = {"apache": "und mit der\nLicensed under the Apache License, Version 2.0.", "cc-by-nc": "nd on the nd.\nLicensed under CC BY-NC 4.0."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_scan(docs).collect()} == {label: label for label in texts}
