"""Licence notices in documents, found by an exact set-similarity join with notice templates.

A text is cut into blocks of BLOCK words, each starting half a block after the last, so
that a notice stands whole in one of them however its lines are wrapped.  A block matches
a template if it holds at least a given share of the template's distinct words.  Words are
ordered from rare to frequent over the whole corpus, so that a match must share one of the
template's first few words; the block's number of words and the places of the shared word
rule out most of the rest before the overlap is counted (prefix, length and positional
filters: Xiao et al., 2008).  Short templates are names of licences; for these only words
side by side count, since a few short words soon meet in a block by chance.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, small_side, words
from verbaspark.llm.decontamination import row_key

BROADCAST_ROWS = 1_000_000
CONTAINMENT = 0.8
BLOCK = 128  # words; a notice spread over up to half as many is never cut
NAME_WORDS = 5  # templates of so many distinct words or fewer are names, whose words stand side by side

# Phrases that name a licence wherever their words stand together.
PHRASES = {"mit": ("mit", "license"), "apache": ("apache", "license"), "gpl": ("general", "public", "license")}

# Notices by which texts state their licence.  Of up to four distinct words all must be there.
TEMPLATES = [
    ("mit", "under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Apache License, Version 2.0"),
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "under the BSD License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
]


def template_words(text: str) -> list[str]:
    """The distinct words of an ASCII template."""
    return sorted(set("".join(c if c.isalnum() else " " for c in text.lower()).split()))


def template_hits(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored (id, key, n_words, hits) of every row: where words of templates and phrases stand, in order, as (at, word)."""
    known = sorted({w for _, text in templates for w in template_words(text)} | {w for phrase in PHRASES.values() for w in phrase})
    hit = lambda word, at: F.when(word.isin(known), F.struct(at.alias("at"), word.alias("word")))
    split = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), words(F.col(text_col)).alias("words"))
    return saved(split.select("id", "key", F.size("words").cast("long").alias("n_words"),
                              F.filter(F.transform("words", hit), lambda h: h.isNotNull()).alias("hits")), "template_words")


def matching_blocks(hits: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = CONTAINMENT) -> DataFrame:
    """(key, block, template, label, shared, score): every block that holds at least ``threshold`` of a template's words.

    ``hits`` comes from ``template_hits``; ``templates`` is a short list of (label, text).  Block b begins at word
    b * BLOCK / 2; ``shared`` lists the template's words in it; for a name, the most of them that stand within as many words.
    """
    known = [(label, template_words(text)) for label, text in templates]
    frequency = {r.word: r["n"] for r in hits.select(F.explode("hits.word").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    order = lambda found: sorted(found, key=lambda w: (frequency.get(w, 0), w))
    rows = []
    for number, (label, found) in enumerate(known):
        needed = ceil(threshold * len(found) - 1e-9)
        ordered = order(found)
        rows += [(word, number, label, ordered, place, needed) for place, word in enumerate(ordered[:len(found) - needed + 1])]
    prefixes = hits.sparkSession.createDataFrame(
        rows, "word string, template int, label string, wanted array<string>, place int, needed int")

    first = sorted({r[0] for r in rows})
    spot = lambda h, i: F.when(h.word.isin(first), F.struct(h["at"].alias("at"), h.word.alias("word"), i.alias("i")))
    half = BLOCK // 2
    spots = (hits.select("key", "hits", F.explode(F.filter(F.transform("hits", spot), lambda s: s.isNotNull())).alias("spot"))
             .select("key", "spot.word", F.slice("hits", F.greatest(F.col("spot.i") - BLOCK, F.lit(0)) + 1, F.lit(2 * BLOCK + 1)).alias("near"),
                     F.explode(F.array(F.floor(F.col("spot.at") / half), F.floor(F.col("spot.at") / half) - 1)).alias("block"))
             .where("block >= 0"))
    inside = F.filter("near", lambda h: (h["at"] >= F.col("block") * half) & (h["at"] < F.col("block") * half + BLOCK))
    ranked = F.array(*[F.lit(w) for w in order({w for _, found in known for w in found})])
    held = (spots.select("key", "block", "word", inside.alias("inside"))
            .withColumn("held", F.array_intersect(ranked, F.transform("inside", lambda h: h.word))))
    at = F.array_position("held", F.col("word")) - 1
    possible = F.least(F.size("wanted") - F.col("place"), F.size("held") - at) + F.least(F.col("place"), at)
    size = F.size("wanted")
    beside = lambda h: F.transform(F.filter("inside", lambda g: (g["at"] >= h["at"]) & (g["at"] < h["at"] + size)), lambda g: g["word"])
    runs = F.transform("inside", lambda h: F.array_intersect("wanted", beside(h)))
    together = F.array_max(F.transform(runs, lambda run: F.struct(F.size(run).alias("n"), run.alias("run"))))["run"]
    shared = F.when(size <= NAME_WORDS, together).otherwise(F.array_intersect("wanted", "held"))
    return (held.join(F.broadcast(prefixes), "word")  # one row per word of the templates' prefixes
            .where((F.size("held") >= F.col("needed")) & (possible >= F.col("needed")))
            .withColumn("shared", shared).where(F.size("shared") >= F.col("needed"))
            .select("key", "block", "template", "label", "shared", (F.size("shared") / size).alias("score")).distinct())


def closest(found: Column, hits: Column) -> Column:
    """The matches of a document that no closer template accounts for.

    A notice also holds most words of its near variants.  A match is accounted for if its words
    are among those of fuller matches, and occur no more often than these do.
    """
    def times(match: Column) -> Column:
        return F.array_min(F.transform(match["shared"], lambda word: F.size(F.filter(hits, lambda h: h["word"] == word))))

    def closer(a: Column, b: Column) -> Column:
        return ((F.size(F.array_except(b["shared"], a["shared"])) == 0) &
                ((F.size(a["shared"]) > F.size(b["shared"])) | (a["score"] > b["score"])))

    counted = F.transform(found, lambda m: F.struct(m["label"].alias("label"), m["score"].alias("score"), m["shared"].alias("shared"), times(m).alias("times")))
    accounted = lambda b: F.aggregate(F.filter(counted, lambda a: closer(a, b)), F.lit(0), lambda total, a: total + a["times"])
    return F.when(F.size(found) > 1, F.transform(F.filter(counted, lambda b: b["times"] > accounted(b)), lambda m: m["label"])).otherwise(found["label"])


def phrase_places(hits: Column, phrases: dict[str, tuple[str, ...]] = PHRASES) -> Column:
    """Array of (place, label) for every phrase whose words stand one after the other."""
    def name(h: Column, i: Column) -> Column:
        label = F.lit(None).cast("string")
        for key, phrase in phrases.items():
            same = h["word"] == phrase[0]
            for step, word in enumerate(phrase[1:], 1):
                following = F.get(hits, i + step)
                same = same & (following["word"] == word) & (following["at"] == h["at"] + step)
            label = F.when(same, F.lit(key)).otherwise(label)
        return F.struct(h["at"].cast("long").alias("place"), label.alias("label"))

    return F.filter(F.transform(hits, name), lambda p: p["label"].isNotNull())


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 templates: list[tuple[str, str]] = TEMPLATES, threshold: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of every document; null text counts as empty.

    ``labels`` joins those of the phrases and of all matching templates; ``score`` is the largest
    share of a template's words in one block, 0 below the threshold.
    """
    hits = template_hits(docs, templates, id_col, text_col)
    best = (matching_blocks(hits, templates, threshold).groupBy("key", "template", "label")
            .agg(F.max(F.struct("score", "shared")).alias("best")))
    found = saved(best.groupBy("key").agg(F.collect_list(F.struct("label", "best.score", "best.shared")).alias("found")), "notices")
    none = F.array().cast("array<struct<place:bigint,label:string>>")
    places = F.when(F.array_contains("hits.word", "license"), phrase_places(F.col("hits"))).otherwise(none)
    joined = (hits.join(small_side(found, BROADCAST_ROWS), "key", "left")
              .select("id", "n_words", places.alias("places"), F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
                      F.when(F.col("found").isNotNull(), closest(F.col("found"), F.col("hits"))).otherwise(F.array().cast("array<string>")).alias("noticed")))
    join_labels = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
                         F.array_min("places.place").alias("first_word"), F.array_max("places.place").alias("last_word"),
                         join_labels(F.col("places.label")).alias("base_labels"),
                         join_labels(F.concat("places.label", "noticed")).alias("labels"), "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document."""
    return license_scan(documents(spark, folder))
