"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; each is 1 if it is set in more than half of
the hashes of the document's word shingles.  Documents whose fingerprints differ in
at most ``max_distance`` bits are linked, and linked documents form components.

Links are found by multi-index hashing (Norouzi et al., 2012).  The fingerprint is
cut into segments; if two fingerprints differ in d bits, at least one of m segments
differs in at most d // m.  So each distinct fingerprint is stored in one table per
segment, the small Hamming ball around each of its segment values is looked up
there, and the full distance of every match is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, ship, texts
from verbaspark.llm.components import connected_components

BITS = 64
SEGMENTS = 3
SEED = 42
CHUNK = 4096

ship(__name__)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the UTF-8 text's word shingles; 0 if it has no word."""
    found = text.lower().split()
    if not found:
        return 0
    runs = [found[i:] for i in range(min(shingle_words, len(found)))]
    shingles = map(b" ".join, zip(*runs))
    total = len(runs[-1])
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, CHUNK):
        size = min(CHUNK, total - start)
        hashes = np.fromiter((digest(next(shingles), SEED) for _ in range(size)), dtype="<u8", count=size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) for every row; null text counts as empty.  Bits are held in a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in texts(batch.column(1))]
            bits = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "id long, fingerprint long")


def segment_values(segments: int) -> list[tuple[Column, int]]:
    """The segments of the fingerprint as unsigned values, with their widths; widths differ by one at most."""
    cuts = [round(BITS * i / segments) for i in range(segments + 1)]
    return [(F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)), high - low)
            for low, high in zip(cuts, cuts[1:])]


def ball(number: int, value: Column, width: int, radius: int) -> Column:
    """Keys of segment values at most ``radius`` bits from ``value``.

    Of two values that differ in a pattern of bits, only the one with a 0 at the
    pattern's lowest bit reaches the other, so a match is found once.
    """
    masks = [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
    lowest = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m & -m).cast("long").alias("low")) for m in masks])
    reached = F.filter(lowest, lambda m: value.bitwiseAND(m.low) == 0)
    return F.transform(reached, lambda m: F.struct(F.lit(number).alias("segment"), value.bitwiseXOR(m.mask).alias("value")))


def links(distinct: DataFrame, max_distance: int, segments: int = SEGMENTS) -> DataFrame:
    """(a, b): every pair of distinct fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has one column of distinct fingerprints.  Copies share a fingerprint,
    and light edits flip only the few bits whose counts are nearly even, so a group of
    copies has few distinct fingerprints however large it is.
    """
    cut = segment_values(segments)
    stored = F.array(*[F.struct(F.lit(i).alias("segment"), v.alias("value")) for i, (v, _) in enumerate(cut)])
    probes = F.concat(*[ball(i, v, width, max_distance // segments) for i, (v, width) in enumerate(cut)])
    table = distinct.select(F.col("fingerprint").alias("b"), F.inline(stored))
    lookups = distinct.select(F.col("fingerprint").alias("a"), F.inline(probes))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    same = (lookups.segment == table.segment) & (lookups.value == table.value)
    return lookups.join(table, same & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest id among the documents reachable over links,
    itself included.  Empty and null texts have fingerprint 0 and are linked like
    any other; rows without an id keep their row and never name a component.
    """
    marks = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    labels = saved(connected_components(links(marks.select("fingerprint").distinct(), max_distance)), "components")
    linked = labels.join(first, labels.node == first.fingerprint).select("node", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("node", "component_id")
    groups = (first.join(named, first.fingerprint == named.node, "left")
              .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return marks.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint of four-word shingles and its component at 4 bits or fewer."""
    found = near_duplicates(documents(spark, folder), shingle_words=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
