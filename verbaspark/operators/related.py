"""The most similar documents within a time range, found by comparing blocks of documents.

Similarity is the cosine of TF-IDF vectors.  Frequent words are in nearly all documents, so an
index of words would write down nearly every pair.  Here documents are dealt into blocks of
one period and bounded size instead, and each task compares two blocks whose periods are near
enough, as a product of matrices.  Only the best partners of each document leave the task, so
that storage grows with the documents and not with their pairs.  Every pair is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.operators.features import term_counts, term_idf
from verbaspark.session import ship, stored

BLOCK = 4096  # documents per block, about
ROWS = 256  # documents of a block that are compared with the other block at a time
RARE_WORDS = 12  # words per document that are looked up one by one
SCALE = 1_000_000  # similarity is rounded to 6 places

ship(__name__)


def weighted_words(docs: DataFrame, key: str, at: str, tokens: str, min_doc_freq: int) -> DataFrame:
    """(id, at, terms, weights): the words of each document, rarest first, and their TF-IDF, scaled to length 1 per document.

    Words of weight 0 are left out, and documents without others.
    """
    word = F.struct((-F.col("idf")).alias("frequency"), "term", (F.col("count") * F.col("idf")).alias("weight"))
    words = (term_counts(docs, key, tokens).join(term_idf(docs, key, tokens, min_doc_freq).where("idf > 0"), "term")
             .groupBy(F.col(key).alias("id")).agg(F.array_sort(F.collect_list(word)).alias("words")))
    length = F.sqrt(F.aggregate("words.weight", F.lit(0.0), lambda total, w: total + w * w))
    return (words.join(docs.select(F.col(key).alias("id"), F.unix_micros(at).alias("at")), "id")
            .select("id", "at", F.col("words.term").alias("terms"), F.transform("words.weight", lambda w: w / length).alias("weights")))


def block_pairs(docs: DataFrame, block: int) -> DataFrame:
    """(period, block, first, second): for every block, the pairs of blocks of the same or adjacent periods that it is in."""
    blocks = (docs.groupBy("period").count()
              .select("period", F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / block).cast("int"))).alias("block")))
    name = F.struct("period", "block")
    later = blocks.select(name.alias("second"), F.explode(F.array(F.col("period"), F.col("period") - 1)).alias("period"))
    pairs = blocks.select("period", name.alias("first")).join(later, "period").where("first <= second").select("first", "second")
    return pairs.select(F.explode(F.array_distinct(F.array("first", "second"))).alias("own"), "first", "second").select("own.*", "first", "second")


def best_partners(similar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` largest positive entries of each row; of equals the leftmost."""
    width = similar.shape[1]
    order = similar * width + np.arange(width - 1, -1, -1)
    best = np.argpartition(order, width - k, axis=1)[:, width - k:] if k < width else np.broadcast_to(np.arange(width), similar.shape)
    rows = np.repeat(np.arange(len(similar)), best.shape[1])
    columns = best.ravel()
    found = similar[rows, columns] > 0
    return rows[found], columns[found]


def compare_blocks(docs: pa.Table, micros: int, k: int, rare_words: int) -> pa.Table:
    """(id, related_id, similarity): the best partners that documents of two blocks have in the other block, or in their only one.

    The ``rare_words`` rarest words of a document are looked up one by one, the others are multiplied for many documents at once.
    """
    docs = docs.combine_chunks().sort_by("id")
    first = np.array([own == a for own, a in zip(docs["own"].to_pylist(), docs["first"].to_pylist())])
    alone = bool(first.all())
    ids, at = docs["id"].to_numpy(), docs["at"].to_numpy()
    terms, weights = docs["terms"].combine_chunks(), docs["weights"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
    words = terms.flatten().dictionary_encode()
    codes, values = words.indices.to_numpy(), weights.flatten().to_numpy()
    left, right = np.flatnonzero(first), np.arange(len(ids)) if alone else np.flatnonzero(~first)
    table = np.zeros((len(words.dictionary), len(right)))
    for column, doc in enumerate(right):
        table[codes[ends[doc]:ends[doc + 1]], column] = values[ends[doc]:ends[doc + 1]]
    found = []
    for start in range(0, len(left) if len(right) else 0, ROWS):
        some = left[start:start + ROWS]
        split = np.minimum(ends[some] + rare_words, ends[some + 1])
        products = np.stack([values[ends[d]:middle] @ table[codes[ends[d]:middle]] for d, middle in zip(some, split)])
        places = [np.arange(middle, ends[d + 1]) for d, middle in zip(some, split)]
        row, place = np.repeat(np.arange(len(some)), list(map(len, places))), np.concatenate(places)
        frequent, column = np.unique(codes[place], return_inverse=True)
        others = np.zeros((len(some), len(frequent)))
        others[row, column] = values[place]
        products += others @ table[frequent]
        similar = np.floor(products * SCALE + 0.5).astype(np.int64)
        similar[(np.abs(at[some][:, None] - at[right]) > micros) | (ids[some][:, None] == ids[right])] = 0
        rows, columns = best_partners(similar, k)
        found.append((ids[some[rows]], ids[right[columns]], similar[rows, columns]))
        if not alone:
            columns, rows = best_partners(similar.T, k)
            found.append((ids[right[columns]], ids[some[rows]], similar[rows, columns]))
    a, b, similarity = map(np.concatenate, zip(*found)) if found else (ids[:0], ids[:0], np.zeros(0))
    return pa.table({"id": a, "related_id": b, "similarity": similarity / SCALE})


def related_documents(docs: DataFrame, key: str, at: str, tokens: str, hours: int = 24, k: int = 5,
                      min_doc_freq: int = 3, rare_words: int = RARE_WORDS, block: int = BLOCK) -> DataFrame:
    """(id, rank, related_id, similarity): up to ``k`` most similar documents at most ``hours`` before or after.

    ``docs`` has one row per ``key``, with a timestamp ``at`` and a token array.  Similarity
    is rounded to 6 places and above 0; ties go to the smaller id.
    """
    micros = hours * 3_600_000_000
    words = stored(weighted_words(docs.select(key, at, tokens), key, at, tokens, min_doc_freq)
                   .withColumn("period", F.floor(F.col("at") / micros)), "document_words")
    pairs = block_pairs(words, block)
    sizes = words.groupBy("period").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = words.join(sizes, "period").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    kind = docs.schema[key].dataType.simpleString()
    near = (dealt.join(pairs, ["period", "block"]).select("id", "at", "terms", "weights", F.struct("period", "block").alias("own"), "first", "second")
            .groupBy("first", "second").applyInArrow(lambda rows: compare_blocks(rows, micros, k, rare_words), f"id {kind}, related_id {kind}, similarity double"))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "related_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "related_id", "similarity")
