"""Document quality: simple text counts and an n-gram likelihood ratio against trusted text.

A document is scored by how much likelier its words and word pairs are in trusted
documents than in the whole corpus: the sum, over its n hashed unigrams and bigrams,
of log(P(bucket | trusted) / P(bucket | corpus)), divided by the square root of n,
with which chance differences grow.  Buckets whose two frequencies differ no more than
chance allows count as 0 (likelihood-ratio test: Dunning, 1993), so that a few telling
words are not drowned in a long text.  The idea follows importance weights over hashed
n-grams (Xie et al., 2023), used here as a fixed test of every document instead of for
sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, ship, small_side, texts

BUCKET_BITS = 21
CHUNK = 1 << 20  # n-grams that are counted at a time
BLOCK = 4096  # buckets whose counts travel in one row
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BROADCAST_IDS = 4_000_000  # trusted ids that are sent to every task, at most; more are joined by a shuffle
SIGNIFICANCE = 16.0  # least likelihood-ratio statistic of a bucket that counts; chance reaches it once in 16,000 times
MAX_LOSS = 0.005  # share of trusted documents that may score below the threshold
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))

ship(__name__)


@dataclass(frozen=True)
class QualityModel:
    """Log ratio per n-gram bucket and the lowest score of a document that is kept."""
    log_ratio: np.ndarray
    threshold: float


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of a document's words and adjacent word pairs."""
    pairs = hashes[:-1] * MIX + hashes[1:]
    return ((np.concatenate([hashes, pairs]) * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words inside word windows that occur twice or more in the text, first occurrences included."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    key = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        key = (key + hashes[i:i + n]) * MIX
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbol characters, repeated lines and repeated words of a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes))


def normalised_ratio(hashes: np.ndarray, log_ratio: np.ndarray) -> float:
    ratios = log_ratio[buckets(hashes)]
    return float(ratios.sum(dtype=np.float64) / np.sqrt(len(ratios))) if len(ratios) else 0.0


def passes(text: bytes, log_ratio: np.ndarray, threshold: float) -> bool:
    """Whether a document is kept, decided as in ``score_documents``."""
    hashes = word_hashes(text.split())
    return (len(hashes) >= MIN_WORDS and normalised_ratio(hashes, log_ratio) >= threshold
            and 100 * repeated_words(hashes) <= MAX_REPEAT_PERCENT * len(hashes))


def packed(counts: np.ndarray) -> bytes:
    """The counts of a block in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // BLOCK}").astype(np.int64)


def add_blocks(rows: pa.Table) -> pa.Table:
    """The sum of several counts of the same block."""
    total = np.zeros(BLOCK, dtype=np.int64)
    for counts in rows["counts"]:
        total += unpacked(counts.as_py())
    return pa.table({"block": rows["block"][:1], "counts": pa.array([packed(total)], pa.binary())})


def ngram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """N-grams per bucket over all rows; each task adds up its own rows first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        held, size = [], 0
        for batch in batches:
            for text in texts(batch.column(0)):
                held.append(buckets(word_hashes(text.split())))
                size += len(held[-1])
                if size >= CHUNK:
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held, size = [], 0
        if size:
            total += np.bincount(np.concatenate(held), minlength=len(total))
        blocks = total.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([packed(blocks[i]) for i in used], pa.binary())], ["block", "counts"])

    rows = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "block long, counts binary")
    found = rows.groupBy("block").applyInArrow(add_blocks, "block long, counts binary").toArrow()  # one row per block at most
    counts = np.zeros(1 << BUCKET_BITS)
    for block, data in zip(found["block"].to_pylist(), found["counts"].to_pylist()):
        counts[block * BLOCK:(block + 1) * BLOCK] = unpacked(data)
    return counts


def log_ratios(raw: np.ndarray, target: np.ndarray, significance: float = SIGNIFICANCE) -> np.ndarray:
    """log(P(bucket | target) / P(bucket | raw)) where the target differs from the rest of ``raw`` by more than chance, else 0."""
    share = target.sum() / max(raw.sum(), 1.0)
    rest = np.maximum(raw - target, 0)
    statistic = np.zeros(len(raw))
    for seen, expected in ((target, raw * share), (rest, raw * (1 - share))):
        known = (seen > 0) & (expected > 0)
        statistic[known] += 2 * seen[known] * np.log(seen[known] / expected[known])
    return np.where(statistic >= significance, np.log((target + 0.5) / (raw * share + 0.5)), 0.0)


def fit_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_loss: float = MAX_LOSS) -> QualityModel:
    """Fit the ratio on all of ``docs`` and on all trusted rows among them.

    ``trusted_ids`` has one column of ids.  The threshold is the score below which
    ``max_loss`` of the trusted rows lie.  A row's own words would raise its score, so for
    this each half of the rows is scored by a ratio fitted on the other half.  With no
    trusted row every document passes.
    """
    key = trusted_ids.columns[0]
    chosen = small_side(trusted_ids.select(F.col(key).alias("trusted_id")).dropna().distinct(), BROADCAST_IDS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    trusted = saved(rows.join(chosen, F.col("id") == F.col("trusted_id"), "left_semi"), "trusted")
    first = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0
    halves = [trusted.where(first), trusted.where(~first)]
    corpus, counts = ngram_counts(docs, text_col), [ngram_counts(half) for half in halves]
    scored = [score_documents(half, QualityModel(log_ratios(corpus, other), -np.inf), "id") for half, other in zip(halves, reversed(counts))]
    held_out = scored[0].union(scored[1]).where(f"n_words >= {MIN_WORDS}")
    # rounded, since the exact percentile keeps a counter per distinct score
    threshold = held_out.agg(F.percentile(F.round("score", 4), F.lit(max_loss))).first()[0]
    return QualityModel(log_ratios(corpus, sum(counts)), -np.inf if threshold is None else threshold)


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, its score and whether it is kept.

    Null text counts as empty; a text without words scores 0 and fails the word limit.
    """
    log_ratio, threshold = model.log_ratio.astype(np.float32), float(model.threshold)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch.column(1)):
                words = text.split()
                hashes = word_hashes(words)
                rows.append((*text_counts(text, words, hashes), normalised_ratio(hashes, log_ratio)))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        score, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (scored.withColumnRenamed("id", id_col).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= F.lit(threshold))))


def keep_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    log_ratio, threshold, place = model.log_ratio.astype(np.float32), float(model.threshold), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [passes(text.encode() if text else b"", log_ratio, threshold) for text in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(verdicts, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return documents(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = documents(spark, folder)
    return score_documents(docs, fit_quality(docs, trusted_documents(spark, folder)))
