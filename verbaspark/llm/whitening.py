"""Whitening of embeddings from an exact integer covariance.

Entries become integer levels, so that sums of products are exact and do not depend on
how rows are dealt to tasks.  The products are found bit-sliced: the levels of one
dimension, less its smallest level, are split into bit planes, each packed across rows
into 64-bit words.  The product sum of two dimensions is then the number of rows set in
both planes of every pair of planes, weighted by the planes' powers of two: an AND and a
population count per word.  The sums are centred as integers before they become floats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, ship

SCALE, OFFSET = 1024, 100_000
MAX_LEVEL = 1 << 40
BLOCK_ROWS = 4096
COMPONENTS = 8
WHOLE = pa.decimal128(38, 0)

ship(__name__)


@dataclass(frozen=True)
class Fit:
    """Exact sums over all vectors and the whitening projection they give."""
    n: int
    low: np.ndarray  # smallest level of each dimension
    sums: np.ndarray  # of the levels less ``low``, as Python integers
    span: int  # largest level less ``low``
    projection: np.ndarray  # one column per component, already divided by its standard deviation
    explained: np.ndarray  # share of the variance per component; 0 for one without variance


def levels(vectors: pa.Array) -> np.ndarray:
    """floor(SCALE * entry) + OFFSET, one row per vector; all vectors have the same length."""
    scaled = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * SCALE).reshape(len(vectors), -1)
    if len(scaled) and np.abs(scaled).max() >= MAX_LEVEL:
        raise ValueError(f"an entry is beyond {MAX_LEVEL // SCALE}, too large for exact sums")
    return scaled.astype(np.int64) + OFFSET


def whole(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], WHOLE)


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector has only finite entries and the most frequent length (of ties, the shortest)."""
    vector = F.col(vector_col)
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = df.where((F.size(vector) > 0) & ~broken).select(F.col(id_col).alias("id"), vector.cast("array<double>").alias("vector"))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (common.width if common else 0))


def level_totals(rows: DataFrame) -> list:
    """(dimension, n, low, high, total) of the levels of each dimension."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = levels(batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(x.shape[1]), pa.int32()), pa.array([len(x)] * x.shape[1], pa.int64()),
                     pa.array(x.min(axis=0)), pa.array(x.max(axis=0)), whole(x.sum(axis=0))],
                    ["dimension", "n", "low", "high", "total"])

    parts = rows.select("vector").mapInArrow(count, "dimension int, n long, low long, high long, total decimal(38,0)")
    return sorted(parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
                                                 F.sum("total").cast("decimal(38,0)").alias("total")).collect())


def bit_planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Planes (dimension, bit, word) of non-negative levels (row, dimension), 64 rows to a word."""
    padded = np.zeros((shifted.shape[1], -(-len(shifted) // 64) * 64), dtype=np.int64)
    padded[:, :len(shifted)] = shifted.T
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(bits)]
    return np.stack(planes, axis=1)


def product_sums(planes: np.ndarray) -> np.ndarray:
    """Sum over rows of the product of every two dimensions, as Python integers; the lower triangle is 0."""
    dimensions, bits, words = planes.shape
    kind = np.int64 if 2 * bits + (words * 64).bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], dtype=kind)
    sums = np.zeros((dimensions, dimensions), dtype=kind)
    for first in range(dimensions):
        for bit in range(bits):
            both = np.bitwise_count(planes[first:] & planes[first, bit]).sum(axis=2, dtype=np.int64)
            sums[first, first:] += both.astype(kind) @ weights * weights[bit]
    return sums.astype(object)


def cross_products(rows: DataFrame, low: np.ndarray, bits: int) -> np.ndarray:
    """The symmetric matrix of product sums of the levels less ``low`` over all rows; exact."""
    size = len(low)
    upper = np.triu_indices(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                total += product_sums(bit_planes(levels(batch.column(0).slice(start, BLOCK_ROWS)) - low, bits))
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), whole(total[upper])],
                                         ["a", "b", "total"])

    parts = rows.select("vector").mapInArrow(count, "a int, b int, total decimal(38,0)")
    cross = np.zeros((size, size), dtype=object)
    for r in parts.groupBy("a", "b").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect():  # one row per pair of dimensions
        cross[r.a, r.b] = cross[r.b, r.a] = int(r.total)
    return cross


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Fit on all ``rows`` (id, vector), which have vectors of one length; None without rows."""
    totals = level_totals(rows)
    if not totals:
        return None
    n, low = totals[0].n, np.array([t.low for t in totals])
    span = max(t.high - t.low for t in totals)
    sums = np.array([int(t.total) - n * t.low for t in totals], dtype=object)
    scatter = n * cross_products(rows, low, max(span.bit_length(), 1)) - np.outer(sums, sums)
    covariance = (scatter / (n * n)).astype(np.float64)
    values, vectors = (found[..., ::-1][..., :components] for found in np.linalg.eigh(covariance))
    varies = values > max(values[0], 0) * len(low) * np.finfo(np.float64).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
    explained = np.where(varies, values, 0) / (np.trace(covariance) or 1)
    return Fit(n, low, sums, span, vectors * scale, explained)


def project(rows: DataFrame, fit: Fit) -> DataFrame:
    """(id, deviation, whitened) of every row."""
    kind = np.int64 if len(fit.low) * fit.n * fit.span ** 2 < 2 ** 63 else object
    mean, square = (fit.sums / fit.n).astype(np.float64), int((fit.sums ** 2).sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = levels(batch.column(1)) - fit.low
                exact = x.astype(kind)
                squares, products = (exact * exact).sum(axis=1).astype(object), (exact @ fit.sums.astype(kind)).astype(object)
                whitened = (x - mean) @ fit.projection
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), whole(fit.n * fit.n * squares - 2 * fit.n * products + square),
                     pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))], ["id", "deviation", "whitened"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """Each vector on the principal components of all vectors, scaled to variance 1.

    One row per usable vector and component, numbered from 1 by falling variance:
    (id, component, n, deviation, whitened, explained, identity_error).  ``deviation`` is
    the sum over dimensions of (n * level - sum of levels)^2, exact; ``explained`` the
    component's share of the variance; ``identity_error`` the largest difference between the
    covariance of all whitened values and the identity.

    Rows without a vector, with null or non-finite entries or with a vector of an unusual
    length are left out.  Repeated rows count each time, and a null id stays null.  A
    component along which no vector differs has whitened and explained 0 and does not
    count in identity_error.  Other columns are ignored.
    """
    rows = usable(df, id_col, vector_col)
    fit = fit_whitening(rows, components)
    if fit is None:
        return rows.select("id", F.lit(1).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
                           *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")])
    scored = saved(project(rows, fit), "whitened")
    varying = np.flatnonzero(fit.explained).tolist()
    pairs = [(i, j) for i in varying for j in varying if i <= j]
    covariances = scored.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs)), default=0.0)
    return (scored.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, fit.explained.tolist())), F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table on its first eight components.

    ``deviation`` is a long here, and null where it is beyond one, which takes about a million vectors.
    """
    found = whiten(documents(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
