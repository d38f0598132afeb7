"""Compact document fingerprints: one-permutation MinHash with a few bits per bin.

The word shingles of a text are hashed once.  The high bits of a hash choose one of BINS
bins and each bin keeps its smallest hash (Li et al., 2012).  A bin that stays empty copies
a filled one; which one is drawn for every bin on its own, by a fixed random order of all
bins, which makes the densification optimal (Shrivastava, 2017).  Only BITS low-order bits of
each bin are stored (Li and König, 2010), sixteen bins to a word.  They are taken after mixing
in the bin's number, so that bins with the same hash do not all agree by one accident.  Two
unequal bins agree with chance 1 / 2**BITS, which the likeness is corrected for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verbaspark.llm.common import ship, texts

BITS, BINS = 4, 512
BINS_IN_WORD = 64 // BITS
SHINGLE_WORDS = 5
LOWEST_BITS = sum(1 << BITS * i for i in range(BINS_IN_WORD))
# Place of every bin in the search order of each bin.
ORDER = np.random.default_rng(12).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)

ship(__name__)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of ``size`` words, A-Z lower-cased; a shorter text is one run, one without words none."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if words else 0, dtype=np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i:i + len(runs)])
    return runs


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """The packed low bits of every bin's smallest hash; zeros without hashes."""
    ordered = np.sort(hashes)
    bins = (ordered >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, smallest = bins[first], ordered[first]
    low = np.zeros(BINS, dtype=np.uint64)
    if len(filled):
        low[filled] = smallest
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        low[empty] = smallest[ORDER[np.ix_(empty, filled)].argmin(axis=1)]
        low = mixed(low + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)
    low = low.reshape(-1, BINS_IN_WORD)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64)[::-1], axis=1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def text_fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of each text, an array of longs.  Null counts as empty; equal texts have equal fingerprints."""
    words = [fingerprint(shingle_hashes(t)) for t in texts(text.cast(pa.binary()))]
    values = np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1, dtype=np.int32) * (BINS // BINS_IN_WORD)), pa.array(values.view(np.int64)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles (Jaccard similarity, 0 to 1) of two fingerprinted texts; 1 if the fingerprints agree."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (1 << i for i in range(BITS.bit_length() - 1)):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(LOWEST_BITS)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    return F.greatest(F.lit(0.0), 1 - unequal / F.lit(BINS * (1 - 0.5 ** BITS)))


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as text, one hexadecimal digit per bin."""
    return F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")), "")
