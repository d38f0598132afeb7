"""Repeatable pseudo-random numbers derived from a row key.

``unit_hash(key, salt)`` is the first 8 hex digits of ``md5(salt + ':' + key)``
read as an unsigned integer and divided by 2**32.  It depends only on the key,
so samples and splits built on it do not change with partitioning, row order
or re-execution after an executor is lost -- unlike ``randomSplit``.  Sampling
and splitting use different salts so that one never falls inside the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def unit_hash(key: Column, salt: str) -> Column:
    text = F.concat(F.lit(salt + ":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_32)


def composite_key(*cols: Column) -> Column:
    """Key text made of several columns joined by ':' (numbers in decimal)."""
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def in_sample(key: Column, fraction: float, salt: str = "sample") -> Column:
    return unit_hash(key, salt) < F.lit(fraction)


def train_part(key: Column, train_fraction: float, salt: str = "split") -> Column:
    """True for rows of the training part of a key-hash split."""
    return unit_hash(key, salt) < F.lit(train_fraction)
