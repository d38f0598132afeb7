"""Samples of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbaspark.functions.hashing import TWO_32, unit_hash


def weighted_sample(df: DataFrame, key: str, weight: str, size: int, salt: str) -> DataFrame:
    """``size`` rows of ``df`` (all, if there are fewer), heavier ones likelier to be drawn; adds ``rank``.

    Every row gets the priority ln(v) / weight, v being a hash of its key in (0, 1), and the
    highest are taken (Efraimidis and Spirakis, 2006).  Each partition sends its best
    ``size`` rows at most.  The draw depends on keys and weights alone, and leaving out a
    row that was not drawn changes nothing.
    """
    priority = F.log(unit_hash(F.col(key), salt) + 0.5 / TWO_32) / F.col(weight)
    order = [F.desc("__priority"), F.col(key)]
    drawn = df.withColumn("__priority", priority).orderBy(*order).limit(size)
    return drawn.withColumn("rank", F.row_number().over(Window.orderBy(*order))).drop("__priority")
