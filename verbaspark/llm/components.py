"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbaspark.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two long columns); component is its smallest node.

    Each round every node moves to its smallest neighbour and the edges are
    rewritten between the nodes moved to, so the graph shrinks until no edge is
    left.  Each round's edges and moves are written tables: the plan stays short and
    a lost executor costs one round at most.  Self-loops and repeated edges are
    harmless.
    """
    a, b = edges.columns
    edges = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = saved(edges.distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    edges = edges.where("a < b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = saved(both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).where("new < old"), "moves")
        labels = (labels.join(moves, F.col("component") == F.col("old"), "left")
                  .select("node", F.coalesce("new", "component").alias("component")))
        for side, other in (("a", "b"), ("b", "a")):
            edges = (edges.join(moves, F.col(side) == F.col("old"), "left")
                     .select(F.coalesce("new", side).alias(side), other))
        edges = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .where("a < b").distinct(), "edges")
    return labels
