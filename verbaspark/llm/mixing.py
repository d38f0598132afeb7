"""Token budgets for a tree of domains, languages and sources, and the documents that fill them.

A total budget is divided from the root down in proportion to the nodes' weights.
A node never gets more than its documents can supply; what it cannot use goes to its
siblings, and only what all of them cannot use goes back up to the parent's
siblings.  Each leaf then takes its documents in a seeded order until its budget is
met; a leaf with a larger budget than it has tokens repeats its documents in further
epochs, each in an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved, small_side
from verbaspark.llm.decontamination import row_key

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
SLOT_BITS = 10  # of the parts of a leaf's seeded order that are added up before single documents
BROADCAST_ROWS = 1_000_000

# Shares of the mixture; nodes that are not listed weigh 1.
WEIGHTS = {"domain": {"article": 3.0, "note": 1.0}, "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def node_weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
    return weight


def shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its nodes by ``weight``, no node above its ``supply``; adds ``share``.

    Sorted by supply per weight, the nodes that cannot use their full part come first.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("supply") / F.col("weight"), "node")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    marked = nodes.withColumn("rate", rate).withColumn("full", F.col("supply") <= F.col("rate") * F.col("weight"))
    open_rate = F.min(F.when(~F.col("full"), F.struct(F.col("supply") / F.col("weight"), "node", "rate"))).over(siblings)["rate"]
    return (marked.withColumn("open_rate", open_rate)
            .withColumn("share", F.when(F.col("full"), F.col("supply")).otherwise(F.col("open_rate") * F.col("weight")))
            .drop("rate", "full", "open_rate"))


def leaf_budgets(leaves: DataFrame, total_tokens: float, weights: dict[str, dict[str, float]],
                 levels: tuple[str, ...] = LEVELS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(levels..., tokens, budget) for every leaf of ``leaves`` (levels..., tokens)."""
    budgets = None
    for depth, level in enumerate(levels, start=1):
        path, parents = list(levels[:depth]), list(levels[:depth - 1])
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("supply"))
                 .withColumn("weight", node_weight(level, weights)).withColumn("node", F.col(level)))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        else:
            same = [nodes[name].eqNullSafe(budgets["parent_" + name]) for name in parents]
            nodes = nodes.join(budgets, same).drop(*["parent_" + name for name in parents])
        budgets = saved(shared_out(nodes, parents).select(
            *[F.col(name).alias("parent_" + name) for name in path], F.col("share").alias("budget")), "budgets")
    same = [leaves[name].eqNullSafe(budgets["parent_" + name]) for name in levels]
    return leaves.join(budgets, same).select(*[leaves[name] for name in levels], "tokens", "budget")


def seeded_order(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("key"))


def cuts(sizes: DataFrame, leaves: DataFrame, levels: tuple[str, ...], seed: int) -> DataFrame:
    """(levels..., cut): the last place that each leaf takes in the order of its unfinished epoch.

    Tokens are added up by slots of the order first, then by document inside the slot
    in which the budget is met, so no task sorts a whole leaf.
    """
    path = [F.col(name) for name in levels]
    rest = leaves.where("rest > 0").select(*[F.col(name).alias("leaf_" + name) for name in levels], "epochs", "rest")
    same = [F.col(name).eqNullSafe(F.col("leaf_" + name)) for name in levels]
    placed = (sizes.join(small_side(rest, BROADCAST_ROWS), same).withColumn("order", seeded_order(F.col("epochs"), seed))
              .select(*path, "rest", "order", "tokens", F.shiftright("order", 64 - SLOT_BITS).alias("slot")))
    earlier = Window.partitionBy(*path).rowsBetween(Window.unboundedPreceding, -1)
    slots = (placed.groupBy(*path, "rest", "slot").agg(F.sum("tokens").alias("tokens"))
             .withColumn("before", F.coalesce(F.sum("tokens").over(earlier.orderBy("slot")), F.lit(0)))
             .where("before < rest AND rest <= before + tokens")
             .select(*[F.col(name).alias("leaf_" + name) for name in levels], F.col("slot").alias("last_slot"), "before"))
    last = placed.join(small_side(slots, BROADCAST_ROWS), [*same, F.col("slot") == F.col("last_slot")])
    taken = F.col("before") + F.coalesce(F.sum("tokens").over(earlier.orderBy("order")), F.lit(0))
    return last.withColumn("taken", taken).where("taken < rest").groupBy(*path).agg(F.max("order").alias("cut"))


def mix(docs: DataFrame, total_share: float = 1.0, weights: dict[str, dict[str, float]] = WEIGHTS,
        levels: tuple[str, ...] = LEVELS, max_epochs: int = MAX_EPOCHS, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of the mixture, once for each ``epoch`` that takes them.

    The mixture holds ``total_share`` times the corpus's tokens (words between white
    space).  ``docs`` has a column for each level; null is a node like any other, and
    weights are positive.  The document at which a leaf's budget is met is still taken.
    A leaf without any word is kept once.
    """
    tokens = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(docs.select(*levels, row_key(id_col, text_col).alias("key"), tokens.alias("tokens")), "sizes")
    leaves = saved(sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * total_share
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)))).otherwise(1)
    planned = saved(leaf_budgets(leaves, total, weights, levels, max_epochs).withColumn("epochs", epochs)
                    .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "planned")
    cut = cuts(sizes, planned, levels, seed)
    leaf = planned.join(cut, [planned[name].eqNullSafe(cut[name]) for name in levels], "left")
    leaf = saved(leaf.select(*[planned[name].alias("leaf_" + name) for name in levels], "epochs", "cut"), "plan")
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))
    same = [F.col("row")[name].eqNullSafe(F.col("leaf_" + name)) for name in levels]
    return (rows.join(small_side(leaf, BROADCAST_ROWS), same)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs").cast("int"))))
            .where((F.col("epoch") < F.col("epochs")) | (seeded_order(F.col("epoch"), seed) <= F.col("cut")))
            .select(*[F.col("row")[name].alias(name) for name in docs.columns], "epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Texts of fewer than 1,500 characters are notes, longer ones articles."""
    return docs.withColumn("domain", F.when(F.length("text") >= 1500, "article").otherwise("note"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the default mixture."""
    return mix(with_domain(documents(spark, folder)))
