"""Mixing a corpus to target weights over a tree of domains, languages and sources.

Each node of the tree splits its token budget among its children by weight.  A
child can take no more than ``max_epochs`` times the tokens below it.  What it
cannot take goes to its siblings by their weights, and only what all of them
cannot take is left to the parent's siblings.

A leaf spends its budget on whole epochs over its documents, then on the first
documents of one more epoch.  Every epoch has an order of its own, drawn from the
seed, and the leaf stops before the first document that does not fit.

The budget tables have one row per node.  A leaf's cut is found from token sums
over ranges of the order, then inside one range, so that no task needs to sort
all documents of a large source.

A missing weight is 1.  A NULL value is a branch of its own.  Documents without
words cost nothing.  Rows with equal ids enter or stay out together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import broadcast_if_small, settled

ROWS_PER_RANGE = 20_000


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` (…, weight, capacity, budget of the parent) with each node's own budget."""
    siblings = Window.partitionBy(*(parent or [F.lit(0)]))
    ratio = F.when(F.col("weight") > 0, F.try_divide("capacity", "weight")).otherwise(F.lit(float("inf")))
    so_far = siblings.orderBy("ratio").rangeBetween(Window.unboundedPreceding, 0)
    filled = nodes.withColumn("ratio", ratio).withColumns({"c": F.sum("capacity").over(so_far), "v": F.sum("weight").over(siblings) - F.sum("weight").over(so_far)})
    # Children are full in the order of capacity per weight, as the level rises.
    full = F.col("c") + F.when(F.col("v") > 1e-12, F.col("ratio") * F.col("v")).otherwise(0.0) <= F.col("budget")
    filled = filled.withColumn("full", full & (F.col("weight") > 0))
    taken = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(siblings)
    level = F.coalesce(F.try_divide(F.col("budget") - taken, open_weight), F.lit(0.0))
    own = F.when(F.col("full"), F.col("capacity")).otherwise(F.least("capacity", F.col("weight") * level))
    return filled.withColumn("own", own).drop("ratio", "c", "v", "full", "budget").withColumnRenamed("own", "budget")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (levels…, tokens) with the ``budget`` of each, in tokens."""
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    shared = None
    for depth in range(1, len(levels) + 1):
        path, level = levels[:depth], levels[depth - 1]
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if shared is None else nodes.join(shared, levels[: depth - 1])
        shared = _share(nodes, levels[: depth - 1]).select(*path, "budget")
    return leaves.drop("capacity").join(shared, levels)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, dict[str, float]],
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` repeated or thinned out to ``share`` times its tokens; ``epoch`` numbers a document's uses.

    ``levels`` names the tree's levels from the top, with a SQL expression for each.
    An input column called ``epoch`` is replaced.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    paths = [F.coalesce(F.expr(c).cast("string"), F.lit("")) for c in levels.values()]
    own = [w for w in (weights.get(k, {}) for k in levels)]
    leaf = F.xxhash64(*paths)
    count = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long")
    slim = settled(docs.select(*(p.alias(n) for p, n in zip(paths, names, strict=True)), leaf.alias("leaf"), F.col(id_col).alias("id"), count.alias("n")))
    leaves = settled(slim.groupBy("leaf", *names).agg(F.sum("n").alias("tokens"), F.count("*").alias("docs")))
    tokens, rows = leaves.agg(F.sum("tokens"), F.sum("docs")).first()
    budgets = leaf_budgets(leaves, names, dict(zip(names, own, strict=True)), share * (tokens or 0), max_epochs)
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, F.col("tokens"))), F.lit(0)).cast("int")
    plan = settled(budgets.withColumn("whole", whole).select("leaf", "whole", (F.col("budget") + 1e-6 - F.col("whole") * F.col("tokens")).alias("rest")))
    small = broadcast_if_small(plan, F.lit(40))

    # 63 bits of order; its high bits number the ranges.
    order = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("whole"), i), 1)
    bits = max(4, ((rows or 0) // ROWS_PER_RANGE).bit_length())
    placed = slim.join(small, "leaf").withColumn("order", order(F.col("id"))).withColumn("range", F.shiftright("order", 63 - bits))
    sums = placed.groupBy("leaf", "range", "rest").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("range")) - F.col("n")
    cut = sums.withColumn("before", before).where("before <= rest and before + n > rest").groupBy("leaf").agg(F.min("range").alias("range"), F.min("before").alias("before"))
    cut = settled(cut)
    inside = placed.join(broadcast_if_small(cut, F.lit(40)), ["leaf", "range"])
    reach = F.sum("n").over(Window.partitionBy("leaf", "range").orderBy("order")) + F.col("before")
    # The first document that does not fit ends the prefix.
    stop = inside.withColumn("reach", reach).where("reach > rest").groupBy("leaf").agg(F.min("order").alias("stop"))
    plan = broadcast_if_small(settled(plan.join(stop, "leaf", "left").select(F.col("leaf").alias("__leaf"), "whole", "stop")), F.lit(40))

    joined = docs.join(plan.select("__leaf", F.struct("whole", "stop").alias("__plan")), leaf == F.col("__leaf"))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("__plan.whole"), docs[id_col]), 1)
    # A leaf with no stop spends its rest on nothing: its budget is whole epochs, or it has no words.
    uses = F.col("__plan.whole") + F.coalesce((key < F.col("__plan.stop")).cast("int"), F.lit(0))
    repeated = joined.withColumn("__uses", uses).where("__uses > 0")
    return repeated.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__uses") - 1))).drop("__leaf", "__plan", "__uses")
