"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import settled


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Join each link with the smallest neighbour of ``a``.

    The second key repeats the first.  It makes Spark exchange both sides for the
    join instead of keeping the aggregate's partitions, and only then can it
    split the links of a node that holds a large part of them over several tasks.
    """
    again = F.xxhash64("a").alias("again")
    return links.select("a", again, "b").join(least.select("a", again, "m"), ["a", "again"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not the smallest of its component.

    Each round first ties every larger neighbour of a node to its smallest one,
    then does the same among smaller neighbours.  Components end as stars around
    their smallest node, after a number of rounds that grows with the logarithm
    of their size.  Rounds are stored, so that a lost executor costs one round.
    """
    links = settled(links.select("a", "b"))
    seen = None
    while True:
        both = links.union(links.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        pairs = _with_least(large, least).select("m", F.explode(F.array("a", "b")).alias("a"))
        links = settled(pairs.where("a != m").select("a", F.col("m").alias("b")).distinct())
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
