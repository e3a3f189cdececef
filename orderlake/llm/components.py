"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import checkpointed


def _towards(edges: DataFrame) -> DataFrame:
    """For every node, the neighbour (or itself) that its hash order puts
    first, followed twice. Hash order keeps the chains of choices short
    whatever the ids look like."""
    def rank(c):
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))

    both = edges.union(edges.select("b", "a"))
    first = checkpointed(
        both.groupBy("a").agg(F.min(rank("b")).alias("n")).select(
            F.col("a").alias("node"), F.least(rank("a"), "n")["node"].alias("up")
        )
    )
    above = first.select(F.col("node").alias("up"), F.col("up").alias("top"))
    return first.join(above, "up").select("node", F.col("top").alias("up"))


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable from it;
    nodes without a link to another one are left out. Every round merges each
    node into a neighbour, which at least halves the linked nodes on average,
    so the rounds grow with the logarithm of the longest chain. Only link
    tables are shuffled; nothing but the emptiness test reaches the driver.
    """
    edges = checkpointed(links.where("a <> b").select("a", "b").distinct())
    labels = None
    while not edges.isEmpty():
        step = checkpointed(_towards(edges))
        if labels is None:
            labels = step.select("node", F.col("up").alias("root"))
        else:
            moved = step.select(F.col("node").alias("root"), "up")
            labels = checkpointed(
                labels.join(moved, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
            )
        a, b = (step.select(F.col("node").alias(c), F.col("up").alias(f"{c}_up")) for c in "ab")
        edges = checkpointed(
            edges.join(a, "a").join(b, "b")
            .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b"))
            .where("a <> b").distinct()
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
