"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node of ``links(a, b)``, named by the smallest node.

    Each round hangs every node below its smallest neighbour, finds the tops of
    the trees this makes, and shrinks the graph to those tops, which at least
    halves it. Every step joins or pre-aggregates written tables, so a node
    with very many links is split between tasks.
    """
    links = saved(_between(links, "a", "b"), "links")
    members = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tops = _tops(saved(both.groupBy(F.col("a").alias("node"))
                           .agg(F.least(F.min("b"), F.first("a")).alias("top")), "tops"))
        if members is None:
            members = tops.withColumnRenamed("top", "component")
        else:
            moved = members.join(tops.withColumnRenamed("node", "component"), "component", "left")
            members = saved(moved.select("node", F.coalesce("top", "component").alias("component")), "members")
        first = tops.select(F.col("node").alias("a"), F.col("top").alias("top_a"))
        second = tops.select(F.col("node").alias("b"), F.col("top").alias("top_b"))
        links = saved(_between(links.join(first, "a").join(second, "b"), "top_a", "top_b"), "links")
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link between two different nodes once."""
    return (links.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def _tops(trees: DataFrame) -> DataFrame:
    """Follow ``top`` upwards, two steps at a time, until it no longer changes."""
    while True:
        above = trees.select(F.col("node").alias("top"), F.col("top").alias("next"))
        higher = saved(trees.join(above, "top").select(
            "node", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")), "tops")
        trees = higher.select("node", "top")
        if higher.where("moved").isEmpty():
            return trees
