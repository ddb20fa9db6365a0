"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """node, root: every node of ``links`` (a, b) that isn't the smallest of its component, with that smallest.

    Each step links every node to the smallest of its neighbours, then its neighbours to one another
    through it, so that the number of steps grows with the logarithm of the longest chain.  Links
    stay spread over the cluster, and each step is stored in the checkpoint folder.  Nodes are of any
    type that has an order, also structs.
    """
    down = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _stars(down):
        # Every node's larger neighbours move to its smallest neighbour.
        both = down.unionAll(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Then its smaller neighbours, and the node itself, to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("n"))
        moved = large.join(least.filter("n > 1"), "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = checkpointed(moved.unionAll(least.select("a", F.col("root").alias("b"))).distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _stars(down: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    chained = down.join(down.select(F.col("a").alias("b")), "b", "left_semi").select("a")
    return chained.unionAll(down.groupBy("a").count().filter("count > 1").select("a")).isEmpty()
