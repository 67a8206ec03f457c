"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``edges`` (``a``, ``b``).

    Each round links the neighbours of every node to the smallest of them: first the larger
    neighbours, then the smaller ones and the node itself.  This keeps the components as
    they are and turns each into a star, after a number of rounds that grows with the
    logarithm of its size.  Every round is written, so no plan grows and no work is lost
    with an executor.

    Edges with a null end are left out.  An empty table has no nodes.
    """
    both = lambda e: e.union(e.select("b", "a"))
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "links")
    nodes = both(edges).select(F.col("a").alias("node")).distinct()
    previous = None
    while True:
        # The smallest of a node and its neighbours, joined to its larger neighbours.
        around = both(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.where("a <> b").distinct(), "links")
        # Now b < a: join the smaller neighbours, and the node, to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = saved(small.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    return nodes.join(edges.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
