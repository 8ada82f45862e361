"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones are. Each step
    takes minima per node, which combine before the shuffle, and joins them back,
    so a node with many edges is never gathered in one place. Edges to itself
    only list a node.
    """
    loops = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = staged(loops, "component-edges"), None
    while True:
        both = now.union(now.select("b", "a")).where("a <> b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")).select(F.col("e.a").alias("a"), F.col("e.m").alias("b"))
        now = staged(small.where("a <> b").distinct(), "component-edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = loops.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
