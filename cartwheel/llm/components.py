"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.common import stored


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge's first node with the lowest node that its second one is linked to, itself included."""
    lowest = edges.groupBy(F.col("b").alias("of")).agg(F.least(F.min("a"), F.col("of")).alias("lowest"))
    return edges.join(lowest, F.col("b") == F.col("of"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node reachable, for all nodes of the edges ``a``, ``b`` (two longs).

    Alternates two steps until nothing changes: link each node's higher neighbours to its lowest one, then its
    lower neighbours. Paths halve, and every component ends as a star. Nodes without an edge are not listed.
    """
    star = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while before != (before := _fingerprint(star)):
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both).where("a > b").select("a", F.col("lowest").alias("b")).distinct()
        down = large.where("a > b").select(F.col("b").alias("a"), F.col("a").alias("b"))  # from each node to its lower ones
        small = _to_lowest(down)
        star = stored(small.select("a", F.col("lowest").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("lowest").alias("b")))
                      .where("a != b").distinct(), "edges")
    nodes = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(star.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
