"""Connected components of a large graph, by alternating star steps on its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` with the smallest node ``low`` among its ``a`` and all partners of ``a``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``a, b`` (long) with the smallest node it can reach.

    Returns ``node, component`` for nodes with a partner, except that a
    component's smallest node has no row. Each round first ties larger partners
    of a node to its smallest one, then does the same for smaller partners, and
    ends when the edge table no longer changes; the number of rounds grows with
    the logarithm of the longest chain. Nodes are never gathered by component,
    and a node with very many partners is one row of a summed table joined to
    its edges. Each round's edges are a written table, so a lost executor costs
    one round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        edges = materialize(small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a <> b").distinct())
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
