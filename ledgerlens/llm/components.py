"""Connected components of a graph given as an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stored


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them or the node itself.

    With ``both_ways`` only larger neighbours move; without it a node's smaller neighbours and the
    node itself do.  Either step keeps the components.
    """
    if both_ways:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    smallest = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = sides.join(smallest, "a")
    links = moved.where("b > a" if both_ways else "b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not both_ways:
        links = links.unionByName(smallest.select("a", F.col("root").alias("b")))
    return links.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for the nodes of ``edges`` (a, b).

    Repeats a large-star and a small-star step until the edge table no longer changes; the number
    of rounds grows with the logarithm of a component's size.  Only the number of edges and a
    checksum of them reach the driver.
    """
    current, before = stored(edges.select("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_star(_star(current, True), False), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
