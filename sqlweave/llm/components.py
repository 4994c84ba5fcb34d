"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.llm.shared import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the least node it knows, itself included."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _towards_least_smaller(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of those. Edges point from large to small."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least reachable node of every node that has an edge: node and root.

    ``edges`` has bigint columns a and b, undirected; loops and repeats do no
    harm. Two steps alternate until nothing changes, both keeping the number of
    edges in proportion to the nodes; no neighbour list is ever gathered. Roots
    themselves are not listed.
    """
    large, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(edges.where("a <> b").select(large, small).distinct(), "component-links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a") % 65_537 + F.col("b") % 65_539)).first()
        if mark == before or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        links = stored(_towards_least_smaller(_towards_least(links)), "component-links")
