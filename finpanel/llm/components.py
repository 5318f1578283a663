"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.batches import written


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: those above the node, or the rest."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = edges.unionByName(back) if upwards else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = both.join(least, "a")
    if upwards:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``edges`` (a, b) connect it with.

    Alternates two steps that hang neighbours under their smallest one until nothing changes; the
    number of rounds grows with the logarithm of the nodes. Nodes without an edge are not returned.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a != b").distinct(), "edges")
    last = None
    while True:
        edges = written(_to_smallest(_to_smallest(edges, True).distinct(), False).distinct(), "edges")
        now = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if now == last:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        last = now
