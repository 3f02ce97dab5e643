"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.session import drop_written, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: two long columns), root the smallest node it reaches.

    Alternates the large-star and small-star steps until nothing changes: each
    node's larger neighbours, then its smaller ones, are tied to its smallest
    neighbour.  The number of links never grows and the steps grow with the
    logarithm of the longest chain.  A node with very many links costs one
    partial minimum, not one large group.  Each round is written as a table.
    """

    def star(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least.withColumn("least", F.least("a", "least")), "a")

    def measure(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = measure(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        small = star(large)
        tied = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        after = materialize(tied.select("x.*").where("a != b").distinct(), "links")
        drop_written(edges)
        edges, last, before = after, before, measure(after)
        if before == last:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
