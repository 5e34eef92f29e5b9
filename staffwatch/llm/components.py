"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from staffwatch.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Every pass hangs each node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until every component is a star. Nodes with very many neighbours are aggregated
    before the shuffle. Edges from a node to itself and null ends are ignored.
    """
    larger = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(larger(edges), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = larger(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(larger(near.union(least.select("a", F.col("m").alias("b")))), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
