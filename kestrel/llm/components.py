"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round first links every larger neighbour of a node to the node's
    smallest neighbour, then every smaller one, until only stars are left.  The
    number of edges never grows, a node of many edges is pre-aggregated to its
    minimum, and each round is a table in the shared folder.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), spark, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_smallest_neighbour(both), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").distinct()
        root = _smallest_neighbour(large)
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = small.union(root.select("a", F.col("root").alias("b"))).where("a != b").distinct()
        links = stored(small, spark, "links")
        # Stars that a round leaves unchanged are final.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
