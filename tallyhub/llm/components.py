"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.sources.sinks import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has the columns ``a`` and ``b`` of any one ordered type; order,
    repeats and links of a node to itself don't matter. Alternates the
    large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond") until every node hangs from its root. A step only
    takes minima by node and joins them back, so no task holds all neighbours
    of a node. Each round is cut off by a checkpoint.
    """
    edges = checkpoint(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("m"))
        large = (both.join(least, F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node"))
        edges = checkpoint(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(small.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
