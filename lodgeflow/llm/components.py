"""Connected components of a graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodgeflow.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node with an edge, ``root`` being the smallest node it reaches.

    ``edges`` has columns ``a`` and ``b``. Each round links neighbours to the smallest
    node next to them, first the larger ones, then the smaller ones, until every
    component is a star; that takes a number of rounds that grows with the logarithm of
    the longest chain. A node's smallest neighbour is a pre-aggregated minimum, so no
    task gathers the neighbours of a large node. Rounds are stored in the shared
    checkpoint folder, and the one before is deleted.
    """
    spark = edges.sparkSession
    checksum = F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)).cast("string")
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    now = materialize(ordered, "components", checksum=checksum)
    while now.rows:
        both = now.frame.unionByName(now.frame.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        after = materialize(smaller, "components", checksum=checksum)
        settled = (after.rows, after.metrics) == (now.rows, now.metrics)
        discard(spark, now.path)
        now = after
        if settled:
            break
    return now.frame.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.frame.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
