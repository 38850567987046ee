"""Groups of linked values, and chains followed to their start."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodgeflow.session import discard, materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node in ``links`` (``a``, ``b``); ``root`` is the smallest node of its group.

    Every round tells each node, and the root it has so far, the smallest root next to it, and
    then takes the root's own root. Groups of any shape settle in few rounds. Each round
    is stored, and the one before removed.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links").frame
    now = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")), "groups")
    while True:
        roots = now.frame
        near = both.join(roots.withColumnsRenamed({"node": "b", "root": "low"}), "b").groupBy("a").agg(F.min("low").alias("low"))
        told = roots.join(near, roots["node"] == near["a"]).select("node", "root", "low")
        lower = told.select("node", F.least("root", "low").alias("root")).unionByName(
            told.select(F.col("root").alias("node"), F.least("root", "low").alias("root"))).groupBy("node").agg(F.min("root").alias("root"))
        jumped = lower.join(lower.withColumnsRenamed({"node": "_at", "root": "_on"}), F.col("root") == F.col("_at")).select("node", F.col("_on").alias("root"))
        changed = jumped.join(roots.withColumnRenamed("root", "_before"), "node")
        after = materialize(changed, "groups", moved=F.count_if(F.col("root") != F.col("_before")))
        discard(links.sparkSession, now.path)
        now = after._replace(frame=after.frame.drop("_before"))
        if not after.metrics["moved"]:
            return now.frame


def chain_starts(steps: DataFrame, longest: int) -> DataFrame:
    """Adds ``start`` to (``node``, ``before``) rows: the node that is reached by following ``before`` to one that has no row.

    ``longest`` bounds the steps of a chain, which must not be a ring. Each join doubles the distance covered.
    """
    reached = steps.withColumn("start", F.col("before"))
    for _ in range(max(0, (longest - 1).bit_length())):
        ahead = reached.select(F.col("node").alias("_at"), F.col("start").alias("_on"))
        reached = materialize(reached.join(ahead, F.col("start") == F.col("_at"), "left")
                              .withColumn("start", F.coalesce("_on", "start")).drop("_at", "_on"), "chains").frame
    return reached
