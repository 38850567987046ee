"""Range lookups: attach the range that contains a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def range_lookup(df: DataFrame, value: Column, ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """Left join each row to the ranges with ``lo <= value <= hi`` (both ends inclusive)."""
    return df.join(ranges, value.between(ranges[lo], ranges[hi]), "left")


def left_join_known(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key`` that deals rows without one over all tasks by a hash of ``spread_by``.

    Null matches nothing, but a shuffle on the key alone would bring all such rows to one task.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(1 << 16))).otherwise(0)
    return left.withColumn("_spread", salt).join(right.withColumn("_spread", F.lit(0).cast("long")), [key, "_spread"], "left").drop("_spread")
