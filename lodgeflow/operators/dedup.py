"""Keep-first deduplication with an explicit order.

A Spark DataFrame has no row order, so "the first row per key" needs an order
column. ``row_number() == 1`` lets Spark insert a partial group limit before
the shuffle, so every map task forwards at most one row per key and a hot key
(NULL ids, say) cannot pile its rows into one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from lodgeflow.session import materialize

MOST_REPEATED = 2_000_000  # repeated keys that every executor may hold


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per value of ``keys`` (NULL is one value): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")


def keep_first_where_repeated(df: DataFrame, key: str, order: Sequence[str | Column], most_repeated: int = MOST_REPEATED) -> DataFrame:
    """The rows of ``keep_first`` for inputs in which few keys repeat.

    Keys are counted first. Then only rows with a repeated or NULL key are sorted and moved; the
    others stay where they are read. With more than ``most_repeated`` repeated keys, all rows are moved.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    repeated = materialize(counts.where("_rows > 1").select(F.col(key).alias("_key"), F.lit(True).alias("_repeated")), "repeated_keys")
    if repeated.rows > most_repeated:
        return keep_first(df, [key], order)
    marked = df.join(F.broadcast(repeated.frame), F.col(key) == F.col("_key"), "left")
    several = F.col(key).isNull() | F.col("_repeated").isNotNull()
    return marked.where(~several).select(df.columns).unionByName(keep_first(marked.where(several).select(df.columns), [key], order))
