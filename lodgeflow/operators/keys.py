"""Dense surrogate keys.

Small label sets (districts, room types) are numbered with one ordered window
over their distinct values. Keys of a set that grows with the data (hosts) are
numbered without a global window: literal range boundaries are taken from
approximate quantiles of the key, each range is ranked in its own task, and
the count of distinct keys in earlier ranges is added. The result is exact
for any boundaries; the quantiles only balance the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T


def label_keys(df: DataFrame, col: str, key: str, missing: str = "UNKNOWN") -> DataFrame:
    """Distinct labels of ``col`` (NULL read as ``missing``) numbered 1..n in binary order."""
    labels = df.select(F.coalesce(F.col(col), F.lit(missing)).alias(col)).distinct()
    return labels.select(F.row_number().over(Window.orderBy(col)).cast("long").alias(key), col)


def _range_index(c: Column, boundaries: list) -> Column:
    """Number of boundaries <= c, as one flat CASE (one branch per sorted boundary)."""
    if not boundaries:
        return F.lit(0)
    idx = F.when(c < F.lit(boundaries[0]), F.lit(0))
    for i, b in enumerate(boundaries[1:], start=1):
        idx = idx.when(c < F.lit(b), F.lit(i))
    return idx.otherwise(F.lit(len(boundaries)))


# Rows that one ranking task should handle when the input size is known.
ROWS_PER_RANGE = 2_000_000


def dense_rank_in_ranges(df: DataFrame, rank_col: Column, key: str, ranges: int | None = None,
                         rank_error: float = 1e-3, rows_hint: int | None = None) -> DataFrame:
    """Add ``key``: the dense rank (1..k) of the non-null numeric ``rank_col`` over all rows.

    ``ranges`` defaults to one range per ``ROWS_PER_RANGE`` rows when ``rows_hint``
    (an upper bound on the rows) is given, else to the shuffle partition count.
    """
    spark = df.sparkSession
    if ranges is None:
        if rows_hint is not None:
            ranges = max(1, -(-rows_hint // ROWS_PER_RANGE))
        else:
            ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumn("_rank_value", rank_col)
    boundaries: list = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        found = staged.stat.approxQuantile("_rank_value", probs, rank_error)
        integral = isinstance(staged.schema["_rank_value"].dataType, (T.LongType, T.IntegerType, T.ShortType))
        boundaries = sorted({int(b) if integral else b for b in found})
    staged = staged.withColumn("_rank_range", _range_index(F.col("_rank_value"), boundaries))
    # Distinct key values per range and the running total of earlier ranges: at most
    # len(boundaries) + 1 rows, so the offsets table is broadcast.
    counts = (staged.select("_rank_range", "_rank_value").distinct()
              .groupBy("_rank_range").agg(F.count("*").alias("_n")))
    earlier = Window.orderBy("_rank_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rank_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_rank_range").orderBy("_rank_value")
    return (staged.join(F.broadcast(offsets), "_rank_range")
            .withColumn(key, (F.dense_rank().over(w) + F.col("_offset")).cast("long"))
            .drop("_rank_value", "_rank_range", "_offset"))


# Rows that one task should sort when rows are dealt by a key.
ROWS_PER_TASK = 1_000_000


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows over tasks by a hash of ``key``, about ``ROWS_PER_TASK`` to each, so that a task's memory doesn't grow with the input.

    Later steps that group or order by the key need no further shuffle.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, key)
