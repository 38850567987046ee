"""Equal-width histograms over one or more numeric columns.

Bounds are one small row per measure. Values are binned with a JVM-side
expression against the exact edges ``lo + i * step`` and counted with a
partial aggregation; a bins-sized skeleton supplies the empty bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def histogram_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Edges 0..bins; equal bounds are widened by 0.5 each way; the last edge is hi."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    return [lo + i * step for i in range(bins)] + [hi]


def _bin_index(v: Column, edges: list[float]) -> Column:
    bins = len(edges) - 1
    lo, step = edges[0], (edges[-1] - edges[0]) / bins
    arr = F.array(*[F.lit(e) for e in edges])
    raw = F.floor((v - F.lit(lo)) / F.lit(step)).cast("int")
    i0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lower, upper = F.element_at(arr, i0 + 1), F.element_at(arr, i0 + 2)
    i1 = (F.when(v < lower, i0 - 1)
          .when((v >= upper) & (i0 < bins - 1), i0 + 1)
          .otherwise(i0))
    return F.least(F.greatest(i1, F.lit(0)), F.lit(bins - 1))


def equal_width_histogram(df: DataFrame, measures: Sequence[str], bins: int = 50) -> DataFrame:
    """Rows ``(measure, bin, lo, hi, count)``; bin i counts lo <= v < hi, the last bin also v = hi."""
    spark = df.sparkSession
    values = (df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("mv")).select("mv.*").where(F.col("value").isNotNull() & ~F.isnan("value")))
    bounds = {r["measure"]: (r["lo"], r["hi"]) for r in
              values.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    skeleton_rows, index = [], None
    for m in measures:
        if m not in bounds:
            continue
        edges = histogram_edges(bounds[m][0], bounds[m][1], bins)
        skeleton_rows += [(m, i, edges[i], edges[i + 1]) for i in range(bins)]
        expr = _bin_index(F.col("value"), edges)
        index = F.when(F.col("measure") == m, expr) if index is None else index.when(F.col("measure") == m, expr)
    schema = "measure string, bin int, lo double, hi double"
    skeleton = spark.createDataFrame(skeleton_rows, schema)
    if index is None:
        return skeleton.withColumn("count", F.lit(0).cast("long"))
    counts = values.groupBy("measure", index.alias("bin")).agg(F.count("*").alias("count"))
    return (skeleton.join(F.broadcast(counts), ["measure", "bin"], "left")
            .select("measure", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))
