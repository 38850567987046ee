"""Exact and approximate quantiles, and clipping to quantile bounds.

Exact quantiles use ``percentile``: linear interpolation at position p(n-1),
one counter per distinct value, merged after a map-side partial aggregation.
That suits prices and day counts, whose distinct values stay few as rows grow.
For inputs whose distinct values grow with the data, ``selected_quantiles`` finds
the same values in passes that hold only a few at a time, and the approximate
variants use ``percentile_approx`` with a stated rank error.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import floor

from pyspark.sql import Column, DataFrame, functions as F

MOST_COUNTERS = 1_000_000  # distinct values that one task may count
MOST_HELD = 10_000  # values that the last pass of a selection sorts


def exact_quantiles(col: str, probabilities: Sequence[float]) -> Column:
    """Array of exact, interpolated quantiles of ``col``."""
    return F.percentile(F.col(col), list(probabilities))


def approx_quantiles(col: str, probabilities: Sequence[float], rank_error: float = 1e-4) -> Column:
    """Array of input values whose rank is within ``rank_error * n`` of each target."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(F.col(col), list(probabilities), accuracy)


def selected_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], most_held: int = MOST_HELD) -> list[float] | None:
    """Exact, interpolated quantiles of a numeric column; None if it has no values.

    Each pass narrows, for every quantile, the range of values that its rank can lie in: an
    approximate quantile on either side proposes a smaller range, and counting the rows below
    and inside it shows on which side the rank really lies. Once a range holds at most
    ``most_held`` rows, or one value only, the value is read from it. No task holds more.
    """
    value = F.col(col).cast("double")
    first = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not first[2]:
        return None
    places = [p * (first[2] - 1) for p in probabilities]
    # Per quantile: least and greatest value of the range, rows below it, rows inside it.
    ranges = [(first[0], first[1], 0, first[2])] * len(places)

    def inside(low: float, high: float) -> Column:
        return F.when(value.between(low, high), value)

    def wide(r: tuple) -> bool:
        return r[3] > most_held and r[0] < r[1]

    while open_ranges := [i for i, r in enumerate(ranges) if wide(r)]:
        around = [(floor(places[i]) - ranges[i][2]) / ranges[i][3] for i in open_ranges]
        proposed = df.agg(*(F.percentile_approx(inside(*ranges[i][:2]), [max(0.0, p - 1e-3), min(1.0, p + 1e-3)], 10_000)
                            for i, p in zip(open_ranges, around, strict=True))).first()
        counts = df.agg(*(c for low, high in proposed for c in (
            F.count_if(value < low), F.count_if(value <= low), F.count_if(value < high), F.count_if(value <= high),
            F.max(F.when(value < low, value)), F.min(F.when(value > low, value)),
            F.max(F.when(value < high, value)), F.min(F.when(value > high, value))))).first()
        for n, (i, (low, high)) in enumerate(zip(open_ranges, proposed, strict=True)):
            under_low, to_low, under_high, to_high, before_low, after_low, before_high, after_high = counts[8 * n:8 * n + 8]
            least, greatest, below, rows = ranges[i]
            pieces = [(least, before_low, below, under_low), (low, low, under_low, to_low), (after_low, before_high, to_low, under_high),
                      (high, high, under_high, to_high), (after_high, greatest, to_high, below + rows)]
            ranges[i] = next((a, b, start, end - start) for a, b, start, end in pieces if start <= floor(places[i]) < end)

    held = df.agg(*(F.lit(low) if low == high else F.sort_array(F.collect_list(inside(low, high)))[floor(place) - below]
                    for place, (low, high, below, _) in zip(places, ranges, strict=True))).first()
    # The value of the next rank is the same one if enough rows have it, else the next greater one.
    beside = df.agg(*(c for v in held for c in (F.count_if(value <= v), F.min(F.when(value > v, value))))).first()
    found = []
    for n, (place, v) in enumerate(zip(places, held, strict=True)):
        rows, greater = beside[2 * n:2 * n + 2]
        after = v if floor(place) + 1 < rows or greater is None else greater
        part = place - floor(place)
        found.append(v if after == v or not part else (1 - part) * v + part * after)
    return found


def quantile_bounds(df: DataFrame, col: str, low: float, high: float, exact: bool = True, rank_error: float = 1e-4,
                    most_counters: int = MOST_COUNTERS) -> tuple[float | None, float | None, int]:
    """Global (low, high) quantiles and the non-null count, as Python values, which become literals when clipping.

    Exact quantiles come from the rows per distinct value, which are counted in parallel.
    With more than about ``most_counters`` distinct values they are selected in passes instead.
    """
    if not exact:
        row = df.agg(approx_quantiles(col, [low, high], rank_error).alias("q"), F.count(col).alias("n")).first()
        found, n = row["q"], row["n"]
    else:
        n, different = df.agg(F.count(col), F.approx_count_distinct(col)).first()
        if different > most_counters:
            found = selected_quantiles(df, col, [low, high])
        else:
            values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_rows"))
            found = values.agg(F.percentile(col, [low, high], F.col("_rows"))).first()[0]
    lo, hi = found or (None, None)
    return (None if lo is None else float(lo)), (None if hi is None else float(hi)), n


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (least/greatest would skip it)."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def exact_median(col: str, times: str | None = None) -> Column:
    """Exact median (mean of the two middle values for an even count), as double; each row counts ``times`` times."""
    return (F.percentile(F.col(col), 0.5, F.col(times)) if times else F.median(F.col(col))).cast("double")


def approx_median(col: str, rank_error: float = 1e-4) -> Column:
    """One input value whose rank is within ``rank_error * n`` of the middle."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(F.col(col), 0.5, accuracy).cast("double")
