"""Answers to questions that the reports raise: lost lines, odd prices, host names, real differences.

* ``dropped_lines``: lines of the newest export that cleaning drops, each with its reason.
* ``price_outliers``: prices outside the clipping bounds, beside the usual price of their peers.
* ``host_names``: the names each host appears under.
* ``availability_differences``: whether availability differs between areas or room types.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lodgeflow.functions.parsing import parse_number, strip_whitespace
from lodgeflow.operators.quantiles import exact_median
from lodgeflow.plans.listings import ListingsModel, label
from lodgeflow.sources.snapshots import DATE_COL, latest_snapshot
from lodgeflow.sources.tables import listings_raw
from lodgeflow.sources.warehouse import Warehouse

GROUPINGS = ["neighbourhood_group", "neighbourhood", "room_type"]


def dropped_lines(latest: DataFrame) -> DataFrame:
    """Lines of one export that do not become clean listings, with the first ``reason`` that applies.

    First lines are found by an aggregation and matched by line number, so that a very
    frequent id (or the missing one) does not gather in one task.
    """
    first = latest.groupBy("id").agg(F.min("src_line").alias("src_line")).select("src_line", F.lit(True).alias("_first"))
    price = parse_number("price")
    reason = (F.when(F.col("_first").isNull(), "repeated_id")
              .when(F.coalesce(strip_whitespace("price"), F.lit("")) == "", "missing_price")
              .when(price.isNull(), "unreadable_price")
              .when(price <= 0, "price_not_positive"))
    return latest.join(first, "src_line", "left").withColumn("reason", reason).where("reason is not null").drop("_first")


def price_outliers(priced: DataFrame, low: float | None, high: float | None) -> DataFrame:
    """Listings priced below ``low`` or above ``high``, with the median price of their district and room type."""
    peers = ["neighbourhood_group", "room_type"]
    rows = priced.select("id", "name", *[label(c).alias(c) for c in peers], "price")
    medians = rows.groupBy(*peers).agg(exact_median("price").alias("peer_median"))
    side = F.when(F.col("price") < F.lit(low), "low").when(F.col("price") > F.lit(high), "high")
    return (rows.withColumn("side", side).where("side is not null").join(medians, peers)
            .select("id", "name", *peers, "price", "side", "peer_median",
                    (F.col("price") / F.col("peer_median")).alias("ratio")))


def host_names(raw: DataFrame) -> DataFrame:
    """Per copy date, host and name: distinct listings under the name, and how many names the host has."""
    per_name = (raw.where(F.col("host_id").isNotNull()).groupBy(DATE_COL, "host_id", "host_name")
                .agg(F.count_distinct("id").alias("listings")))
    return per_name.withColumn("names", F.count("*").over(Window.partitionBy(DATE_COL, "host_id")))


def chi_squared_tail(x: float, degrees: int) -> float:
    """Probability that a chi-squared variable exceeds ``x``: a finite sum for whole degrees of freedom."""
    half = x / 2
    if half <= 0:
        return 1.0
    odd = degrees % 2
    terms = (i + odd / 2 for i in range((degrees - odd) // 2))
    return (math.erfc(math.sqrt(half)) if odd else 0.0) + sum(
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in terms)


def availability_differences(clean: DataFrame) -> DataFrame:
    """Kruskal-Wallis test of yearly availability for each way of grouping the listings.

    Rows are counted per day count and group first; ranks then need one ordered pass over
    the distinct day counts alone. ``h`` and ``p_value`` are null with fewer than two groups
    or when all values are equal.
    """
    days = "availability_365"
    cells = (clean.where(F.col(days).isNotNull()).groupBy(days, *[label(g).alias(g) for g in GROUPINGS])
             .agg(F.count("*").alias("rows")))
    ties = cells.groupBy(days).agg(F.sum("rows").cast("double").alias("t"))
    ranks = ties.select(days, "t", (F.sum("t").over(Window.orderBy(days)) - (F.col("t") - 1) / 2).alias("rank"))
    n, tied, distinct = ranks.agg(F.sum("t"), F.sum(F.col("t") * F.col("t") * F.col("t") - F.col("t")), F.count("*")).first()
    n = n or 0.0

    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("member")) for g in GROUPINGS]))
    sums = (cells.join(ranks, days).select(groups.alias("g"), "rows", "rank").groupBy("g.grouping", "g.member")
            .agg(F.sum("rows").alias("m"), F.sum(F.col("rows") * (F.col("rank") - (n + 1) / 2)).alias("off")))
    spread = {r["grouping"]: r for r in sums.groupBy("grouping").agg(
        F.count("*").alias("k"), F.sum(F.col("off") * F.col("off") / F.col("m")).alias("s")).collect()}
    out = []
    for grouping in GROUPINGS:
        k, s = (spread[grouping]["k"], spread[grouping]["s"]) if grouping in spread else (0, 0.0)
        h = 12 / (n * (n + 1)) * s / (1 - tied / (n ** 3 - n)) if k > 1 and distinct > 1 else None
        out.append((grouping, k, int(n), h, None if h is None else round(chi_squared_tail(h, k - 1), 6)))
    return clean.sparkSession.createDataFrame(out, "grouping string, groups bigint, listings bigint, h double, p_value double")


# --- queries of (session, input folder) -------------------------------------------------

def listings_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lines that cleaning drops, with all their columns, and report why each was dropped."""
    dropped = dropped_lines(latest_snapshot(listings_raw(spark, source_dir)))
    return Warehouse(spark).write(dropped, "staging", "quarantined_listings").select(
        "src_line", "id", "name", "price", "reason")


def price_outlier_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings with prices that clipping changes, each beside the usual price of its peers."""
    model = ListingsModel.from_source(spark, source_dir)
    low, high, _ = model.bounds
    return price_outliers(model.priced, low, high)


def host_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that each host appears under in each dated copy."""
    return host_names(listings_raw(spark, source_dir))


def availability_difference_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether availability differs between districts, neighbourhoods or room types."""
    return availability_differences(ListingsModel.from_source(spark, source_dir).clean)
