"""Every dated copy of the listings export, cleaned on its own.

The daily refresh cleans the newest copy only. These jobs apply the same cleaning rules to
all copies at once, each with its own clipping bounds, so that supply, prices and minimum
stays can be followed over time.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.operators.dedup import keep_first
from lodgeflow.operators.quantiles import exact_median
from lodgeflow.plans.listings import WINSOR_HIGH, WINSOR_LOW, add_proxies, label, typed_listings
from lodgeflow.session import materialize, warehouse_root
from lodgeflow.sources.snapshots import DATE_COL, all_dates
from lodgeflow.sources.tables import listings_raw
from lodgeflow.sources.warehouse import run_concurrently

AREA_COLUMNS = ["neighbourhood_group", "neighbourhood", "room_type"]
LONG_STAY_NIGHTS = 30


def priced_by_date(raw: DataFrame) -> DataFrame:
    """Typed first lines per copy date and listing id with a positive price."""
    return typed_listings(keep_first(raw, [DATE_COL, "id"], ["src_line"]), DATE_COL).where(F.col("price") > 0)


def clean_by_date(priced: DataFrame) -> DataFrame:
    """Clean rows of each copy, with prices clipped at the copy's own percentiles.

    Equal prices are counted first, so each date's percentiles come from a few counters. The
    bounds, one row per date, go to the rows: dealing the rows by date would fill one task with each copy.
    """
    bounds = (priced.groupBy(DATE_COL, "price").agg(F.count("*").alias("_rows"))
              .groupBy(DATE_COL).agg(F.percentile("price", [WINSOR_LOW, WINSOR_HIGH], F.col("_rows")).alias("_bounds")))
    return add_proxies(priced.join(F.broadcast(bounds), DATE_COL), F.col("_bounds")[0], F.col("_bounds")[1], DATE_COL)


def write_clean_date(priced: DataFrame, day: date, store: str) -> None:
    """Replace the clean rows of one date in the store."""
    rows = clean_by_date(priced.where(F.col(DATE_COL) == F.lit(day)))
    rows.drop(DATE_COL).write.mode("overwrite").parquet(f"{store}/{DATE_COL}={day}")


def store_clean_dates(raw: DataFrame, store: str) -> DataFrame:
    """Write the clean rows of every date in ``raw`` to a store partitioned by date, and read them back.

    Other dates in the store stay as they are, so one date can be cleaned again alone. The first
    lines come sorted by date and are kept in a folder per date. Each date is then cleaned and written
    by itself, so that no task has to sort its rows by date once more.
    """
    priced, dates = materialize(priced_by_date(raw), "priced_by_date", partition_by=(DATE_COL,)).frame, all_dates(raw)
    if not dates:
        return clean_by_date(priced)
    run_concurrently({day: lambda day=day: write_clean_date(priced, day, store) for day in dates})
    stored = raw.sparkSession.read.schema(clean_by_date(priced).schema).parquet(store)
    return stored.where(F.col(DATE_COL).isin(dates))


def supply_by_area(clean: DataFrame) -> DataFrame:
    """Listings, mean price and revenue proxy and median availability per date, area and room type."""
    return clean.groupBy(DATE_COL, *[label(c).alias(c) for c in AREA_COLUMNS]).agg(
        F.count("*").alias("listings"), F.avg("price_winsor").alias("avg_price"),
        F.avg("revenue_proxy").alias("avg_revenue_proxy"),
        exact_median("availability_365").alias("median_availability_365"))


def minimum_stays(priced: DataFrame) -> DataFrame:
    """Median minimum stay and share of stays of a month or more, per date and district."""
    long_stays = F.count_if(F.col("minimum_nights") >= LONG_STAY_NIGHTS)
    return priced.groupBy(DATE_COL, label("neighbourhood_group").alias("neighbourhood_group")).agg(
        F.count("*").alias("listings"), F.count("minimum_nights").alias("with_minimum"),
        exact_median("minimum_nights").alias("median_minimum_nights"),
        F.try_divide(long_stays, F.count("minimum_nights")).alias("share_30_plus"))


# --- queries of (session, input folder) -------------------------------------------------

def snapshot_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and store every dated copy; report supply per date, area and room type.

    Each input folder has a store of its own in the warehouse.
    """
    folder = hashlib.sha256(source_dir.encode("utf-8")).hexdigest()[:16]
    store = f"{warehouse_root(spark)}/staging/listings_by_date/{folder}"
    return supply_by_area(store_clean_dates(listings_raw(spark, source_dir), store))


def minimum_stay_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum stays per copy date and district, to tell short-term from mid-term supply."""
    return minimum_stays(priced_by_date(listings_raw(spark, source_dir)))
