"""Listings tables and reports, each as a function of (session, input folder).

Every function reads the newest copy of ``listings_raw.parquet`` in
``source_dir``. Tables of the warehouse are stored there and read back; published marts are
exported as ordered CSV. Dimensions and analyses are returned without being written. The
refresh jobs in ``lodgeflow.plans.refresh`` write the same tables layer by layer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans.listings import ListingsModel, dedup_first
from lodgeflow.sources.snapshots import latest_snapshot
from lodgeflow.sources.tables import listings_raw
from lodgeflow.sources.warehouse import Warehouse, run_concurrently

log = logging.getLogger(__name__)


def _model(spark: SparkSession, source_dir: str) -> ListingsModel:
    return ListingsModel.from_source(spark, source_dir)


def _published(spark: SparkSession, source_dir: str, mart: str) -> DataFrame:
    """Export a mart, a few ordered rows, as one CSV file and return it."""
    rows = getattr(_model(spark, source_dir), mart)().persist()
    Warehouse(spark).export_csv(rows, mart)
    return rows


def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Store a gold table and return it as stored."""
    return Warehouse(spark).write(getattr(_model(spark, source_dir), name)(), "gold", name)


# --- raw and staging --------------------------------------------------------------

def latest_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the newest snapshot date, unchanged."""
    return Warehouse(spark).write(latest_snapshot(listings_raw(spark, source_dir)), "raw", "raw_listings")


def listings_dedup_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First export line per listing id of the newest snapshot, raw text unchanged."""
    return dedup_first(latest_snapshot(listings_raw(spark, source_dir)))


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging listings: typed, first line per id, positive price, clipped price and proxies."""
    warehouse = Warehouse(spark)
    staging = warehouse.write(_model(spark, source_dir).clean, "staging", "staging_listings")
    warehouse.export_csv(staging, "staging_listings", single_file=False)  # control copy
    return staging


def staging_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate lines removed and clean rows kept by the cleaning step."""
    return _model(spark, source_dir).staging_metrics()


def winsor_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles of clean prices."""
    return _model(spark, source_dir).winsor_bounds()


def approx_winsor_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clipping bounds from a quantile sketch, for inputs too varied for exact counting."""
    return ListingsModel.unstaged(spark, source_dir).approx_winsor_bounds()


def listing_text_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword flags of every clean listing title."""
    return Warehouse(spark).write(_model(spark, source_dir).text_features, "staging", "listing_text_features")


# --- core -------------------------------------------------------------------------------

def dim_neighbourhood_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """District dimension numbered in label order."""
    return _model(spark, source_dir).dim_neighbourhood_group


def dim_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbourhood dimension keyed by name alone."""
    return _model(spark, source_dir).dim_neighbourhood


def dim_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Room-type dimension numbered in label order."""
    return _model(spark, source_dir).dim_room_type


def dim_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host id and name pairs keyed densely by host id."""
    return _model(spark, source_dir).dim_host


def fact_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing fact with surrogate keys and measures."""
    model, warehouse = _model(spark, source_dir), Warehouse(spark)
    tables = ("dim_neighbourhood_group", "dim_neighbourhood", "dim_room_type", "dim_host", "fact_listings")
    return run_concurrently({t: lambda t=t: warehouse.write(getattr(model, t), "core", t) for t in tables})["fact_listings"]


def fact_listings_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing fact with the availability bucket of each row."""
    return _model(spark, source_dir).fact_listings_enriched


def core_listing_text_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title flags attached to every fact row."""
    return _model(spark, source_dir).core_listing_text_features


def fact_duplicate_listing_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain check: listing ids present in more than one fact row."""
    repeated, rows = Warehouse(spark).write_counted(
        _model(spark, source_dir).fact_duplicate_listing_ids(), "core", "fact_duplicate_listing_ids")
    if rows:
        log.warning("fact_listings grain: %d listing ids occur in more than one row", rows)
    return repeated


# --- published marts and gold tables --------------------------------------------------------

def avg_price_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean clipped price per district and neighbourhood, most expensive first."""
    return _published(spark, source_dir, "avg_price_by_area")


def room_type_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing supply per room type."""
    return _published(spark, source_dir, "room_type_offer")


def room_type_revenue_proxy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean nightly revenue proxy per room type."""
    return _published(spark, source_dir, "room_type_revenue_proxy")


def top_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty host id and name pairs with the most fact rows."""
    return _published(spark, source_dir, "top_hosts")


def availability_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median availability per district."""
    return _published(spark, source_dir, "availability_by_district")


def reviews_monthly_by_ng(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review counts per district and month of last review."""
    return _published(spark, source_dir, "reviews_monthly_by_ng")


def avg_price_by_area_room(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean clipped price per district, neighbourhood and room type."""
    return _gold(spark, source_dir, "avg_price_by_area_room")


def availability_bucket_by_ng(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median availability per district and availability bucket."""
    return _gold(spark, source_dir, "availability_bucket_by_ng")


def corr_availability_reviews_by_ng(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of availability and reviews per district."""
    return _gold(spark, source_dir, "corr_availability_reviews_by_ng")


def price_vs_text_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean clipped price by room type and three title flags."""
    return _gold(spark, source_dir, "price_vs_text_features")


# --- analyses ----------------------------------------------------------------------------------

def top_priced_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most expensive district and neighbourhood pairs, ranked."""
    return _model(spark, source_dir).top_priced_areas()


def host_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clipped price profile of the largest hosts."""
    return _model(spark, source_dir).host_price_stats()


def availability_by_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median availability per room type from staging."""
    return _model(spark, source_dir).availability_by_room_type()


def top_districts_by_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three districts with the most reviews."""
    return _model(spark, source_dir).top_districts_by_reviews()


def top_district_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly review series of the three most reviewed districts."""
    return _model(spark, source_dir).top_district_timeline()


def top_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty neighbourhoods with the most clean listings."""
    return _model(spark, source_dir).top_neighbourhoods()


def price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty-bin histograms of raw and clipped price."""
    return _model(spark, source_dir).price_histogram()


def corr_availability_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global correlation of availability and review count."""
    return _model(spark, source_dir).corr_availability_reviews()


def availability_review_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete availability and review pairs per clean listing."""
    return _model(spark, source_dir).availability_review_pairs()


def approx_median_availability_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based median availability per district."""
    return ListingsModel.unstaged(spark, source_dir).approx_median_availability_by_district()


def host_listing_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts whose reported listing count disagrees with their clean listings."""
    return _model(spark, source_dir).host_listing_count_check()
