"""Results that must not depend on how the input is split or ordered, and sum laws."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_rows
from lodgeflow.plans import listing_jobs


@pytest.fixture(scope="module")
def reshuffled(spark, data_root, tmp_path_factory):
    """The dirty listings table rewritten as many files in a shuffled order."""
    folder = tmp_path_factory.mktemp("reshuffled")
    raw = spark.read.parquet(f"{data_root}/odd/listings_raw.parquet")
    raw.orderBy(F.rand(7)).repartition(11).write.parquet(f"{folder}/listings_raw.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["listings_dedup_first", "clean_listings", "dim_host", "fact_listings",
                                  "top_hosts", "winsor_bounds", "staging_metrics"])
def test_split_and_order_do_not_matter(spark, data_root, reshuffled, name):
    original = rows_of(getattr(listing_jobs, name)(spark, f"{data_root}/odd").collect())
    shuffled = rows_of(getattr(listing_jobs, name)(spark, reshuffled).collect())
    assert same_rows(original, shuffled)


def test_histogram_counts_sum_to_values(spark, data_root):
    folder = f"{data_root}/odd"
    hist = listing_jobs.price_histogram(spark, folder).groupBy("measure").agg(F.sum("count").alias("n")).collect()
    clean = listing_jobs.clean_listings(spark, folder)
    expected = {"price": clean.where(F.col("price").isNotNull()).count(),
                "price_winsor": clean.where(F.col("price_winsor").isNotNull()).count()}
    assert {r["measure"]: r["n"] for r in hist} == expected


def test_clipped_prices_lie_within_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    bounds = listing_jobs.winsor_bounds(spark, folder).first()
    outside = listing_jobs.clean_listings(spark, folder).where(
        (F.col("price_winsor") < bounds["low_bound"]) | (F.col("price_winsor") > bounds["high_bound"])).count()
    assert bounds["low_bound"] <= bounds["high_bound"] and outside == 0
