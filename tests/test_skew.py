"""Hot keys: a third of the lines share a NULL id and another third share one host."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_rows
from lodgeflow.plans import listing_jobs
from lodgeflow.plans.listings import ListingsModel
from mart_rows import expected

HOT_HOST = 990000000000001


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    raw = spark.read.parquet(f"{data_root}/odd/listings_raw.parquet")
    third = F.pmod(F.col("src_line"), F.lit(3))
    # The hot host appears under two names, as a large corporate host does.
    two_names = F.when(F.pmod(F.col("src_line"), F.lit(2)) == 0, F.lit("Skyline Suites")).otherwise(F.lit("Skyline"))
    hot = (raw.withColumn("id", F.when(third == 0, F.lit(None).cast("long")).otherwise(F.col("id")))
           .withColumn("host_name", F.when(third == 1, two_names).otherwise(F.col("host_name")))
           .withColumn("host_id", F.when(third == 1, F.lit(HOT_HOST)).otherwise(F.col("host_id"))))
    hot.write.parquet(f"{folder}/listings_raw.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["avg_price_by_area", "top_hosts", "host_price_stats", "price_vs_text_features"])
def test_hot_keys_give_exact_reports(spark, skewed, name):
    clean, flags = (getattr(listing_jobs, t)(spark, skewed).collect() for t in ("clean_listings", "listing_text_features"))
    assert same_rows(rows_of(getattr(listing_jobs, name)(spark, skewed).collect()), rows_of(expected(name, clean, flags)))


def test_rows_without_a_host_are_spread_over_the_join(spark, skewed):
    model = ListingsModel.from_source(spark, skewed)
    plan = model.fact_listings._jdf.queryExecution().optimizedPlan().toString()
    assert "_spread" in plan


def test_hot_host_dominates_top_hosts(spark, skewed):
    top = listing_jobs.top_hosts(spark, skewed).first()
    assert top["host_id"] == HOT_HOST
