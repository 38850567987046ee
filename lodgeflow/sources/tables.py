"""Reading the input tables of the warehouse.

Each input is a Parquet dataset named ``<table>.parquet`` inside one folder.
Reads are lazy; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of one line of the listings export, in export order.
LISTING_COLUMNS = [
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
    "reviews_per_month", "calculated_host_listings_count", "availability_365",
]
# Raw snapshot rows carry the copy date and the line number within that copy.
RAW_LISTING_COLUMNS = ["snapshot_date", "src_line"] + LISTING_COLUMNS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table."""
    return spark.read.parquet(table_path(source_dir, name))


def listings_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listings_raw").select(*RAW_LISTING_COLUMNS)
