"""Permit feeds that land as JSON files, joined to the listings by district."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lodgeflow.plans.files import file_name
from lodgeflow.plans.listings import UNKNOWN, ListingsModel, label
from lodgeflow.sources.tables import read_table
from lodgeflow.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("permits", T.ArrayType(T.StructType([
        T.StructField("permit", T.StringType()), T.StructField("district", T.StringType()), T.StructField("units", T.LongType())])))])


def text_or_none(value: object) -> str | None:
    """A JSON string that can be stored: half of a surrogate pair becomes a question mark."""
    return value.encode("utf-8", "replace").decode("utf-8") if isinstance(value, str) else None


def read_feed(content: bytes | None) -> tuple[str | None, list[dict]]:
    """(why the file can't be used, its permits in order).

    Of a repeated key the last value counts. Elements without a permit text are no permits. Units that are no
    whole number, or none that a table can hold, count 0.
    """
    try:
        elements = json.loads((content or b"").decode("utf-8"))
    except (ValueError, RecursionError) as exc:
        return f"no valid JSON: {exc}", []
    if not isinstance(elements, list):
        return "no array", []
    permits = []
    for e in elements:
        if isinstance(e, dict) and isinstance(e.get("permit"), str):
            units = e.get("units")
            counts = type(units) is int and -(1 << 63) <= units < 1 << 63
            permits.append({"permit": text_or_none(e["permit"]), "district": text_or_none(e.get("district")), "units": units if counts else 0})
    return None, permits


@F.pandas_udf(FEED)
def _feeds(contents: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_feed(c) for c in contents], columns=FEED.names)


def load_permits(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``staging.permits``, one row per permit in its newest version, and list unusable feed files with the reason.

    The newest version is in the file changed last, then in the one with the greatest path, then
    the last in its file.
    """
    name = F.lower(file_name(F.col("path")))
    # The prefix counts as written; only the suffix may be in any case.
    feeds = files.where(file_name(F.col("path")).startswith("permits_feed_") & name.endswith(".json")).select("path", "modified_at", _feeds("content").alias("feed"))
    read = warehouse.write(feeds.select("path", "modified_at", "feed.*"), "raw", "permit_feeds")
    warehouse.write(read.where("reason is not null").select("path", "reason"), "staging", "unreadable_permit_feeds")
    entries = read.select("modified_at", "path", F.posexplode("permits").alias("place", "p"))
    newest = entries.groupBy("p.permit").agg(F.max_by("p", F.struct("modified_at", "path", "place")).alias("p"))
    return warehouse.write(newest.select("permit", F.coalesce("p.district", F.lit(UNKNOWN)).alias("district"), "p.units"), "staging", "permits")


def permit_coverage(permits: DataFrame, clean: DataFrame) -> DataFrame:
    """Permitted units beside listed supply, per district that has either."""
    permitted = permits.groupBy(F.col("district").alias("neighbourhood_group")).agg(
        F.count("*").alias("permits"), F.sum("units").alias("units"))
    listed = clean.groupBy(label("neighbourhood_group").alias("neighbourhood_group")).agg(F.count("*").alias("listings"))
    both = permitted.join(listed, "neighbourhood_group", "full").na.fill(0, ["permits", "units", "listings"])
    return both.withColumn("listings_per_unit", F.when(F.col("units") != 0, F.col("listings") / F.col("units")))


# --- queries of (session, input folder) -------------------------------------------------

def permit_coverage_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed permit feeds and compare permitted units with listings per district."""
    permits = load_permits(read_table(spark, source_dir, "raw_files"), Warehouse(spark))
    return permit_coverage(permits, ListingsModel.unstaged(spark, source_dir).priced)
