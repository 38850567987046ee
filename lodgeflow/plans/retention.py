"""Earlier versions of the warehouse tables: refreshed date by date, named, and cleaned up in a job of its own."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.plans.refresh import run_elt_refresh
from lodgeflow.session import fresh_dir, warehouse_root
from lodgeflow.sources.csv import read_csv_export
from lodgeflow.sources.snapshots import DATE_COL, all_dates
from lodgeflow.sources.tables import listings_raw
from lodgeflow.sources.warehouse import LAYERS, Version, Warehouse, run_concurrently

REPORT = "table_name string, snapshot_date date, named boolean, kept boolean, rows bigint"


def refresh_by_date(spark: SparkSession, raw: DataFrame, root: str, first_name: str) -> tuple[list[str], list[date]]:
    """Refresh the warehouse once per copy date, oldest first, as if no later copy existed.

    A refresh uses its newest copy alone, so it gets no earlier ones to search. Every refresh adds
    a version of each table, dated like its copy. The first date's versions
    get the name ``first_name``. Returns the refreshed tables and the dates.
    """
    tables, dates = [], all_dates(raw)
    for day in dates:
        warehouse = Warehouse(spark, root, as_of=day)
        tables = [r["table_name"] for r in run_elt_refresh(spark, raw.where(F.col(DATE_COL) == F.lit(day)), warehouse).collect()]
        if day == dates[0]:
            warehouse.name_versions(first_name)
    return tables, dates


def retention_report(warehouse: Warehouse, tables: list[str], before: list[Version], removed: list[Version], label: str) -> DataFrame:
    """One row per table and version that existed before a clean-up; kept ones are counted as they are now stored."""
    gone, named, home = {v.path for v in removed}, set(warehouse.named(label).values()), {}
    for layer in ("exports", *LAYERS):  # a table comes before an export of the same name
        home.update({v.name: layer for v in before if v.layer == layer})
    listed = [v for v in before if v.name in tables and home[v.name] == v.layer]

    def rows(v: Version) -> int:
        return (read_csv_export(warehouse.spark, v.path) if v.layer == "exports" else warehouse.spark.read.parquet(v.path)).count()

    counts = run_concurrently({v.path: lambda v=v: rows(v) for v in listed if v.path not in gone})
    return warehouse.spark.createDataFrame(
        [(v.name, v.day, v.path in named, v.path not in gone, counts.get(v.path)) for v in listed], REPORT)


# --- queries of (session, input folder) -------------------------------------------------

def warehouse_version_retention(spark: SparkSession, source_dir: str, days: int = 45) -> DataFrame:
    """Refresh every copy date, then remove versions more than ``days`` older than the newest, except the first date's, which are named."""
    root = fresh_dir(warehouse_root(spark), "by_date")
    tables, dates = refresh_by_date(spark, listings_raw(spark, source_dir), root, "first")
    warehouse = Warehouse(spark, root)
    before = warehouse.versions()
    return retention_report(warehouse, tables, before, warehouse.clean_up(days, dates[-1]) if dates else [], "first")
