"""Jobs over the dated copies of the listings export.

* ``write_all_snapshots``: keep one copy per day in a store partitioned by date.
* ``snapshot_changes``: listings added, removed or changed between two dates.
* ``csv_roundtrip``: export a snapshot as CSV with hostile headers and read it
  back with header normalisation and missing-value tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeflow.operators.keys import dealt_by
from lodgeflow.session import fresh_dir, warehouse_root
from lodgeflow.sources.csv import read_csv_export, write_csv_export
from lodgeflow.sources.snapshots import DATE_COL, all_dates, latest_snapshot, newest_dates, read_store, write_snapshot
from lodgeflow.sources.tables import LISTING_COLUMNS, RAW_LISTING_COLUMNS, listings_raw

# Columns compared to decide that a listing changed between snapshots.
COMPARED_COLUMNS = LISTING_COLUMNS[1:]


# --- snapshot store -------------------------------------------------------------------

def write_all_snapshots(raw: DataFrame, store_path: str) -> DataFrame:
    """Write every date in ascending order, then rewrite the newest again; return rows per date.

    The dates are a handful of small values; each write is one distributed job that
    replaces only its own partition.
    """
    dates = all_dates(raw)
    for d in dates + dates[-1:]:
        write_snapshot(raw, store_path, d)
    store = read_store(raw.sparkSession, store_path)
    return store.groupBy(DATE_COL).agg(F.count("*").cast("long").alias("rows")).orderBy(DATE_COL)


# --- changes between two snapshots ------------------------------------------------------

def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Added, removed and changed listings between the two newest dates.

    Both dates are read with a pushed-down filter and dealt by id. One aggregation per id then
    keeps the first line of each date, so lines are shuffled and sorted once.
    """
    dates = newest_dates(raw, n=2)
    if len(dates) < 2:
        raise ValueError("two snapshot dates are needed to compare")
    new_d, prev_d = dates[0], dates[1]
    rows = raw.where(F.col(DATE_COL).isin(prev_d, new_d) & F.col("id").isNotNull())
    payload = F.struct(*[F.col(c) for c in COMPARED_COLUMNS])

    def first_on(d) -> Column:
        return F.min_by(payload, F.when(F.col(DATE_COL) == F.lit(d), F.col("src_line")))

    per_id = dealt_by(rows, "id").groupBy("id").agg(first_on(prev_d).alias("p"), first_on(new_d).alias("n"))
    same = F.lit(True)
    for c in COMPARED_COLUMNS:
        same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (F.when(F.col("p").isNull(), F.lit("added"))
              .when(F.col("n").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (per_id.select("id", change.alias("change"), F.col("p.price").alias("prev_price"),
                          F.col("n.price").alias("new_price"))
            .where(F.col("change").isNotNull()))


# --- CSV export round trip ------------------------------------------------------------------

def hostile_header(name: str) -> str:
    """Export header for a column: upper case, '_' as ' ', a space at each end."""
    return f" {name.upper().replace('_', ' ')} "


def csv_roundtrip(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a headered CSV export and read it back with the original types."""
    exported = rows.toDF(*[hostile_header(c) for c in rows.columns])
    write_csv_export(exported, path)
    back = read_csv_export(rows.sparkSession, path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in rows.schema.fields])


# --- queries of (session, input folder) ----------------------------------------------------

def listing_snapshot_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored per date after writing every snapshot and rewriting the newest."""
    store = fresh_dir(warehouse_root(spark), "raw/listing_snapshots")
    return write_all_snapshots(listings_raw(spark, source_dir), store)


def listing_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings added, removed or changed between the two newest snapshots."""
    return snapshot_changes(listings_raw(spark, source_dir))


def listings_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest snapshot after a CSV export and read-back."""
    rows = latest_snapshot(listings_raw(spark, source_dir)).select(*RAW_LISTING_COLUMNS)
    return csv_roundtrip(rows, fresh_dir(warehouse_root(spark), "exports/listings_csv"))
