"""Snapshot store, changes between snapshots, and the CSV round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from lodgeflow.plans import snapshots, snapshots_sql
from lodgeflow.plans.snapshots import csv_roundtrip, write_all_snapshots
from lodgeflow.sources.snapshots import EmptySnapshotError, latest_snapshot, read_store, write_snapshot
from lodgeflow.sources.tables import listings_raw


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["listing_snapshot_changes", "listings_csv_roundtrip"])
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same_rows(getattr(snapshots, name)(spark, folder), folder, getattr(snapshots_sql, name.upper() + "_SQL"))


def test_store_rerun_replaces_only_its_date(spark, data_root, tmp_path):
    raw = listings_raw(spark, f"{data_root}/sf0.001")
    store = str(tmp_path / "store")
    counts = {r[0]: r[1] for r in write_all_snapshots(raw, store).collect()}
    expected = {r[0]: r[1] for r in raw.groupBy("snapshot_date").count().collect()}
    assert counts == expected
    first = min(expected)
    write_snapshot(raw, store, first)
    assert read_store(spark, store).where(F.col("snapshot_date") == first).count() == expected[first]
    assert read_store(spark, store).count() == sum(expected.values())
    with pytest.raises(EmptySnapshotError):
        write_snapshot(raw, store, dt.date(1999, 1, 1))
    assert read_store(spark, store).count() == sum(expected.values())


def test_latest_snapshot_of_empty_input_fails(spark):
    empty = spark.createDataFrame([], "snapshot_date date, id bigint")
    with pytest.raises(EmptySnapshotError):
        latest_snapshot(empty)


def test_hostile_csv_roundtrip(spark, tmp_path):
    # Made-up values with quotes, separators, line breaks, padding and missing-value markers.
    rows = [
        (1, 'Loft "the best", view', " padded ", "line\nbreak", 1.5),
        (2, "N/A", "", "tab\there", float("nan")),
        (3, None, "NULL", "\r\nwindows", None),
        (4, "日本語 🏠", "none", "nan", 2.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, note string, other string, score double")
    back = {r["id"]: tuple(r) for r in csv_roundtrip(df, str(tmp_path / "export")).collect()}
    assert back[1] == (1, 'Loft "the best", view', " padded ", "line\nbreak", 1.5)
    assert back[2] == (2, None, None, "tab\there", None)
    assert back[3] == (3, None, None, "\r\nwindows", None)
    assert back[4] == (4, "日本語 🏠", "none", None, 2.0)


def test_export_ingestion_keeps_line_order(spark, data_root, tmp_path):
    from lodgeflow.sources.csv import read_listings_export, write_csv_export
    from lodgeflow.plans.snapshots import hostile_header
    from lodgeflow.sources.tables import LISTING_COLUMNS
    rows = latest_snapshot(listings_raw(spark, f"{data_root}/odd")).orderBy("src_line")
    export = rows.select(*LISTING_COLUMNS)
    write_csv_export(export.toDF(*[hostile_header(c) for c in export.columns]), str(tmp_path / "csv"), single_file=True)
    day = dt.date(2026, 12, 1)
    back = read_listings_export(spark, str(tmp_path / "csv"), day)
    store = str(tmp_path / "store")
    write_snapshot(back, store, day)
    stored = read_store(spark, store).orderBy("src_line").collect()
    original = rows.collect()
    assert len(stored) == len(original)
    for got, want in zip(stored, original):
        assert got["snapshot_date"] == day and got["id"] == want["id"] and got["price"] == (
            None if want["price"] in ("", "N/A", "NaN", "NULL", "null", "None", "NA", "nan") else want["price"])
