"""Refresh jobs: counts, reruns, the gate before publishing, and the published exports."""

import datetime as dt
import glob
import os

import pytest

from helpers import assert_same_rows, rows_of
from lodgeflow.operators.checks import QualityCheckError
from lodgeflow.plans import refresh_sql
from lodgeflow.plans.listings import ListingsModel
from lodgeflow.plans.refresh import (PUBLISHED_MARTS, run_document_flatten, run_elt_refresh,
                                     run_enrichment_refresh)
from lodgeflow.sources.tables import listings_raw, read_table
from lodgeflow.sources.warehouse import Warehouse


RAW_SCHEMA = ("snapshot_date date, src_line bigint, id bigint, name string, host_id bigint, host_name string, "
              "neighbourhood_group string, neighbourhood string, room_type string, price string, "
              "minimum_nights string, number_of_reviews bigint, last_review string, reviews_per_month double, "
              "calculated_host_listings_count bigint, availability_365 bigint")


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_path_factory):
    folder = f"{data_root}/odd"
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    counts = run_elt_refresh(spark, listings_raw(spark, folder), warehouse)
    return folder, warehouse, counts


def test_elt_counts_match_sql(refreshed):
    folder, _, counts = refreshed
    assert_same_rows(counts, folder, refresh_sql.LISTINGS_ELT_REFRESH_SQL)


def test_rerun_leaves_identical_tables(spark, refreshed):
    folder, warehouse, counts = refreshed
    before = {t: sorted(rows_of(warehouse.read("core", t).collect()), key=str) for t in ["dim_host", "fact_listings"]}
    again = run_elt_refresh(spark, listings_raw(spark, folder), warehouse)
    assert sorted(rows_of(again.collect())) == sorted(rows_of(counts.collect()))
    for t, rows in before.items():
        assert sorted(rows_of(warehouse.read("core", t).collect()), key=str) == rows


def test_exports_are_single_ordered_files(spark, refreshed):
    folder, warehouse, _ = refreshed
    model = ListingsModel.from_source(spark, folder)
    for mart in PUBLISHED_MARTS:
        parts = glob.glob(os.path.join(warehouse.export_path(mart).replace("file:", ""), "part-*.csv"))
        assert len(parts) == 1, mart
        exported = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(parts[0])
        first_col = [r[0] for r in exported.collect()]
        expected = [None if r[0] is None else str(r[0]) for r in getattr(model, mart)().collect()]
        assert first_col == expected, mart


def test_enrichment_counts_match_sql(spark, refreshed):
    folder, warehouse, _ = refreshed
    assert_same_rows(run_enrichment_refresh(spark, warehouse), folder, refresh_sql.LISTINGS_ENRICHMENT_REFRESH_SQL)


def test_failed_gate_blocks_export(spark, tmp_path):
    rows = [(dt.date(2026, 11, 1), i, i, "t", 1, "h", "d", "n", "r", "free", "1", 1, None, 1.0, 1, 10)
            for i in range(1, 6)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(QualityCheckError):
        run_elt_refresh(spark, raw, warehouse)
    gate = {r["check"]: r["passed"] for r in warehouse.read("core", "core_quality_gate").collect()}
    assert gate["non_empty_fact_listings"] is False and gate["staging_valid_price"] is True
    assert not os.path.exists(str(tmp_path / "wh" / "exports" / "avg_price_by_area"))


def test_empty_table_replaces_old_one(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.write(spark.createDataFrame([("x",)], "origin string"), "staging", "external_ip")
    empty = warehouse.write(spark.createDataFrame([], "origin string"), "staging", "external_ip")
    assert empty.count() == 0 and empty.schema.simpleString() == "struct<origin:string>"


def test_document_flatten_counts(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    counts = {r[0]: r[1] for r in run_document_flatten(spark, read_table(spark, folder, "raw_documents"),
                                                       warehouse).collect()}
    assert set(counts) == {"external_ip", "external_headers", "external_pages", "external_page_links", "unparsable"}
    for name in ["external_ip", "external_headers", "external_pages", "external_page_links"]:
        assert warehouse.read("staging", name).count() == counts[name]
    assert warehouse.read("staging", "external_unparsable").count() == counts["unparsable"]


def test_enrichment_rebuilds_when_the_input_changed(spark, data_root):
    from lodgeflow.plans.refresh import listings_elt_refresh, listings_enrichment_refresh
    listings_elt_refresh(spark, f"{data_root}/odd")
    other = f"{data_root}/sf0.001"
    assert_same_rows(listings_enrichment_refresh(spark, other), other, refresh_sql.LISTINGS_ENRICHMENT_REFRESH_SQL)
    again = listings_enrichment_refresh(spark, other)
    assert_same_rows(again, other, refresh_sql.LISTINGS_ENRICHMENT_REFRESH_SQL)


def test_refresh_records_cleaning_counts(spark, refreshed):
    from lodgeflow.plans import listing_jobs
    folder, warehouse, _ = refreshed
    stored = rows_of(warehouse.read("staging", "staging_metrics").collect())
    assert stored == rows_of(listing_jobs.staging_metrics(spark, folder).collect())


def test_daily_run_from_a_csv_export(spark, data_root, tmp_path):
    import datetime as dt
    from lodgeflow.plans.refresh import run_daily_refresh
    from lodgeflow.plans.snapshots import hostile_header
    from lodgeflow.sources.csv import write_csv_export
    from lodgeflow.sources.snapshots import latest_snapshot
    from lodgeflow.sources.tables import LISTING_COLUMNS
    rows = latest_snapshot(listings_raw(spark, f"{data_root}/sf0.001")).orderBy("src_line").select(*LISTING_COLUMNS)
    export = str(tmp_path / "export")
    write_csv_export(rows.toDF(*[hostile_header(c) for c in rows.columns]), export, single_file=True)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    store = str(tmp_path / "store")
    counts = {r[0]: r[1] for r in run_daily_refresh(spark, export, dt.date(2026, 12, 1), store, warehouse).collect()}
    assert counts["raw_listings"] == rows.count()
    assert counts["avg_price_by_area"] > 0 and counts["price_vs_text_features"] > 0
    stored = warehouse.read("raw", "raw_listings").select("snapshot_date").distinct().collect()
    assert [r[0] for r in stored] == [dt.date(2026, 12, 1)]


def test_control_copy_is_compressed_and_holds_every_staging_row(spark, refreshed):
    from lodgeflow.sources.csv import read_csv_export
    _, warehouse, _ = refreshed
    path = warehouse.export_path("staging_listings")
    parts = glob.glob(os.path.join(path.replace("file:", ""), "part-*"))
    assert parts and all(p.endswith(".csv.gz") for p in parts)
    ids = [r[0] for r in read_csv_export(spark, path).select("id").collect()]
    assert sorted(ids, key=str) == sorted((None if r[0] is None else str(r[0]) for r in warehouse.read("staging", "staging_listings").select("id").collect()), key=str)


def test_area_reports_share_one_reading_of_the_fact(spark, tmp_path):
    fields = "id bigint, host_id bigint, host_name string, neighbourhood_group string, neighbourhood string, room_type string, price_winsor double, revenue_proxy double, availability_365 bigint"
    clean = spark.createDataFrame([
        (1, 1, "a", "d", "n", "r", 10.0, 5.0, 1), (2, 1, "b", "d", "n", "s", 40.0, None, 2), (3, None, "a", None, "n", "r", None, None, None),
        (4, 2, None, "d", "m", None, 7.0, 7.0, 3), (4, 2, None, "d", "m", None, 7.0, 7.0, 3)], fields)
    clean.write.parquet(str(tmp_path / "clean"))
    reports = ["avg_price_by_area", "room_type_offer", "room_type_revenue_proxy"]
    model = ListingsModel.from_clean(spark, spark.read.parquet(str(tmp_path / "clean")))
    one_by_one = {r: rows_of(getattr(model, r)().collect()) for r in reports}
    model.add_up_areas()
    assert {r: rows_of(getattr(model, r)().collect()) for r in reports} == one_by_one
    assert one_by_one["room_type_offer"] == [("r", 3), ("UNKNOWN", 2), ("s", 2)]
    assert not any(str(tmp_path) in f for r in reports for f in getattr(model, r)().inputFiles())


def test_proxies_of_the_fact_are_made_after_its_host_join(spark, refreshed):
    _, warehouse, _ = refreshed
    clean = warehouse.read("staging", "staging_listings")
    fact = ListingsModel.from_clean(spark, clean).fact_listings
    scanned = [line for line in fact._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line and "price_winsor" in line]
    assert scanned and not any("revenue_proxy" in line.split("]")[0] for line in scanned)
    same = fact.select("listing_id", "occupancy_proxy", "revenue_proxy").distinct()
    assert sorted(rows_of(same.collect()), key=str) == sorted(rows_of(clean.select("id", "occupancy_proxy", "revenue_proxy").distinct().collect()), key=str)


def test_titles_are_searched_for_keywords_once(spark, refreshed):
    _, warehouse, _ = refreshed
    run_enrichment_refresh(spark, warehouse)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    for table in ("core/core_listing_text_features", "gold/price_vs_text_features"):
        newest = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and f"{warehouse.root}/{table}" in p][-1]
        assert "has_wifi#" in newest and " name#" not in newest and "[name#" not in newest
