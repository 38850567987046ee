import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.html import parse_page
from lodgeflow.plans import listing_jobs, refresh, scripts
from lodgeflow.plans.documents import DocumentFlattener
from lodgeflow.sources.snapshots import all_dates
from lodgeflow.sources.warehouse import Warehouse, run_concurrently
from lodgeflow.streaming.metrics import document_landing


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_interrupted_writes_stay_unseen(spark, warehouse):
    warehouse.write(spark.range(3).toDF("n"), "core", "t")
    os.makedirs(f"{warehouse.root}/core/t/99999999T000000-stopped")
    os.makedirs(f"{warehouse.root}/builds/job")
    assert warehouse.read("core", "t").count() == 3 and warehouse.built_from("job") is None


def test_concurrent_writes_leave_one_complete_table(spark, warehouse):
    run_concurrently({str(n): lambda n=n: warehouse.write(spark.range(n).toDF("n"), "core", "t") for n in (5, 6, 7)})
    assert warehouse.read("core", "t").count() in (5, 6, 7)


def test_enrichment_runs_over_a_warehouse_left_half_built(spark, data_root):
    root = Warehouse(spark).root.replace("file:", "")
    os.makedirs(f"{root}/builds/listings_elt/99999999T000000-stopped", exist_ok=True)
    assert refresh.listings_enrichment_refresh(spark, f"{data_root}/sf0.001").count() == 8


@pytest.mark.parametrize("job, table", [
    (listing_jobs.latest_snapshot_load, ("raw", "raw_listings")), (listing_jobs.fact_listings, ("core", "fact_listings")),
    (listing_jobs.price_vs_text_features, ("gold", "price_vs_text_features")), (scripts.sql_script_apply, ("gold", "room_type_activity"))])
def test_jobs_store_what_they_return(spark, data_root, job, table):
    returned, stored = job(spark, f"{data_root}/sf0.001"), Warehouse(spark).read(*table)
    assert returned.count() == stored.count() > 0 and returned.exceptAll(stored).count() == 0


def test_mart_is_exported_in_order(spark, data_root):
    rows = listing_jobs.avg_price_by_area(spark, f"{data_root}/sf0.001").collect()
    lines = spark.read.option("header", "true").csv(Warehouse(spark).export_path("avg_price_by_area")).collect()
    assert [r.neighbourhood for r in rows] == [r.neighbourhood for r in lines]


def test_failing_script_stops_the_run(spark):
    log, result = scripts.apply_scripts(spark, [("a", "SELECT 1 AS one;"), ("b", "SELECT * FROM no_such_table;"), ("c", "SELECT 2;")])
    assert [r.status for r in log.orderBy("position").collect()] == ["applied", "failed", "not_run"] and result is None


def test_json_constants_and_deep_nesting(spark):
    deep = "[" * 200_000
    # Made-up landed documents.
    docs = spark.createDataFrame([(1, "ip_1.json", '{"origin": "1.2.3.4", "x": NaN}'), (2, "ip_2.json", deep)],
                                 "doc_id long, file_name string, payload string")
    flat = DocumentFlattener(docs, [("ip_", "ip")])
    assert [r.origin for r in flat.ip_rows().collect()] == ["1.2.3.4"]
    assert [r.doc_id for r in flat.unparsable().collect()] == [2]


def test_link_text_keeps_a_bare_less_than_sign():
    assert parse_page('<a href="x">a < b <b> c </b></a>')[1] == [{"href": "x", "text": "a < bc"}]


def test_every_date_is_listed(spark):
    days = spark.range(500).select(F.expr("date_add(date'2020-01-01', cast(id as int))").alias("snapshot_date"))
    assert len(all_dates(days)) == 500


def test_rewritten_stream_input_is_counted_anew(spark, tmp_path):
    docs = spark.createDataFrame([("s", f"{i}.json", "{}") for i in range(9)], "source string, file_name string, payload string") \
        .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    folder = str(tmp_path / "docs.parquet")
    for mode, expected in (("overwrite", 9), ("append", 18), ("overwrite", 9)):
        docs.write.mode(mode).parquet(folder)
        assert document_landing(spark, folder).first()["documents"] == expected
