"""Named tables and the scripts that make some of them."""

import pytest

from helpers import rows_of, same_rows
from lodgeflow.plans import catalog
from lodgeflow.plans.listings import ListingsModel
from lodgeflow.plans.scripts import run_script


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_named_tables_hold_the_same_rows_as_the_reports(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    catalog.warehouse_catalog_build(spark, folder)
    counts = {tuple(r)[:2]: r["rows"] for r in catalog.warehouse_catalog_build(spark, folder).collect()}
    assert len(counts) == 15
    model = ListingsModel.from_source(spark, folder)
    expected = {
        ("core", "fact_listings"): model.fact_listings, ("core", "dim_host"): model.dim_host,
        ("core", "dim_availability_bucket"): model.dim_availability_bucket,
        ("core", "listing_text_features"): model.core_listing_text_features,
        ("core", "fact_listings_enriched"): model.fact_listings_enriched,
        ("gold", "avg_price_by_area_room"): model.avg_price_by_area_room(),
        ("gold", "availability_bucket_by_ng"): model.availability_bucket_by_ng(),
        ("gold", "corr_availability_reviews_by_ng"): model.corr_availability_reviews_by_ng(),
        ("gold", "price_vs_text_features"): model.price_vs_text_features(),
    }
    for (schema, table), want in expected.items():
        got = spark.table(f"{schema}.{table}")
        assert got.dtypes == want.dtypes and got.count() == counts[schema, table], table
        assert same_rows(rows_of(got.collect()), rows_of(want.collect())), table


def test_no_script_runs_after_a_failing_one(spark, tmp_path):
    tables = catalog.Catalog(spark, str(tmp_path))
    with pytest.raises(Exception, match="no_such_table"):
        tables.run_scripts([("gold/first.sql", "SELECT 1 AS one;"), ("gold/second.sql", "SELECT * FROM no_such_table;"),
                            ("gold/third.sql", "SELECT 3 AS three;")])
    assert spark.table("gold.first").count() == 1 and not spark.catalog.tableExists("gold.third")


def test_rows_of_a_table_script_stay_off_the_driver(spark):
    rows = run_script(spark, "-- One query.\nSELECT id, id % 3 AS rest FROM range(9);")
    assert "LocalRelation" not in rows._jdf.queryExecution().optimizedPlan().toString() and rows.count() == 9
    several = run_script(spark, "CREATE OR REPLACE TEMPORARY VIEW nine AS SELECT * FROM range(9); SELECT sum(id) AS total FROM nine;")
    assert several.first()["total"] == 36
