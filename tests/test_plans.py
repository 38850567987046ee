"""Plan shape: pushed filters, no Python on the listings path, no global window over hosts."""

from lodgeflow.plans.history import clean_by_date, priced_by_date
from lodgeflow.plans.listings import ListingsModel
from lodgeflow.plans.snapshots import snapshot_changes
from lodgeflow.plans.trends import reviews_received_by_district
from lodgeflow.plans.versions import extend_versions
from lodgeflow.sources.snapshots import all_dates, latest_snapshot
from lodgeflow.sources.tables import listings_raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_filter_reaches_the_scan(spark, data_root):
    text = plan_text(latest_snapshot(listings_raw(spark, f"{data_root}/sf0.001")))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in text


def test_dedup_limits_each_group_before_the_shuffle(spark, data_root):
    text = plan_text(ListingsModel.from_source(spark, f"{data_root}/sf0.001").deduped)
    assert text.count("WindowGroupLimit") >= 2


def test_listings_path_stays_in_the_jvm(spark, data_root):
    model = ListingsModel.from_source(spark, f"{data_root}/sf0.001")
    for df in [model.fact_listings, model.avg_price_by_area(), model.price_vs_text_features(), model.dim_host]:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_host_keys_are_ranked_per_range(spark, data_root):
    clean = ListingsModel.from_source(spark, f"{data_root}/sf0.001").clean
    large = ListingsModel.from_clean(spark, clean, clean_rows=10 ** 9)
    text = plan_text(large.dim_host)
    window_lines = [line for line in text.splitlines() if "Window [dense_rank" in line]
    assert window_lines and all("_rank_range" in line.split("dense_rank")[1] for line in window_lines)


def test_small_host_sets_use_one_bounded_range(spark, data_root):
    from lodgeflow.operators.keys import ROWS_PER_RANGE
    model = ListingsModel.from_source(spark, f"{data_root}/sf0.001")
    assert model.clean_rows is not None and model.clean_rows <= ROWS_PER_RANGE
    assert "Window [dense_rank" in plan_text(model.dim_host)


def test_price_bounds_of_each_date_go_to_the_rows(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(clean_by_date(priced_by_date(listings_raw(spark, f"{data_root}/sf0.001"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_lines_of_a_listing_are_brought_together_and_sorted_once(spark, data_root):
    raw = listings_raw(spark, f"{data_root}/sf0.001")
    for rows in [snapshot_changes(raw), reviews_received_by_district(raw), extend_versions(None, raw, all_dates(raw))]:
        text = plan_text(rows)
        assert text.count("Exchange hashpartitioning(id#") == 1 and text.count("Sort [") == 1, text
