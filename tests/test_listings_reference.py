"""Every listings table and report against its reference SQL, on dirty and small tables."""

import pytest

from helpers import rows_of, same_rows
from lodgeflow.plans import listing_jobs
from mart_rows import expected

CASES = [
    ("latest_snapshot_load", False), ("listings_dedup_first", False), ("clean_listings", False),
    ("staging_metrics", False), ("winsor_bounds", False), ("listing_text_features", False),
    ("dim_neighbourhood_group", False), ("dim_neighbourhood", False), ("dim_room_type", False),
    ("dim_host", False), ("fact_listings", False), ("fact_listings_enriched", False),
    ("fact_duplicate_listing_ids", False),
    ("availability_by_district", True), ("reviews_monthly_by_ng", True),
    ("availability_bucket_by_ng", True),
    ("corr_availability_reviews_by_ng", True),
    ("availability_by_room_type", True),
    ("top_districts_by_reviews", True), ("top_district_timeline", True), ("top_neighbourhoods", True),
    ("price_histogram", False), ("corr_availability_reviews", False), ("availability_review_pairs", False),
    ("host_listing_count_check", False),
]


MARTS = ["avg_price_by_area", "top_priced_areas", "room_type_offer", "room_type_revenue_proxy", "avg_price_by_area_room", "top_hosts",
         "host_price_stats", "core_listing_text_features", "price_vs_text_features"]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", MARTS)
def test_reports_equal_loops_over_clean_listings(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    clean, flags = (getattr(listing_jobs, t)(spark, folder).collect() for t in ("clean_listings", "listing_text_features"))
    assert same_rows(rows_of(getattr(listing_jobs, name)(spark, folder).collect()), rows_of(expected(name, clean, flags)))


@pytest.mark.parametrize("name, order", [
    ("avg_price_by_area", lambda r: (-r[2], r[0], r[1])), ("room_type_offer", lambda r: (-r[1], r[0])),
    ("room_type_revenue_proxy", lambda r: (-r[1], r[0])), ("top_hosts", lambda r: (-r[2], r[1], r[0] is None, r[0]))])
def test_reports_are_in_order(spark, data_root, name, order):
    rows = getattr(listing_jobs, name)(spark, f"{data_root}/sf0.001").collect()
    assert rows == sorted(rows, key=order)


def test_approx_bounds_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prices = sorted(r[0] for r in listing_jobs.clean_listings(spark, folder).select("price").collect())
    n = len(prices)
    row = listing_jobs.approx_winsor_bounds(spark, folder).first()
    for p, v in ((0.01, row["low_bound"]), (0.99, row["high_bound"])):
        assert v in prices
        below = sum(1 for x in prices if x < v)
        at_or_below = sum(1 for x in prices if x <= v)
        assert below <= (p + 0.001) * n and at_or_below >= (p - 0.001) * n
    assert row["low_bound"] <= row["high_bound"]


def test_approx_median_within_rank_error(spark, data_root):
    folder = f"{data_root}/odd"
    fact = listing_jobs.fact_listings(spark, folder)
    dims = listing_jobs.dim_neighbourhood_group(spark, folder)
    values: dict = {}
    for r in fact.join(dims, "ng_id").select("neighbourhood_group", "availability_365").collect():
        values.setdefault(r[0], [])
        if r[1] is not None:
            values[r[0]].append(r[1])
    got = {r[0]: r[1] for r in listing_jobs.approx_median_availability_by_district(spark, folder).collect()}
    assert set(got) == set(values)
    for district, vals in values.items():
        v = got[district]
        if not vals:
            assert v is None
            continue
        n = len(vals)
        assert v in vals
        assert sum(1 for x in vals if x < v) <= 0.51 * n
        assert sum(1 for x in vals if x <= v) >= 0.49 * n
