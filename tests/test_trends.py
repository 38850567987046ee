"""Movement reports across the two newest copies and across all copy dates."""

import pytest

from helpers import assert_same_rows
from lodgeflow.plans import trends, trends_sql

CASES = [
    ("listing_price_drift_by_neighbourhood", "PRICE_DRIFT_BY_NEIGHBOURHOOD_SQL", True),
    ("host_portfolio_change_report", "HOST_PORTFOLIO_CHANGES_SQL", False),
    ("availability_trend", "AVAILABILITY_TREND_BY_DISTRICT_SQL", True),
    ("listing_lifecycle_report", "LISTING_LIFECYCLE_SQL", False),
    ("neighbourhood_supply_churn_report", "NEIGHBOURHOOD_SUPPLY_CHURN_SQL", True),
    ("host_concentration_report", "HOST_CONCENTRATION_BY_DISTRICT_SQL", True),
    ("review_activity_report", "REVIEW_ACTIVITY_BY_ROOM_TYPE_SQL", True),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql, ordered):
    folder = f"{data_root}/{scale}"
    assert_same_rows(getattr(trends, name)(spark, folder), folder, getattr(trends_sql, sql), ordered=ordered)


def test_moved_listing_counts_for_both_hosts(spark):
    import datetime as dt
    schema = "snapshot_date date, src_line bigint, id bigint, host_id bigint, price string"
    old, new = dt.date(2026, 10, 1), dt.date(2026, 11, 1)
    rows = [(old, 1, 1, 10, "50"), (old, 2, 2, 10, "60"), (old, 3, 3, 20, "70"),
            (new, 1, 1, 10, "55"), (new, 2, 2, 30, "60"), (new, 3, 4, 20, "80"), (new, 4, 4, 99, "1")]
    got = {r["host_id"]: tuple(r)[1:] for r in trends.host_portfolio_changes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {10: (2, 1, 0, 1), 30: (0, 1, 1, 0), 20: (1, 1, 1, 1)}


def test_lifecycle_counts_missed_copies(spark):
    import datetime as dt
    schema = "snapshot_date date, src_line bigint, id bigint, price string"
    d = [dt.date(2026, m, 1) for m in (8, 9, 10, 11)]
    rows = [(d[0], 1, 1, "10"), (d[2], 1, 1, None), (d[2], 2, 1, "99"), (d[3], 1, 1, "12"),
            (d[1], 1, 2, "20"), (d[0], 2, 3, "5"), (d[1], 2, 3, "6"), (d[2], 3, 3, "7"), (d[3], 2, 3, "8"),
            (d[1], 3, None, "1")]
    got = {r["id"]: tuple(r)[1:] for r in trends.listing_lifecycle(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (d[0], d[3], 3, 1, "10", "12"), 2: (d[1], d[1], 1, 0, "20", "20"),
                   3: (d[0], d[3], 4, 0, "5", "8")}


def test_supply_churn_of_hand_built_copies(spark):
    import datetime as dt
    schema = "snapshot_date date, src_line bigint, id bigint, neighbourhood string"
    d = [dt.date(2026, m, 1) for m in (8, 9, 10)]
    # id 1 stays, id 2 leaves after the first copy and returns in the third, id 3 enters in the second
    rows = [(d[0], 1, 1, "A"), (d[1], 1, 1, "A"), (d[2], 1, 1, "A"),
            (d[0], 2, 2, "B"), (d[2], 2, 2, "A"),
            (d[1], 2, 3, None), (d[2], 3, 3, None)]
    got = [tuple(r) for r in trends.neighbourhood_supply_churn(spark.createDataFrame(rows, schema)).collect()]
    assert got == [(d[0], "A", 1, 1, 0, 0), (d[0], "B", 1, 1, 0, 0),
                   (d[1], "A", 1, 0, 0, 0), (d[1], "B", 0, 0, 0, 1), (d[1], "UNKNOWN", 1, 1, 0, 0),
                   (d[2], "A", 2, 0, 1, 0), (d[2], "UNKNOWN", 1, 0, 0, 0)]


def test_host_concentration_threshold(spark):
    import datetime as dt
    schema = "snapshot_date date, src_line bigint, id bigint, host_id bigint, neighbourhood_group string"
    d = dt.date(2026, 11, 1)
    rows = [(d, i, i, 1, "North") for i in range(1, 11)] + [(d, 11, 11, 2, "North"), (d, 12, 12, None, "South"),
                                                              (d, 13, 1, 2, "North")]
    got = [tuple(r) for r in trends.host_concentration_by_district(spark.createDataFrame(rows, schema)).collect()]
    assert got == [(d, "North", 11, 10, 10 / 11), (d, "South", 1, 0, 0.0)]
