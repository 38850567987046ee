"""Reports over all dated copies, investigations, planned requests and landed posts."""

import datetime as dt
import json

import pytest

from helpers import assert_same_rows
from lodgeflow.plans import history, history_sql, ingest, investigations, investigations_sql, posts

CASES = [
    (history.snapshot_history_backfill, history_sql.SUPPLY_BY_DATE_SQL),
    (history.minimum_stay_by_district, history_sql.MINIMUM_STAYS_SQL),
    (investigations.listings_quarantine, investigations_sql.DROPPED_LINES_SQL),
    (investigations.price_outlier_listings, investigations_sql.PRICE_OUTLIERS_SQL),
    (investigations.host_name_variants, investigations_sql.HOST_NAMES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(query(spark, folder), folder, sql)


def test_cleaning_one_date_again_leaves_the_others(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/listings_raw.parquet")
    store = str(tmp_path / "store")
    everything = history.store_clean_dates(raw, store).count()
    newest = raw.where("snapshot_date = date'2026-11-01'")
    again = history.store_clean_dates(newest, store).count()
    assert 0 < again < everything == spark.read.parquet(store).count()


def test_chi_squared_tail():
    for x, degrees in [(3.841459, 1), (5.991465, 2), (7.814728, 3), (18.307038, 10), (67.504807, 50)]:
        assert investigations.chi_squared_tail(x, degrees) == pytest.approx(0.05, abs=1e-6)
    assert investigations.chi_squared_tail(0.0, 3) == 1.0


def test_availability_differences_by_hand(spark):
    schema = "availability_365 bigint, neighbourhood_group string, neighbourhood string, room_type string"
    rows = [(1, "A", "x", "r"), (2, "A", "x", "r"), (2, "B", None, "r"), (4, "B", None, "r"), (5, "B", "x", "r"), (None, "C", "y", "r")]
    got = {r["grouping"]: r for r in investigations.availability_differences(spark.createDataFrame(rows, schema)).collect()}
    # Ranks 1, 2.5, 2.5, 4, 5: sums 3.5 and 11.5; one pair of equal values.
    h = (12 / 30 * (3.5 ** 2 / 2 + 11.5 ** 2 / 3) - 18) / (1 - 6 / 120)
    assert got["neighbourhood_group"]["h"] == pytest.approx(h)
    assert tuple(got["neighbourhood_group"])[1:3] == (2, 5)
    assert tuple(got["room_type"])[1:] == (1, 5, None, None)
    same = investigations.availability_differences(spark.createDataFrame([(7, "A", "x", "r"), (7, "B", "x", "r")], schema))
    assert [tuple(r)[3:] for r in same.collect()] == [(None, None)] * 3
    assert [tuple(r)[1:] for r in investigations.availability_differences(spark.createDataFrame([], schema)).collect()] == \
        [(0, 0, None, None)] * 3


def test_planned_requests(spark):
    schema = ("job_seq bigint, type string, enabled boolean, endpoint string, url string, method string, "
              "params map<string,string>, headers map<string,string>, json string")
    agent = {"User-Agent": ingest.PAGE_USER_AGENT}
    rows = [(1, "api", None, "http://a", None, None, {"p": "1"}, None, "{}"), (2, "api", True, "http://a", None, "put", None, {"H": "1"}, None),
            (3, "api", True, "", None, "GET", None, None, None), (4, "api", False, "http://a", None, "GET", None, None, None),
            (5, "scrape", True, None, "http://b", "POST", {"p": "1"}, None, "{}"),
            (6, "scrape", True, None, "http://b", None, None, {"user-AGENT": "own"}, None),
            (7, "scrape", True, None, "http://b", None, None, {"H": "1"}, None), (8, "API", True, "http://a", "http://b", "get", None, None, None),
            (9, None, True, "http://a", "http://b", "get", None, None, None)]
    got = [tuple(r) for r in ingest.planned_requests(spark.createDataFrame(rows, schema)).orderBy("job_seq").collect()]
    assert got == [(1, "GET", "http://a", {"p": "1"}, None, "{}"), (2, "POST", "http://a", None, {"H": "1"}, None),
                   (5, "GET", "http://b", None, agent, None), (6, "GET", "http://b", None, {"user-AGENT": "own"}, None),
                   (7, "GET", "http://b", None, {"H": "1"} | agent, None)]


def test_newest_version_of_a_post_wins(spark):
    day = [dt.datetime(2026, 8, d) for d in (1, 2, 3)]
    # Made-up documents; some are damaged on purpose.
    old = json.dumps([{"userId": 1, "id": 1, "title": "old", "body": "b"}, {"userId": 1, "id": 2, "title": "only here"}])
    new = json.dumps([{"userId": 1, "id": 1, "title": "first"}, {"userId": 1, "id": 1, "title": "last", "body": None},
                      {"userId": 1.0, "id": 3}, {"userId": True, "id": 3}, "text"])
    name = posts.POST_LISTS + "_x.json"
    rows = [(3, name, day[1], new), (1, name, day[0], old), (4, name, day[2], "[{"), (5, name, day[2], "{}"), (6, "other.json", day[2], old),
            (7, name, day[2], "[" * 100_000)]
    parsed = posts.parse_post_lists(spark.createDataFrame(rows, "doc_id bigint, file_name string, fetched_at timestamp_ntz, payload string"))
    assert [tuple(r) for r in posts.newest_posts(parsed).orderBy("post_id").collect()] == [
        (1, 1, "last", None, day[0], day[1]), (1, 2, "only here", None, day[0], day[0])]
    assert {r["doc_id"]: (r["skipped"], r["error"] is None) for r in parsed.collect()} == {
        1: (0, True), 3: (3, True), 4: (0, False), 5: (0, False), 7: (0, False)}


RAW_SCHEMA = ("snapshot_date date, src_line bigint, id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, "
              "neighbourhood string, room_type string, price string, minimum_nights string, number_of_reviews bigint, last_review string, "
              "reviews_per_month double, calculated_host_listings_count bigint, availability_365 bigint")


def test_clean_dates_are_written_without_sorting_their_rows_again(spark, tmp_path):
    line = lambda month, n, id_, price: (dt.date(2026, month, 1), n, id_, "t", 1, "h", None, "n", "r", price, "1", 1, None, 1.0, 1, 10)
    raw = spark.createDataFrame([line(1, 1, 5, "10"), line(1, 2, 5, "20"), line(1, 3, None, "30"), line(1, 4, None, "40"), line(2, 1, 5, "50"),
                                 line(2, 1, 5, "50"), line(3, 1, 5, "free")], RAW_SCHEMA)
    store = str(tmp_path / "store")
    rows = history.store_clean_dates(raw, store).collect()
    assert sorted((r.snapshot_date.month, r.id or 0, r.price) for r in rows) == [(1, 0, 30.0), (1, 5, 10.0), (2, 5, 50.0)]
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and store in p]
    assert writes and not any("Sort" in p for p in writes)


def test_no_copies_give_no_clean_rows(spark, tmp_path):
    assert history.store_clean_dates(spark.createDataFrame([], RAW_SCHEMA), str(tmp_path / "store")).collect() == []
