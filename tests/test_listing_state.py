"""The state table of listings: results, repeated and late merges, and what each step reads and writes."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from lodgeflow.plans import listing_state, snapshots_sql
from lodgeflow.plans.listing_state import ListingStateTable, merge_new_dates
from lodgeflow.sources.tables import listings_raw

DAYS = [dt.date(2026, m, 1) for m in (8, 9, 10)]
LINES = "id bigint, src_line bigint, name string, host_id bigint, price string, availability_365 bigint"


def state_of(table):
    return sorted(rows_of(table.current().collect()), key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_query_matches_sql_and_carries_on(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    for _ in range(2):
        assert_same_rows(listing_state.listing_latest_state(spark, folder), folder, snapshots_sql.LISTING_LATEST_STATE_SQL)


def test_merge_order_and_compaction_change_nothing(spark, data_root, tmp_path):
    raw = listings_raw(spark, f"{data_root}/odd")
    in_order, late = ListingStateTable(spark, str(tmp_path / "a")), ListingStateTable(spark, str(tmp_path / "b"), parts=5)
    dates = merge_new_dates(raw, in_order)
    assert merge_new_dates(raw, in_order) == [] and in_order.merge(raw, dates[-1]) is False
    for d in reversed(dates):
        late.merge(raw.where(F.col("snapshot_date") == d), d)
        late.compact()
    expected = state_of(in_order)
    assert state_of(late) == expected
    in_order.compact()
    assert state_of(in_order) == expected and in_order.compact() == []


def test_a_new_date_touches_its_own_parts_only(spark, tmp_path):
    table = ListingStateTable(spark, str(tmp_path), parts=16)
    assert table.current().count() == 0 and table.compact() == []
    table.merge(spark.createDataFrame([(i, i, "flat", 1, "80", 5) for i in range(200)] + [(None, 900, "x", 1, "1", 1)], LINES), DAYS[0])
    assert table.compact() == list(range(16))
    before = table.live_folders()
    opened = table.current()
    changed = [(7, 1, "loft", 2, "90", None), (7, 0, None, 2, None, 3), (999, 2, "new", 3, "70", 1)]
    table.merge(spark.createDataFrame(changed, LINES), DAYS[2])
    assert table.compact(most_changes=1) == []
    touched = table.compact()
    after = table.live_folders()
    assert 1 <= len(touched) <= 2 and all(after[p] == before[p] for p in before if p not in touched)
    rows = {r["id"]: tuple(r)[1:] for r in table.current().collect()}
    assert rows[7] == (DAYS[0], DAYS[2], 2, None, 2, None, 3)
    assert rows[999] == (DAYS[2], DAYS[2], 1, "new", 3, "70", 1) and len(rows) == 201
    assert opened.count() == 200  # a state opened earlier stays readable


def test_interrupted_merge_is_not_read(spark, tmp_path):
    table = ListingStateTable(spark, str(tmp_path))
    lines = spark.createDataFrame([(1, 1, "flat", 1, "80", 5)], LINES)
    table.merge(lines, DAYS[0])
    stray = Path(tmp_path, "writes", "interrupted", "part=3")
    stray.mkdir(parents=True)
    (stray / "half.parquet").write_bytes(b"PAR1")
    assert table.current().count() == 1 and table.merge(lines, DAYS[1])
    assert [r["snapshots"] for r in table.current().collect()] == [2]
