"""Listing history, amenity prices and whole CSV exports."""

import datetime as dt
import math

import numpy as np
import pytest

from helpers import rows_of
from lodgeflow.plans import amenities, files, versions
from lodgeflow.plans.listings import FLAG_COLUMNS, ListingsModel
from lodgeflow.sources.csv_files import csv_records
from lodgeflow.sources.warehouse import Warehouse


def expected_versions(raw) -> set[tuple]:
    """The same history by a plain walk over all dates."""
    lines = [r.asDict() for r in raw.collect()]
    dates = sorted({r["snapshot_date"] for r in lines})
    first = {}
    for r in sorted(lines, key=lambda r: -r["src_line"]):
        first[r["id"], r["snapshot_date"]] = tuple(r[c] for c in versions.TRACKED)
    out = set()
    for i in {r["id"] for r in lines} - {None}:
        number, start, before = 0, None, None
        for d in [*dates, None]:
            now = first.get((i, d))
            if now != before:
                if before is not None:
                    number += 1
                    out.add((i, number, start, d, *before))
                start, before = d, now
            elif d is None and before is not None:
                out.add((i, number + 1, start, None, *before))
        if before is not None:
            out.add((i, number + 1, start, None, *before))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_is_the_same_in_one_merge_and_date_by_date(spark, data_root, tmp_path, scale):
    raw = spark.read.parquet(f"{data_root}/{scale}/listings_raw.parquet")
    at_once = versions.ListingHistory(Warehouse(spark, str(tmp_path)), "at_once")
    by_date = versions.ListingHistory(Warehouse(spark, str(tmp_path)), "by_date")
    dates = versions.all_dates(raw)
    assert at_once.merge(raw) == len(dates)
    for i in range(len(dates)):
        assert by_date.merge(raw.where(raw.snapshot_date <= dates[i])) == 1
    assert by_date.merge(raw) == 0
    got = [tuple(r) for r in at_once.versions().collect()]
    assert sorted(got, key=str) == sorted(map(tuple, by_date.versions().collect()), key=str)
    assert len(got) == len(set(got)) and set(got) == {
        (i, n, start, end, *rest) for i, n, start, end, *rest in expected_versions(raw)}


def test_listing_that_leaves_returns_and_arrives_late(spark, tmp_path):
    day = [dt.date(2026, 1, d) for d in range(1, 6)]
    values = {c: "x" for c in versions.TRACKED} | {"host_id": 1}
    schema = "snapshot_date date, src_line bigint, id bigint, " + ", ".join(
        f"{c} {'bigint' if c == 'host_id' else 'string'}" for c in versions.TRACKED)

    def lines(ids_by_day):
        return spark.createDataFrame([(day[d], n, i, *values.values()) for d, ids in ids_by_day.items() for n, i in enumerate(ids)], schema)

    history = versions.ListingHistory(Warehouse(spark, str(tmp_path)), "small")
    assert history.merge(lines({})) == 0 and history.versions().count() == 0
    for seen in ({0: [1, 2]}, {1: [2]}, {2: [2]}, {4: [1, 2, None]}):
        history.merge(lines(seen))
    short = "id", "version", "valid_from", "valid_to"
    assert sorted(map(tuple, history.versions().select(*short).collect())) == [
        (1, 1, day[0], day[1]), (1, 2, day[4], None), (2, 1, day[0], None)]
    everything = {0: [1, 2], 1: [2], 2: [2], 3: [1], 4: [1, 2]}
    assert history.merge(lines(everything)) == 5
    assert sorted(map(tuple, history.versions().select(*short).collect())) == [
        (1, 1, day[0], day[1]), (1, 2, day[3], None), (2, 1, day[0], day[3]), (2, 2, day[4], None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_amenity_effects_match_a_dense_fit(spark, data_root, scale):
    clean = ListingsModel.from_source(spark, f"{data_root}/{scale}").clean
    flags = amenities.keyword_flags(clean["name"])
    areas = ["neighbourhood_group", "neighbourhood", "room_type"]
    rows = clean.select("price_winsor", *flags, *areas).toPandas()
    columns = [np.ones(len(rows)), *[rows[f].to_numpy(float) for f in FLAG_COLUMNS]]
    for area in areas:
        values = rows[area].fillna("UNKNOWN")
        columns += [(values == v).to_numpy(float) for v in sorted(set(values))]
    terms = np.stack(columns, axis=1)
    fitted = np.linalg.lstsq(terms, np.log(rows["price_winsor"].to_numpy(float)), rcond=None)[0]
    rank = np.linalg.matrix_rank(terms)
    for i, got in enumerate(amenities.amenity_effects(clean).collect(), start=1):
        assert (got["feature"], got["listings"]) == (FLAG_COLUMNS[i - 1], rows[got["feature"]].sum())
        if np.linalg.matrix_rank(np.delete(terms, i, axis=1)) == rank:
            assert got["effect"] is None and got["price_change"] is None
        else:
            assert got["effect"] == pytest.approx(fitted[i], abs=1e-8)
            assert got["price_change"] == pytest.approx(math.exp(fitted[i]) - 1, abs=1e-8)


def test_amenity_that_follows_the_area_has_no_effect(spark):
    schema = "name string, neighbourhood_group string, neighbourhood string, room_type string, price_winsor double"
    rows = [("pool", "A", "x", "r", 2.0), ("pool wifi", "A", "x", "r", 4.0), ("wifi", "A", "y", None, 6.0), (None, "A", "y", None, 3.0)]
    got = {r["feature"]: tuple(r)[1:] for r in amenities.amenity_effects(spark.createDataFrame(rows, schema)).collect()}
    assert got["has_pool"] == (2, None, None) and got["has_garden"] == (0, None, None)
    assert got["has_wifi"] == (2, pytest.approx(math.log(2)), pytest.approx(1.0))
    none = amenities.amenity_effects(spark.createDataFrame([], schema)).collect()
    assert [tuple(r)[1:] for r in none] == [(0, None, None)] * 5


def test_csv_exports_load_whole_or_not_at_all(spark, tmp_path):
    # Made-up exports; several are damaged on purpose.
    contents = {
        "a/listings_1.csv": b' ID ,Name,extra,Host ID\r\n1,"a, ""b""\nc",z,NA\r\n\r\n2,"x"y"z\r\n3, w"q" ,,7',
        "a/LISTINGS_2.CSV": b"\xef\xbb\xbfname,id\nonly,5\n",
        "listings_3.csv": b"", "listings_4.csv": b"id\n\xff\n", "listings_5.csv": b'id,name\n1,"open\n2,x\n',
        "listings_6.csv": b"id,name\n1,a\n2,b,c\n", "listings_7.csv": b"id,name\n", "other.csv": b"id\n1\n", "listings_8.csv/x": b"id\n1\n",
    }
    warehouse = Warehouse(spark, str(tmp_path))
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary")
    got = files.load_listing_exports(table, warehouse)
    assert sorted(map(tuple, got.select("path", "record", "id", "name", "host_id", "price").collect())) == [
        ("a/LISTINGS_2.CSV", 1, "5", "only", None, None), ("a/listings_1.csv", 1, "1", 'a, "b"\nc', None, None),
        ("a/listings_1.csv", 2, "2", 'xy"z', None, None), ("a/listings_1.csv", 3, "3", ' w"q" ', "7", None)]
    assert dict(map(tuple, warehouse.read("raw", "rejected_listings_files").collect())) == {
        "listings_3.csv": "the file is empty", "listings_4.csv": "not UTF-8", "listings_5.csv": "a quote never closes",
        "listings_6.csv": "a record has more fields than the header"}


def test_every_sound_landed_export_is_loaded(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = {}
    for path, content in spark.read.parquet(f"{folder}/raw_files.parquet").select("path", "content").collect():
        if path.rsplit("/", 1)[-1].lower().startswith("listings_") and path.lower().endswith(".csv"):
            try:
                want[path] = len(list(csv_records(content))) - 1
            except ValueError:
                pass
    got = files.listings_files_load(spark, folder)
    assert dict(rows_of(got.groupBy("path").count().collect())) == {p: n for p, n in want.items() if n}
