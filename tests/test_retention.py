import datetime as dt

from lodgeflow.plans import refresh, retention, scripts
from lodgeflow.sources.warehouse import Warehouse


def test_writes_leave_earlier_results_and_named_tables_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first = warehouse.write(spark.range(1).toDF("n"), "core", "kept_numbers")
    scripts.name_table(warehouse, "core", "kept_numbers")
    for n in range(2, 6):
        warehouse.write(spark.range(n).toDF("n"), "core", "kept_numbers")
    assert first.count() == 1 and spark.table("kept_numbers").count() == 1
    assert warehouse.read("core", "kept_numbers").count() == 5
    tomorrow = dt.datetime.now(dt.timezone.utc).date() + dt.timedelta(1)
    assert len(warehouse.clean_up(0, tomorrow)) == 3 and warehouse.clean_up(0, tomorrow) == []
    assert spark.table("kept_numbers").count() == 1 and warehouse.read("core", "kept_numbers").count() == 5


def test_clean_up_spares_named_and_foreign_versions(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    for n, day in enumerate(days, start=1):
        warehouse = Warehouse(spark, str(tmp_path), as_of=day)
        warehouse.write(spark.range(n).toDF("n"), "gold", "t")
        if n == 1:
            warehouse.name_versions("start")
    spark.range(9).write.parquet(f"{tmp_path}/gold/t/20200101T000000-earlierrun")
    assert [v.day for v in warehouse.expired(0, days[2])] == [dt.date(2020, 1, 1), days[1]]
    assert [v.day for v in warehouse.clean_up(0, days[2])] == [days[1]]
    assert warehouse.read("gold", "t", "start").count() == 1 and warehouse.read("gold", "t").count() == 3


def test_versions_by_date(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = retention.warehouse_version_retention(spark, folder).collect()
    dates = sorted({r.snapshot_date for r in rows})
    newest = {r.table_name: r.rows for r in rows if r.snapshot_date == dates[-1]}
    assert newest == {r.table_name: r.rows for r in refresh.listings_elt_refresh(spark, folder).collect()}
    assert len(rows) == len(newest) * len(dates) and len(dates) == 4
    for r in rows:
        assert r.named == (r.snapshot_date == dates[0]) and (r.rows is None) == (not r.kept)
        assert r.kept == (r.named or r.snapshot_date >= dates[-1] - dt.timedelta(45))
    raw = spark.read.parquet(f"{folder}/listings_raw.parquet")
    by_date = {r.snapshot_date: r["count"] for r in raw.groupBy("snapshot_date").count().collect()}
    assert all(r.rows == by_date[r.snapshot_date] for r in rows if r.table_name == "raw_listings" and r.kept)


def test_each_refresh_reads_its_own_copy_only(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([(dt.date(2026, m, 1), n) for m in (1, 2, 3) for n in range(m)], "snapshot_date date, src_line bigint")
    given = []

    def refreshed(spark, rows, warehouse):
        given.append((warehouse.as_of, rows.count()))
        return spark.createDataFrame([("t", 1)], refresh.COUNTS_SCHEMA)

    monkeypatch.setattr(retention, "run_elt_refresh", refreshed)
    assert retention.refresh_by_date(spark, raw, str(tmp_path), "first") == (["t"], [day for day, _ in given])
    assert given == [(dt.date(2026, m, 1), m) for m in (1, 2, 3)]
