import math
import statistics
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lodgeflow.plans import permits, suggestions
from lodgeflow.plans.listings import ListingsModel
from lodgeflow.sources.warehouse import Warehouse


def test_newest_version_of_each_permit_counts(spark, tmp_path):
    # Made-up feeds: the second file is newer, the third equally new with a greater path.
    feeds = [("x/permits_feed_1.json", 1, '[{"permit": "a", "units": 9}, {"permit": "b", "district": "N", "units": 2, "units": 3}, 5, {"permit": 1}]'),
             ("x/permits_feed_2.JSON", 2, '[{"permit": "a", "district": 7, "units": 1}, {"permit": "a", "district": "N", "units": true}]'),
             ("y/permits_feed_1.json", 2, '[{"permit": "c", "district": "N\\ud800", "units": 1e3}, {"permit": "d", "units": 4}]'),
             ("y/permits_feed_3.json", 3, '[{"permit": "a"'), ("y/permits_feed_4.json", 3, "{}"), ("y/permits_feed_5.json", 3, "[" * 100_000),
             ("y/Permits_feed_1.json", 4, '[{"permit": "z"}]'), ("y/permits_feed_1.txt", 4, '[{"permit": "z"}]'), ("permits_feed_6.json", 3, "")]
    files = spark.createDataFrame(feeds, "path string, day int, text string").select(
        "path", F.expr("date_add(date'2026-01-01', day)").cast("timestamp_ntz").alias("modified_at"), F.col("text").cast("binary").alias("content"))
    warehouse = Warehouse(spark, str(tmp_path))
    loaded = permits.load_permits(files, warehouse)
    assert {tuple(r) for r in loaded.collect()} == {("a", "N", 0), ("b", "N", 3), ("c", "N?", 0), ("d", "UNKNOWN", 4)}
    assert warehouse.read("staging", "unreadable_permit_feeds").count() == 4
    clean = spark.createDataFrame([("N",), ("N",), (None,), ("S",)], "neighbourhood_group string")
    assert {tuple(r) for r in permits.permit_coverage(loaded, clean).collect()} == {
        ("N", 2, 3, 2, 2 / 3), ("N?", 1, 0, 0, None), ("UNKNOWN", 1, 4, 1, 0.25), ("S", 0, 0, 1, None)}


def test_coverage_counts_every_clean_listing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = permits.permit_coverage_by_district(spark, folder).collect()
    clean = Counter(r[0] or "UNKNOWN" for r in ListingsModel.unstaged(spark, folder).priced.select("neighbourhood_group").collect())
    assert {r.neighbourhood_group: r.listings for r in rows if r.listings} == clean and sum(r.permits for r in rows) > 0


def test_suggestions_are_about_as_good_as_the_median_of_comparable_listings(spark, data_root):
    clean = ListingsModel.unstaged(spark, f"{data_root}/sf0.01").priced
    got = {r.id: (r.price, r.suggested_price) for r in suggestions.suggest_prices(clean).collect()}
    groups = defaultdict(list)
    for r in clean.select("neighbourhood_group", "room_type", "price").collect():
        groups[r[0], r[1]].append(math.log(r[2]))
    usual = [abs(p - statistics.median(own[:i] + own[i + 1:])) for own in map(sorted, groups.values()) if len(own) > 1 for i, p in enumerate(own)]
    mine = [abs(math.log(s / p)) for p, s in got.values()]
    assert len(mine) > 2000 and statistics.mean(mine) <= 0.01 + 1.02 * statistics.mean(usual)


def test_own_price_has_no_part_in_a_suggestion(spark, data_root):
    clean = ListingsModel.unstaged(spark, f"{data_root}/odd").priced.persist()
    before = {r.id: r for r in suggestions.suggest_prices(clean).collect()}
    assert len(before) == clean.count() and all(r.suggested_price > 0 for r in before.values())
    for one in sorted(before, key=str)[:3]:
        changed = clean.withColumn("price", F.when(F.col("id").eqNullSafe(one), 99_999.0).otherwise(F.col("price")))
        after = {r.id: r for r in suggestions.suggest_prices(changed).collect()}
        assert math.isclose(after[one].suggested_price, before[one].suggested_price) and after[one].price == 99_999
    alone = suggestions.suggest_prices(clean.limit(1)).collect()
    assert len(alone) == 1 and math.isclose(alone[0].suggested_price, suggestions.FIRST_PRICE)
