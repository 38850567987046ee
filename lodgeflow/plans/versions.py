"""A lasting history of every listing, with one dated row per version.

A version lasts while a listing is in successive copies of the export and none of its
tracked columns changes. Later copies can only extend or close the last version of a
listing, so a merge reads and rewrites those alone; older versions stay where they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lodgeflow.operators.dedup import keep_first
from lodgeflow.operators.keys import dealt_by
from lodgeflow.session import fresh_dir, path_exists
from lodgeflow.sources.snapshots import DATE_COL, all_dates
from lodgeflow.sources.tables import listings_raw
from lodgeflow.sources.warehouse import Warehouse

TRACKED = ["name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "price", "minimum_nights"]
STORED = ("id bigint, version bigint, valid_from date, valid_to date, name string, host_id bigint, host_name string, "
          "neighbourhood_group string, neighbourhood string, room_type string, price string, minimum_nights string, "
          "merge string, last boolean")
MERGES = "snapshot_date date, merge string"


def extend_versions(last: DataFrame | None, lines: DataFrame, dates: list) -> DataFrame:
    """Versions after merging ``lines``, whose dates are later than any merged before.

    ``last`` holds the last version of each listing so far and ``dates`` all dates of the
    table in order, the new ones included. Column ``last`` marks the last version of each id.
    """
    spark = lines.sparkSession
    days = spark.createDataFrame([(d, i, e) for i, (d, e) in enumerate(zip(dates, [*dates[1:], None], strict=True))],
                                 f"{DATE_COL} date, place int, next_date date")
    seen = lines.where("id is not null").join(F.broadcast(days), DATE_COL).select(
        "id", "place", "src_line", F.lit(None).cast("bigint").alias("version"), F.col(DATE_COL).alias("valid_from"), *TRACKED)
    if last is not None:
        # An open version reaches the newest merged date, a closed one the date before its end.
        newest = F.lit(dates.index(max(d for d in dates if d < lines.agg(F.min(DATE_COL)).first()[0])))
        ends = days.select(F.col(DATE_COL).alias("valid_to"), (F.col("place") - 1).alias("end"))
        seen = seen.unionByName(last.join(F.broadcast(ends), "valid_to", "left").select(
            "id", F.coalesce("end", newest).alias("place"), F.lit(None).cast("bigint").alias("src_line"), "version", "valid_from", *TRACKED))
    # Dealt by id and in the order of id, place and line, the rows need no other shuffle or sort.
    by_date = Window.partitionBy("id").orderBy("place")
    values = F.struct(*TRACKED)
    goes_on = (F.lag("place").over(by_date) == F.col("place") - 1) & F.lag(values).over(by_date).eqNullSafe(values)
    marked = (keep_first(dealt_by(seen, "id"), ["id", "place"], ["src_line"])
              .withColumn("starts", F.when(goes_on, 0).otherwise(1))
              .withColumns({"run": F.sum("starts").over(by_date), "before": F.coalesce(F.first("version").over(by_date), F.lit(1)) - 1,
                            "begun": F.last(F.when(F.col("starts") == 1, F.col("valid_from")), ignorenulls=True).over(by_date),
                            "next_starts": F.lead("starts").over(by_date)}))
    runs = marked.where("next_starts is null or next_starts = 1")  # the last row of each run
    return runs.join(F.broadcast(days.select("place", "next_date")), "place").select(
        "id", (F.col("before") + F.col("run")).alias("version"), F.col("begun").alias("valid_from"), F.col("next_date").alias("valid_to"),
        *TRACKED, F.isnull("next_starts").alias("last"))


class ListingHistory:
    """The stored history ``name``; each merge adds a folder, and a small table lists the merged dates."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.merges, self.folder = f"{name}_merges", f"{warehouse.root}/core/{name}"

    def merged(self) -> list[tuple]:
        """(date, merge) of every merged date, oldest first."""
        if not path_exists(self.spark, self.warehouse.path("core", self.merges)):
            return []
        return sorted(tuple(r) for r in self.warehouse.read("core", self.merges).collect())

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.folder)

    def versions(self) -> DataFrame:
        """All versions of all listings; only complete merges count."""
        merges = [m for _, m in self.merged()]
        if not merges:
            return self.spark.createDataFrame([], STORED).drop("merge", "last")
        return self._stored().where(F.col("merge").isin(merges) & (~F.col("last") | (F.col("merge") == merges[-1]))).drop("merge", "last")

    def merge(self, raw: DataFrame) -> int:
        """Add the dates of ``raw`` that were not merged before and return their number.

        A date older than the newest merged one can change versions that are closed, so the
        history is then built anew from all of ``raw``.
        """
        merged, dates = self.merged(), all_dates(raw)
        new = [d for d in dates if d not in {d for d, _ in merged}]
        if not new:
            return 0
        if merged and new[0] < merged[-1][0]:
            merged, new = [], dates
        last = self._stored().where(F.col("last") & (F.col("merge") == merged[-1][1])) if merged else None
        name = fresh_dir("", "").strip("/")
        rows = extend_versions(last, raw.where(F.col(DATE_COL).isin(new)), [d for d, _ in merged] + new)
        rows.write.partitionBy("last").parquet(f"{self.folder}/merge={name}")
        self.warehouse.write(self.spark.createDataFrame(merged + [(d, name) for d in new], MERGES), "core", self.merges)
        return len(new)


# --- queries of (session, input folder) -------------------------------------------------

def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the dated copies that the stored history lacks, and return all versions.

    Each input folder has a history of its own in the warehouse.
    """
    name = "listing_history_" + hashlib.sha256(source_dir.encode("utf-8")).hexdigest()[:16]
    history = ListingHistory(Warehouse(spark), name)
    history.merge(listings_raw(spark, source_dir))
    return history.versions()
