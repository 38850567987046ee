"""The newest known row of every listing ever seen, kept up to date one dated copy at a time.

The table is split into parts by a hash of the listing id. A merge only appends the lines of
its date to the parts that they belong to, without reading what is there. Compaction folds
these changes into one row per listing and rewrites the parts that have any. Readers see
the same state before and after it.
"""

from __future__ import annotations

import hashlib
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.session import fresh_dir, path_exists, warehouse_root
from lodgeflow.sources.snapshots import DATE_COL, all_dates
from lodgeflow.sources.tables import listings_raw

VALUE_COLUMNS = ["name", "host_id", "price", "availability_365"]
STATE_SCHEMA = ("id bigint, first_seen date, last_seen date, snapshots bigint, "
                "name string, host_id bigint, price string, availability_365 bigint")
STORED_SCHEMA = f"{STATE_SCHEMA}, src_line bigint"
LEDGER_SCHEMA = "place int, folder string, snapshot_date date, parts int"


class Entry(NamedTuple):
    """One completed write: the changes of ``snapshot_date``, or compacted parts where that is null."""
    place: int
    folder: str
    snapshot_date: date | None
    parts: int


class ListingStateTable:
    """State table in the folder ``root``.

    ``writes/<folder>/part=<n>`` holds what each write adds to a part, and ``ledger`` lists the
    complete writes in order. A write that was interrupted has no ledger row, so it is never
    read and its date can be merged again. ``parts`` is fixed by the first write.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark, self.root, self._parts = spark, root.rstrip("/"), parts

    def ledger(self) -> list[Entry]:
        """Complete writes, oldest first: one small row per merge or compaction."""
        path = f"{self.root}/ledger"
        if not path_exists(self.spark, path):
            return []
        return sorted(Entry(*r) for r in self.spark.read.schema(LEDGER_SCHEMA).parquet(path).collect())

    def _written_parts(self, entry: Entry) -> dict[int, str]:
        """Folder by number of the parts that a write has rows for, from the file system's listing."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/writes/{entry.folder}/part=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        paths = [f.getPath().toString() for f in found or ()]
        return {int(p.rpartition("=")[2]): p for p in paths}

    def live_folders(self) -> dict[int, list[str]]:
        """Folders that make up each part: its last compacted rows, if any, then the changes since."""
        live: dict[int, list[str]] = {}
        for entry in self.ledger():
            for part, path in self._written_parts(entry).items():
                live[part] = [*(live.get(part, []) if entry.snapshot_date else []), path]
        return live

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(*folders)

    def current(self) -> DataFrame:
        """One row per listing; empty before the first merge."""
        folders = [path for paths in self.live_folders().values() for path in paths]
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return newest_rows(self._read(folders)).drop("src_line")

    def _append(self, rows: DataFrame, snapshot_date: date | None) -> None:
        ledger = self.ledger()
        parts = ledger[0].parts if ledger else self._parts
        folder = fresh_dir("", "").strip("/")
        # Rebalancing gathers a part's rows in few files, yet splits a part that is too large for one task.
        (rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.root}/writes/{folder}"))
        place = ledger[-1].place + 1 if ledger else 1
        self.spark.createDataFrame([(place, folder, snapshot_date, parts)], LEDGER_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/ledger")

    def merge(self, lines: DataFrame, snapshot_date: date) -> bool:
        """Add the lines of one date; returns False, and changes nothing, if the date was merged before.

        Dates may come in any order. Lines without an id are left out.
        """
        if any(e.snapshot_date == snapshot_date for e in self.ledger()):
            return False
        day = F.lit(snapshot_date).cast("date")
        self._append(lines.where("id is not null").select(
            "id", day.alias("first_seen"), day.alias("last_seen"), F.lit(None).cast("bigint").alias("snapshots"),
            *VALUE_COLUMNS, "src_line"), snapshot_date)
        return True

    def compact(self, most_changes: int = 0) -> list[int]:
        """Fold the changes of every part that has more than ``most_changes`` of them; returns these parts.

        Other parts aren't read. Replaced files stay, as readers may still use them.
        """
        compacted = {path for e in self.ledger() if not e.snapshot_date for path in self._written_parts(e).values()}
        due = {part: paths for part, paths in self.live_folders().items() if len(set(paths) - compacted) > most_changes}
        if due:
            self._append(newest_rows(self._read([path for paths in due.values() for path in paths])), None)
        return sorted(due)


def newest_rows(stored: DataFrame) -> DataFrame:
    """One row per listing from compacted rows and lines of single dates, which have no ``snapshots`` yet.

    The values are those of the newest date, and within it of the smallest ``src_line``.
    """
    newest = F.max_by(F.struct(*VALUE_COLUMNS, "src_line"), F.struct("last_seen", -F.col("src_line")))
    dates = F.size(F.collect_set(F.when(F.col("snapshots").isNull(), F.col("last_seen"))))
    return (stored.groupBy("id")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 (F.coalesce(F.sum("snapshots"), F.lit(0)) + dates).cast("bigint").alias("snapshots"), newest.alias("newest"))
            .select("id", "first_seen", "last_seen", "snapshots", "newest.*"))


def merge_new_dates(raw: DataFrame, state: ListingStateTable) -> list[date]:
    """Merge the dates of ``raw`` that the table lacks, oldest first, and return them."""
    merged = {e.snapshot_date for e in state.ledger()}
    new = [d for d in all_dates(raw) if d not in merged]
    for d in new:
        state.merge(raw.where(F.col(DATE_COL) == F.lit(d)), d)
    return new


def listing_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest known row of every listing, after merging the dated copies that the stored state lacks.

    Each input folder has a state table of its own in the warehouse, which later runs carry on.
    """
    name = hashlib.sha256(source_dir.encode("utf-8")).hexdigest()[:16]
    state = ListingStateTable(spark, f"{warehouse_root(spark)}/core/listing_state/{name}")
    if merge_new_dates(listings_raw(spark, source_dir), state):
        state.compact()
    return state.current()
