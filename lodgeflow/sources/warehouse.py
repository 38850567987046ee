"""The layered warehouse: raw, staging, core and gold Parquet tables plus CSV exports.

Every write replaces the whole table: it goes to a new version folder, and readers take
the newest version that was committed. An interrupted write, or another run at the same
time, therefore never leaves a table unreadable. Tables are read back after writing, so
each layer is built from stored data rather than from the lineage of the layer below.

No write removes anything. ``Warehouse.clean_up`` is the only way to remove versions, and it
spares named ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from lodgeflow.session import discard, warehouse_root
from lodgeflow.sources.csv import write_csv_export

LAYERS = ("raw", "staging", "core", "gold")
BUILD_SCHEMA = "job string, input_digest string"
NAMED_SCHEMA = "layer string, name string, path string"
WRITTEN: set[str] = set()  # folders of the versions that this process wrote
IN_CATALOG: set[str] = set()  # folders that tables of the session's catalog point to


def plain_path(path: str) -> str:
    """One spelling of a folder, however many slashes follow its scheme."""
    scheme, colon, rest = path.partition(":/")
    return (f"{scheme}:/" if colon and scheme != "file" else "/") + (rest if colon else path).lstrip("/")


class Version(NamedTuple):
    """One stored version of a table or export."""
    layer: str
    name: str
    day: date
    path: str


class Warehouse:
    """``as_of`` is the date that new versions get, today if not given."""

    def __init__(self, spark: SparkSession, root: str | None = None, as_of: date | None = None):
        self.spark, self.as_of = spark, as_of
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        """Folder of the table's newest complete version (of the table itself while it has none)."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return self._newest(f"{self.root}/{layer}/{name}") or f"{self.root}/{layer}/{name}"

    def export_path(self, name: str) -> str:
        return self._newest(f"{self.root}/exports/{name}") or f"{self.root}/exports/{name}"

    def _committed(self, pattern: str) -> list[str]:
        """Version folders whose write was committed, oldest first; interrupted ones have no success marker."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        found = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
        return sorted(f.getPath().getParent().toString() for f in found or ())

    def _newest(self, table: str) -> str | None:
        return max(self._committed(f"{table}/*"), default=None)

    def _replace(self, table: str, write: Callable[[str], None]) -> str:
        """Write a new version of a table and return its folder. Readers keep the version they opened."""
        now = datetime.now(timezone.utc)
        version = f"{table}/{now:%Y%m%dT%H%M%S%f}-{self.as_of or now.date():%Y%m%d}-{uuid.uuid4().hex[:8]}"
        write(version)
        WRITTEN.add(plain_path(version))
        return version

    def versions(self) -> list[Version]:
        """Every complete version of every table and export, oldest first."""
        found = []
        for path in self._committed(f"{self.root}/*/*/*"):
            layer, name, folder = path.split("/")[-3:]
            if layer in (*LAYERS, "exports"):
                day = folder.split("-")[1] if folder.count("-") == 2 else folder[:8]
                found.append(Version(layer, name, datetime.strptime(day, "%Y%m%d").date(), path))
        return sorted(found, key=lambda v: v.path.split("/")[-1])

    def name_versions(self, label: str) -> None:
        """Name the current version of every table and export; ``named`` finds it again, also in later runs."""
        current = {(v.layer, v.name): v.path for v in self.versions()}
        rows = self.spark.createDataFrame([(*table, path) for table, path in current.items()], NAMED_SCHEMA)
        self._replace(f"{self.root}/names/{label}", rows.write.parquet)

    def named(self, label: str) -> dict[tuple[str, str], str]:
        """Folder by (layer, name) of the versions that ``label`` names."""
        stored = self._newest(f"{self.root}/names/{label}")
        return {(r["layer"], r["name"]): r["path"] for r in self.spark.read.parquet(stored).collect()} if stored else {}

    def labels(self) -> set[str]:
        return {path.split("/")[-2] for path in self._committed(f"{self.root}/names/*/*")}

    def in_catalog(self, layer: str, name: str) -> str:
        """Folder of a table's current version, for a table of the session's catalog; the clean-up spares it."""
        path = self.path(layer, name)
        IN_CATALOG.add(plain_path(path))
        return path

    def clean_up(self, days: int, today: date | None = None) -> list[Version]:
        """Remove versions dated more than ``days`` before ``today`` and return them.

        The current version of a table stays, and so do named ones and those that the session's
        catalog uses. Only versions that this process wrote are removed: ``expired`` also lists
        those of earlier runs.
        """
        removed = [v for v in self.expired(days, today) if plain_path(v.path) in WRITTEN]
        for version in removed:
            discard(self.spark, version.path)
            WRITTEN.discard(plain_path(version.path))
        return removed

    def expired(self, days: int, today: date | None = None) -> list[Version]:
        """Versions that are old enough to go and that nothing is known to use."""
        oldest = (today or datetime.now(timezone.utc).date()) - timedelta(days)
        versions = self.versions()
        used = {plain_path(p) for label in self.labels() for p in self.named(label).values()} | IN_CATALOG
        used |= {plain_path(p) for p in {(v.layer, v.name): v.path for v in versions}.values()}
        return [v for v in versions if v.day < oldest and plain_path(v.path) not in used]

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table (an empty input still writes an empty, typed table) and read it back."""
        self.path(layer, name)
        return self.spark.read.schema(df.schema).parquet(self._replace(
            f"{self.root}/{layer}/{name}", df.write.option("compression", "zstd").parquet))

    def write_counted(self, df: DataFrame, layer: str, name: str) -> tuple[DataFrame, int]:
        """Replace a table and return it with its row count, observed during the write."""
        table, seen = self.write_observed(df, layer, name)
        return table, int(seen["rows"])

    def write_observed(self, df: DataFrame, layer: str, name: str, **metrics: Column) -> tuple[DataFrame, dict]:
        """Replace a table, observing ``rows`` and any named aggregate ``metrics`` during the write."""
        seen = Observation(f"observed_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
        return self.write(df.observe(seen, *exprs), layer, name), dict(seen.get)

    def record_build(self, job: str, input_digest: str | None) -> None:
        """Note that ``job`` finished building the warehouse from the input with this digest."""
        marker = self.spark.createDataFrame([(job, input_digest)], BUILD_SCHEMA)
        self._replace(f"{self.root}/builds/{job}", marker.write.parquet)

    def forget_build(self, job: str) -> None:
        """Mark ``job``'s build as unfinished before it rewrites its tables."""
        self.record_build(job, None)

    def built_from(self, job: str) -> str | None:
        """Digest of the input that ``job`` last finished building from, if any."""
        marker = self._newest(f"{self.root}/builds/{job}")
        row = self.spark.read.schema(BUILD_SCHEMA).parquet(marker).first() if marker else None
        return row["input_digest"] if row else None

    def read(self, layer: str, name: str, label: str | None = None) -> DataFrame:
        """A table's current version, or the one that ``label`` names."""
        return self.spark.read.parquet(self.named(label)[layer, name] if label else self.path(layer, name))

    def export_csv(self, df: DataFrame, name: str, single_file: bool = True) -> int:
        """Headered CSV export; returns its rows.

        Small marts go to one plain file in the frame's order, whole tables to several files with gzip.
        """
        seen = Observation(f"rows_export_{name}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        self._replace(f"{self.root}/exports/{name}", lambda path: write_csv_export(
            counted, path, single_file=single_file, compression="none" if single_file else "gzip"))
        return int(seen.get["rows"])


def run_concurrently(actions: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions (table writes, exports) as concurrent jobs.

    Small jobs leave most task slots idle; submitting independent ones together
    lets the scheduler fill the slots. Results are returned by name; the first
    failure is raised after all actions have finished.
    """
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}
