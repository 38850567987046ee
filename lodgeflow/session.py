"""Session settings and the shared folders a run writes to.

Every job takes the caller's ``SparkSession``. The helpers here only read its
configuration: where the warehouse lives, where lineage is cut, and which
settings a standalone run should start with.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Settings a standalone session starts with. Adaptive execution re-plans joins and
# shuffle sizes from measured statistics and splits skewed join partitions; the time
# zone only matters for display because the warehouse stores zone-less timestamps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.lodgeflow.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "lodgeflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layered warehouse.

    ``spark.lodgeflow.warehouse.dir`` wins; otherwise the session's own managed-table
    folder (``spark.sql.warehouse.dir``) is used, which a cluster points at
    shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lodgeflow"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset is a
    folder under the warehouse chosen and registered with the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(base: str, purpose: str) -> str:
    """A new, unique folder name under ``base`` for one run of ``purpose``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/{purpose}/{stamp}-{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class Materialized(NamedTuple):
    frame: DataFrame
    rows: int
    path: str
    metrics: dict


def materialize(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = (), **metrics) -> Materialized:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate feeds several consumers: the lineage is cut, and
    later scans read only the columns they need. The row count and any named
    aggregate ``metrics`` are observed at the top of the write, where a retried
    task's update counts once. ``partition_by`` names columns that get a folder per value.
    """
    from pyspark.sql import Observation, functions as F

    path = fresh_dir(checkpoint_root(df.sparkSession), purpose)
    seen = Observation(f"materialized_{uuid.uuid4().hex[:8]}")
    exprs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
    df.observe(seen, *exprs).write.partitionBy(*partition_by).parquet(path)
    observed = dict(seen.get)
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read  # without rows there is no folder to tell the columns
    return Materialized(reader.parquet(path), int(observed.pop("rows")), path, observed)


def input_version(spark: SparkSession, path: str) -> tuple:
    """Identity of a dataset's current content: (file path, size, modification time) of each file.

    Read from the file system's metadata only; a rewritten or appended input gives a new value.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote and no longer reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
