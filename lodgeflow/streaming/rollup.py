"""Restartable keyed roll-ups over file streams.

A stream is aggregated per fine key (for example snapshot date and listing
id) in update mode; Spark keeps the per-key state in its state store and
recovers it from the checkpoint after a stop. Each micro-batch's updated keys
are written by ``foreachBatch`` into a log partitioned by ``batch_id`` with
dynamic partition overwrite, so a batch replayed after a failure rewrites
its own partition and is never counted twice. The reported result is a batch
roll-up over the latest value of every key in the log.

No watermark is used: late rows of an old key still update that key, which
is what a count per day or per job needs. State therefore grows with the
number of keys; the state store is partitioned by key across executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from lodgeflow.session import checkpoint_root, input_version, path_exists

STATE_VERSION = "v2"
INPUT_SCHEMA = "path string, size long, changed long"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def parquet_stream(spark: SparkSession, table_path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of part files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path.rstrip("/")
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _generation(spark: SparkSession, base: str, source: str) -> str:
    """State folder for the source's current files.

    State is resumed while all files read so far are still there unchanged. Once one was
    removed or rewritten, its rows can't be taken back, so a new state starts.
    """
    files = {(p, size, changed) for p, size, changed in input_version(spark, source)}
    number = 0
    while path_exists(spark, seen := f"{base}/{number}/inputs"):
        known = {tuple(r) for r in spark.read.schema(INPUT_SCHEMA).parquet(seen).collect()}
        if known <= files:
            files -= known
            break
        number += 1
    if files:
        spark.createDataFrame(sorted(files), INPUT_SCHEMA).write.mode("append").parquet(f"{base}/{number}/inputs")
    return f"{base}/{number}"


def stream_home(spark: SparkSession, name: str, source: str, keys: Sequence[str] = (),
                aggs: Sequence[Column] = ()) -> str:
    """Checkpoint and log folder of one named stream over one source, under the shared
    checkpoint folder. The same source and the same keys and aggregates always map to the
    same folder, so a rerun resumes; a changed definition or rewritten input starts a fresh state."""
    definition = "|".join([source, *keys, *[str(a) for a in aggs]])
    digest = hashlib.sha1(definition.encode("utf-8")).hexdigest()[:16]
    return _generation(spark, f"{checkpoint_root(spark)}/streams/{name}-{STATE_VERSION}-{digest}", source)


def run_keyed_rollup(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column], home: str) -> None:
    """Run the stream until the available input is processed, logging updated keys per batch."""
    log_path = f"{home}/log"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))

    query = (stream.groupBy(*keys).agg(*aggs).writeStream
             .outputMode("update")
             .option("checkpointLocation", f"{home}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_keys(spark: SparkSession, home: str, keys: Sequence[str]) -> DataFrame:
    """The newest logged value of every key."""
    log = spark.read.parquet(f"{home}/log")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_newest", F.row_number().over(w)).where("_newest = 1").drop("_newest", "batch_id")
