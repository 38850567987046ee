"""Running counts maintained over input tables read as file streams.

* ``snapshot_metrics``: per snapshot date, raw lines, duplicate lines and
  lines kept by cleaning (first line per id with a positive price).
* ``document_landing``: per source, landed documents, unparsable ones,
  distinct file names and the newest fetch time.
* ``fetch_status``: per job, distinct attempts, the last attempt's status,
  whether any attempt succeeded and the newest request time.

Each stream keeps one state row per fine key (date and id, source and file
name, job and attempt id), so arrival order, late rows and repeated
deliveries do not change the result, and a stopped stream resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.functions.parsing import parse_number
from lodgeflow.functions.validation import json_probe
from lodgeflow.session import path_exists
from lodgeflow.sources.tables import table_path
from lodgeflow.streaming.rollup import latest_keys, parquet_stream, run_keyed_rollup, stream_home

SNAPSHOT_METRICS_SCHEMA = "snapshot_date date, raw_rows bigint, removed_duplicates bigint, rows_kept bigint"
DOCUMENT_LANDING_SCHEMA = "source string, documents bigint, unparsable bigint, files bigint, last_fetched_at timestamp_ntz"
FETCH_STATUS_SCHEMA = ("job_seq bigint, attempts bigint, last_attempt int, last_status_code int, succeeded boolean, "
                       "last_requested_at timestamp_ntz")


def _logged(spark: SparkSession, home: str, keys: list[str]):
    """Latest value per key, or None when no batch has been logged yet."""
    return latest_keys(spark, home, keys) if path_exists(spark, f"{home}/log") else None


def snapshot_metrics(spark: SparkSession, table: str, max_files_per_trigger: int | None = None,
                     home: str | None = None) -> DataFrame:
    """Per-date cleaning counts over the listings export read as a stream."""
    schema = spark.read.parquet(table).schema
    priced = F.coalesce(parse_number(F.col("price")) > 0, F.lit(False))
    keys = ["snapshot_date", "id"]
    aggs = [F.count("*").alias("lines"), F.min(F.struct("src_line", priced.alias("priced"))).alias("first")]
    home = home or stream_home(spark, "snapshot_metrics", table, keys, aggs)
    run_keyed_rollup(parquet_stream(spark, table, schema, max_files_per_trigger), keys, aggs, home)
    keyed = _logged(spark, home, ["snapshot_date", "id"])
    if keyed is None:
        return spark.createDataFrame([], SNAPSHOT_METRICS_SCHEMA)
    return (keyed.groupBy("snapshot_date")
            .agg(F.sum("lines").cast("long").alias("raw_rows"),
                 (F.sum("lines") - F.count("*")).cast("long").alias("removed_duplicates"),
                 F.count_if(F.col("first.priced")).cast("long").alias("rows_kept")))


def document_landing(spark: SparkSession, table: str, max_files_per_trigger: int | None = None,
                     home: str | None = None) -> DataFrame:
    """Per-source landing counts over landed documents read as a stream."""
    schema = spark.read.parquet(table).schema
    keys = ["source", "file_name"]
    aggs = [F.count("*").alias("documents"), F.count_if(~F.col("_valid")).alias("unparsable"),
            F.max("fetched_at").alias("last_fetched_at")]
    home = home or stream_home(spark, "document_landing", table, keys, aggs)
    docs = parquet_stream(spark, table, schema, max_files_per_trigger)
    docs = docs.withColumn("_valid", json_probe(F.col("payload"))["valid"])
    run_keyed_rollup(docs, keys, aggs, home)
    keyed = _logged(spark, home, ["source", "file_name"])
    if keyed is None:
        return spark.createDataFrame([], DOCUMENT_LANDING_SCHEMA)
    return (keyed.groupBy("source")
            .agg(F.sum("documents").cast("long").alias("documents"),
                 F.sum("unparsable").cast("long").alias("unparsable"),
                 F.count("file_name").cast("long").alias("files"),
                 F.max("last_fetched_at").cast("timestamp_ntz").alias("last_fetched_at")))


def fetch_status(spark: SparkSession, table: str, max_files_per_trigger: int | None = None,
                 home: str | None = None) -> DataFrame:
    """Latest request outcome per job over transport attempts read as a stream."""
    schema = spark.read.parquet(table).schema
    ok = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    keys = ["job_seq", "attempt_id"]
    aggs = [F.max(F.struct("attempt", "status_code")).alias("outcome"), F.max(ok).alias("ok"),
            F.max("requested_at").alias("requested_at")]
    home = home or stream_home(spark, "fetch_status", table, keys, aggs)
    run_keyed_rollup(parquet_stream(spark, table, schema, max_files_per_trigger), keys, aggs, home)
    keyed = _logged(spark, home, ["job_seq", "attempt_id"])
    if keyed is None:
        return spark.createDataFrame([], FETCH_STATUS_SCHEMA)
    last = F.max(F.col("outcome"))
    return (keyed.groupBy("job_seq")
            .agg(F.count("attempt_id").cast("long").alias("attempts"), last.alias("_last"),
                 F.max("ok").alias("succeeded"), F.max("requested_at").cast("timestamp_ntz").alias("last_requested_at"))
            .select("job_seq", "attempts", F.col("_last.attempt").cast("int").alias("last_attempt"),
                    F.col("_last.status_code").cast("int").alias("last_status_code"), "succeeded",
                    "last_requested_at"))


# --- queries of (session, input folder) -------------------------------------------------

def snapshot_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-snapshot cleaning counts maintained over the listings export read as a stream."""
    return snapshot_metrics(spark, table_path(source_dir, "listings_raw"))


def document_landing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-source landing counts maintained over landed documents read as a stream."""
    return document_landing(spark, table_path(source_dir, "raw_documents"))


def fetch_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest request outcome per job maintained over transport attempts read as a stream."""
    return fetch_status(spark, table_path(source_dir, "fetch_attempts"))
