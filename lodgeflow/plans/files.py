"""The raw landing folder: inventory, validation and manifest reconciliation.

Files are rows of ``(path, content, modified_at)``, from the ``raw_files``
table or from a folder read with ``lodgeflow.sources.files``. Sizes and
SHA-256 digests are computed JVM-side from the bytes; only the format check
runs in Python, one Arrow batch of files at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeflow.functions.validation import file_check_column
from lodgeflow.session import materialize
from lodgeflow.sources.csv import MISSING_TOKENS
from lodgeflow.sources.csv_files import csv_problem, read_csv_files
from lodgeflow.sources.tables import LISTING_COLUMNS, read_table
from lodgeflow.sources.warehouse import Warehouse

MIN_VALID_BYTES = 100


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def not_bookkeeping(path: Column) -> Column:
    return ~file_name(path).startswith("_")


def file_format(path: Column) -> Column:
    lower = F.lower(path)
    return (F.when(lower.endswith(".json"), F.lit("json"))
            .when(lower.endswith(".csv"), F.lit("csv")).otherwise(F.lit("other")))


def inventory(files: DataFrame) -> DataFrame:
    """Path and size of every file except bookkeeping files (names starting with '_')."""
    return (files.where(not_bookkeeping(F.col("path")))
            .select("path", F.octet_length("content").cast("long").alias("bytes")))


def validate_files(files: DataFrame, min_bytes: int = MIN_VALID_BYTES) -> DataFrame:
    """One validity row per file: size, format by suffix, validity and failure detail."""
    kept = files.where(not_bookkeeping(F.col("path")))
    checked = kept.withColumn("_check", file_check_column(F.col("path"), F.col("content"), min_bytes))
    return checked.select(
        "path", F.octet_length("content").cast("long").alias("bytes"), file_format(F.col("path")).alias("format"),
        F.col("_check.valid").alias("valid"), F.col("_check.detail").alias("detail"))


def verify_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Each manifest entry against the file now at its path: missing, size, digest or ok.

    Only the path, size and digest of each file travel to the join, never its bytes.
    """
    present = files.select("path", F.octet_length("content").cast("long").alias("actual_bytes"),
                           F.sha2(F.col("content"), 256).alias("_digest"))
    j = manifest.select("entry_id", "path", "bytes", "sha256").join(present, "path", "left")
    status = (F.when(F.col("actual_bytes").isNull(), F.lit("missing"))
              .when(F.col("actual_bytes") != F.col("bytes"), F.lit("size_mismatch"))
              .when(F.col("_digest") != F.col("sha256"), F.lit("digest_mismatch"))
              .otherwise(F.lit("ok")))
    return j.select("entry_id", "path", status.alias("status"), "actual_bytes")


def load_listing_exports(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace raw table ``listings_files`` with the records of all sound listings exports.

    Exports that can't be read whole are listed in ``rejected_listings_files`` with the reason.
    """
    name = F.lower(file_name(F.col("path")))
    exports = files.where(name.startswith("listings_") & name.endswith(".csv")).select("path", "content", csv_problem("content").alias("reason"))
    exports = materialize(exports, "checked_listings_files").frame  # each file is checked once
    warehouse.write(exports.where("reason is not null").select("path", "reason"), "raw", "rejected_listings_files")
    sound = exports.where("reason is null")
    return warehouse.write(read_csv_files(sound, LISTING_COLUMNS, MISSING_TOKENS), "raw", "listings_files")


# --- queries of (session, input folder) -------------------------------------------------

def raw_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing-folder listing with sizes, bookkeeping files left out."""
    return inventory(read_table(spark, source_dir, "raw_files"))


def raw_files_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity report of every landing-folder file, also written as the report table."""
    return Warehouse(spark).write(validate_files(read_table(spark, source_dir, "raw_files")), "raw", "raw_files_validation")


def manifest_verify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing manifest reconciled with the files present."""
    return verify_manifest(read_table(spark, source_dir, "landing_manifest"),
                           read_table(spark, source_dir, "raw_files"))


def listings_files_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every listings export of the landing folder into one raw table of text columns."""
    return load_listing_exports(read_table(spark, source_dir, "raw_files"), Warehouse(spark))
