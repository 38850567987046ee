"""Dated copies of the listings export.

The snapshot store is one Parquet dataset partitioned by ``snapshot_date``.
Writing a date replaces that partition only (dynamic partition overwrite), so
a same-day rerun is idempotent and other days are untouched. Reading the
newest copy is a partition filter on a literal date, which prunes every other
partition (or every other row group of an unpartitioned input).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

DATE_COL = "snapshot_date"


class EmptySnapshotError(ValueError):
    """The input holds no rows for the requested snapshot."""


def newest_dates(df: DataFrame, n: int = 1, date_col: str = DATE_COL) -> list[_dt.date]:
    """The ``n`` greatest distinct dates, newest first (at most n small values)."""
    rows = df.select(date_col).distinct().orderBy(F.col(date_col).desc()).limit(n).collect()
    return [r[0] for r in rows if r[0] is not None]


def all_dates(df: DataFrame, date_col: str = DATE_COL) -> list[_dt.date]:
    """Every distinct date, oldest first."""
    return sorted(r[0] for r in df.select(date_col).distinct().collect() if r[0] is not None)


def latest_snapshot(df: DataFrame, date_col: str = DATE_COL) -> DataFrame:
    """Rows of the greatest date, unchanged. An empty input is an error."""
    newest = df.agg(F.max(date_col)).first()[0]
    if newest is None:
        raise EmptySnapshotError("the listings input has no rows")
    return df.where(F.col(date_col) == F.lit(newest))


def write_snapshot(df: DataFrame, store_path: str, snapshot_date: _dt.date,
                   date_col: str = DATE_COL) -> int:
    """Copy the rows of ``snapshot_date`` into the store, replacing only that date.

    Returns the number of rows stored for the date. Raises when the input has no
    rows for it (the store keeps its previous copy in that case).
    """
    rows = df.where(F.col(date_col) == F.lit(snapshot_date))
    if rows.limit(1).count() == 0:
        raise EmptySnapshotError(f"no rows for snapshot {snapshot_date}")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(store_path))
    return read_store(df.sparkSession, store_path).where(F.col(date_col) == F.lit(snapshot_date)).count()


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path)
