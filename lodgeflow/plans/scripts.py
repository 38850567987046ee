"""Applying SQL script files to the warehouse.

Each script runs as one Spark SQL compound statement (``BEGIN ... END``), so
Spark itself executes its statements in order and stops at the first one that
fails; scripts run in the given order and the first failing script stops the
run. Statements use Spark's SQL dialect over the session's tables and views.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.plans.listings import ListingsModel
from lodgeflow.sources.warehouse import Warehouse

LOG_SCHEMA = "script string, position int, status string, error string"
# Scripts shipped with the library, in the order they apply.
SHIPPED_SCRIPTS = ["listing_activity.sql", "room_type_activity.sql"]


def as_compound(text: str) -> str:
    """The script as one compound statement."""
    body = text.strip()
    if body.upper().startswith("BEGIN"):
        return body
    return "BEGIN\n" + body + "\nEND"


def run_script(spark: SparkSession, text: str) -> DataFrame:
    """Run one script and return its last result.

    Spark gathers the result of a compound statement on the driver, so a script of a single
    statement runs as it is and its rows stay distributed.
    """
    try:
        return spark.sql(text)
    except ParseException:  # more than one statement; none has run yet
        return spark.sql(as_compound(text))


def read_script_files(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, str]]:
    """(path, text) of each script file, in the given order, read through Spark's file system."""
    out = []
    for path in paths:
        row = spark.read.text(path, wholetext=True).first()
        out.append((path, row[0] if row else ""))
    return out


def packaged_scripts(names: Sequence[str] = SHIPPED_SCRIPTS) -> list[tuple[str, str]]:
    folder = resources.files("lodgeflow.plans").joinpath("sql")
    return [(name, folder.joinpath(name).read_text(encoding="utf-8")) for name in names]


def apply_scripts(spark: SparkSession, scripts: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame | None]:
    """Run scripts in order; returns the run log and the last script's result (if it ends in a query)."""
    log, result, failed = [], None, False
    for position, (name, text) in enumerate(scripts, start=1):
        if failed:
            log.append((name, position, "not_run", None))
            continue
        try:
            result = spark.sql(as_compound(text))
            log.append((name, position, "applied", None))
        except Exception as exc:
            failed = True
            result = None
            log.append((name, position, "failed", str(exc)))
    return spark.createDataFrame(log, LOG_SCHEMA), result


def name_table(warehouse: Warehouse, layer: str, name: str) -> None:
    """Give a stored table its name in the session's catalog; dropping the name leaves the files."""
    warehouse.spark.sql(f"DROP TABLE IF EXISTS {name}")
    warehouse.spark.catalog.createTable(name, path=warehouse.in_catalog(layer, name), source="parquet")


# --- queries of (session, input folder) -------------------------------------------------

def sql_script_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the shipped scripts to the stored clean listings and keep the last one's result.

    The result, per room type the listings with and without recent guests and their usual
    price, is stored and named as gold table ``room_type_activity``.
    """
    warehouse = Warehouse(spark)
    warehouse.write(ListingsModel.from_source(spark, source_dir).clean, "staging", "staging_listings")
    name_table(warehouse, "staging", "staging_listings")
    log, result = apply_scripts(spark, packaged_scripts())
    failed = log.where(F.col("status") == "failed").collect()
    if failed:
        raise RuntimeError(f"script {failed[0]['script']} failed: {failed[0]['error']}")
    stored = warehouse.write(result, "gold", "room_type_activity")
    name_table(warehouse, "gold", "room_type_activity")
    return stored
