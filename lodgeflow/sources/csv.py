"""CSV at the edges of the warehouse: exports and hostile inputs.

Writing quotes fields only where needed, doubles quotes and keeps white space.
Reading treats quoted newlines and doubled quotes correctly, keeps white
space in fields, normalises header names and maps missing-value markers to
NULL. Every column is read as text and typed by the caller, so nothing is
inferred. Multi-line CSV cannot be split inside a file, so an export is
written as one file per partition and read back in parallel by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Field values read as missing when they make up the whole field: the default
# missing-value markers of common CSV readers.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def normalize_header(name: str) -> str:
    """Trim, lower-case and turn each space into '_'; other punctuation stays."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_header``."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def write_csv_export(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
                     compression: str = "none") -> None:
    """Headered CSV; ``single_file`` only for small, already ordered results.

    Rows are numbered in the frame's order before they move to one task, which sorts them
    by that number: tasks may deliver their parts in any order. An existing folder at ``path`` is an error unless ``mode`` says otherwise; the
    warehouse replaces its own exports with ``mode="overwrite"``.
    """
    if single_file:
        numbered = df.withColumn("_place", F.monotonically_increasing_id())
        df = numbered.repartition(1).sortWithinPartitions("_place").drop("_place")
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path, compression=compression)


def read_csv_export(spark: SparkSession, path: str, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Read a headered CSV as text columns with normalised names and markers as NULL."""
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        cols.append(F.when(~c.isin(*tokens), c).alias(normalize_header(name)))
    return raw.select(*cols)


# Types of the typed columns of a listings export line; the other columns stay text.
LISTING_TYPES = {
    "id": "bigint", "host_id": "bigint", "number_of_reviews": "bigint", "reviews_per_month": "double",
    "calculated_host_listings_count": "bigint", "availability_365": "bigint",
}


def read_listings_export(spark: SparkSession, path: str, snapshot_date) -> DataFrame:
    """One day's listings export (CSV) as snapshot rows: normalised headers, missing-value
    markers as NULL, lenient types, the copy date, and ``src_line`` in file order.

    A multi-line CSV file is read by one task, so ``monotonically_increasing_id`` rises
    with the line order inside each file; it orders lines, it does not number them densely.
    """
    rows = read_csv_export(spark, path)
    typed = [F.col(c).try_cast(LISTING_TYPES[c]).alias(c) if c in LISTING_TYPES else F.col(c) for c in rows.columns]
    return rows.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                       (F.monotonically_increasing_id() + 1).alias("src_line"), *typed)
