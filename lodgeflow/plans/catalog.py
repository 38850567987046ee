"""The listings warehouse as named tables in four schemas, partly made by SQL scripts.

Names live in the session's catalog: with a lasting metastore, later sessions can query
the tables too. Each script holds one query over stored tables, and its result is stored
under the script's own name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.plans.listings import LABEL_DIMENSIONS, ListingsModel
from lodgeflow.plans.scripts import packaged_scripts, run_script
from lodgeflow.session import warehouse_root
from lodgeflow.sources.warehouse import LAYERS, Warehouse

TABLE_SCRIPTS = [
    "core/dim_availability_bucket.sql", "core/listing_text_features.sql", "core/fact_listings_enriched.sql",
    "gold/avg_price_by_area_room.sql", "gold/availability_bucket_by_ng.sql",
    "gold/corr_availability_reviews_by_ng.sql", "gold/price_vs_text_features.sql",
]


class Catalog:
    """Stored tables with names; the folder belongs to the catalog alone, so no other job replaces them."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.warehouse = Warehouse(spark, root or f"{warehouse_root(spark)}/catalog")
        self.written: list[tuple[str, str]] = []
        for schema in LAYERS:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    def store(self, rows: DataFrame, schema: str, table: str) -> DataFrame:
        """Replace ``schema.table``. Dropping a name leaves the files that others may be reading."""
        self.warehouse.write(rows, schema, table)
        name = f"{schema}.{table}"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=self.warehouse.in_catalog(schema, table), source="parquet")
        self.written.append((schema, table))
        return self.spark.table(name)

    def run_scripts(self, scripts: Sequence[tuple[str, str]]) -> None:
        """Store the result of each (``schema/table.sql``, text) in order; the first failure ends the run."""
        for script, text in scripts:
            self.store(run_script(self.spark, text), *script.removesuffix(".sql").split("/"))

    def row_counts(self) -> DataFrame:
        """Rows of every written table, read back by name."""
        counts = [self.spark.table(f"{s}.{t}").agg(F.count("*").alias("rows")).select(
            F.lit(s).alias("schema_name"), F.lit(t).alias("table_name"), "rows") for s, t in self.written]
        return reduce(DataFrame.unionByName, counts)


def build_catalog(catalog: Catalog, source: ListingsModel) -> DataFrame:
    """Store the listings, their clean form and the star schema, then run the table scripts."""
    catalog.store(source.raw_latest, "raw", "listings")
    model = ListingsModel.from_clean(catalog.spark, catalog.store(source.clean, "staging", "listings_clean"), source.clean_rows)
    catalog.store(model.text_features, "staging", "listing_text_features")
    for name in [*(name for name, _, _ in LABEL_DIMENSIONS), "dim_host"]:
        model.adopt(**{name: catalog.store(getattr(model, name), "core", name)})
    catalog.store(model.fact_listings, "core", "fact_listings")
    catalog.run_scripts(packaged_scripts(TABLE_SCRIPTS))
    return catalog.row_counts()


# --- queries of (session, input folder) -------------------------------------------------

def warehouse_catalog_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all named tables from the newest export and return their row counts."""
    return build_catalog(Catalog(spark), ListingsModel.from_source(spark, source_dir))
