"""Warehouse refresh jobs: each writes its tables layer by layer and reports row counts.

* ``run_elt_refresh``: newest listings snapshot to raw, clean staging (with a
  CSV control copy and the cleaning counts), the star schema, the core quality
  gate, then six published marts as ordered, single-file CSV exports. Nothing
  is exported when the gate fails.
* ``run_enrichment_refresh``: title flags, availability buckets, the enriched
  fact and four gold tables over the refreshed warehouse, then the enrichment
  gate.
* ``run_daily_refresh``: a listings CSV export into the snapshot store, then both refreshes.
* ``run_document_flatten``: landed documents to four flat staging tables, with
  unparsable documents set aside.

Every table is fully replaced, so a rerun (also after a stop midway) leaves
the same tables. Each layer is built from the tables written before it.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.operators.checks import enforce
from lodgeflow.plans.documents import DocumentFlattener
from lodgeflow.plans.listings import (LABEL_DIMENSIONS, WINSOR_HIGH, WINSOR_LOW, ListingsModel, add_proxies,
                                     dedup_first, typed_listings)
from lodgeflow.plans.quality import (CORE_CHECKS, CORE_TABLES, ENRICHMENT_TABLES, core_gate, duplicated_ids,
                                     enrichment_gate, flag_total, invalid_price, passes)
from lodgeflow.session import input_version, materialize
from lodgeflow.sources.csv import read_listings_export
from lodgeflow.sources.snapshots import latest_snapshot, read_store, write_snapshot
from lodgeflow.sources.tables import listings_raw, read_table, table_path
from lodgeflow.sources.warehouse import Warehouse, run_concurrently

log = logging.getLogger(__name__)

PUBLISHED_MARTS = [
    "avg_price_by_area", "room_type_offer", "room_type_revenue_proxy", "top_hosts",
    "availability_by_district", "reviews_monthly_by_ng",
]
GOLD_TABLES = [
    "avg_price_by_area_room", "availability_bucket_by_ng", "corr_availability_reviews_by_ng",
    "price_vs_text_features",
]
COUNTS_SCHEMA = "table_name string, rows bigint"


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def run_elt_refresh(spark: SparkSession, raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Full refresh from the newest snapshot in ``raw``; returns rows per written table.

    Row counts and most gate observations are taken while each table is written
    (at the top of the write, where a retried task's update counts once), so no
    table is scanned again just to be counted; the duplicate count comes from the
    same aggregation as the clipping bounds. Tables that do not depend on each
    other are written as concurrent jobs.
    """
    counts: dict[str, int] = {}
    latest = latest_snapshot(raw)
    typed = typed_listings(dedup_first(latest))
    positive = F.col("price") > 0
    done = run_concurrently({
        "raw_listings": lambda: warehouse.write_counted(latest, "raw", "raw_listings"),
        "staged": lambda: typed.groupBy("price").agg(F.count(F.lit(1)).alias("n")).agg(  # equal prices are counted first
            F.percentile(F.when(positive, F.col("price")), [WINSOR_LOW, WINSOR_HIGH], F.col("n")).alias("q"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("deduped"), F.coalesce(F.sum(F.when(positive, F.col("n"))), F.lit(0)).alias("priced")).first(),
    })
    counts["raw_listings"] = done["raw_listings"][1]
    staged = done["staged"]
    low, high = (staged["q"] or [None, None])
    removed = counts["raw_listings"] - int(staged["deduped"])
    metrics = spark.createDataFrame([(removed, int(staged["priced"]))], "removed_duplicates bigint, rows bigint")
    clean, seen = warehouse.write_observed(add_proxies(typed.where(positive), low, high), "staging", "staging_listings",
                                           invalid_price=invalid_price())
    counts["staging_listings"] = int(seen["rows"])

    # The control copy, the checks and the dimensions read the columns that they need from the stored staging.
    # Several tables need its labels and its hosts' names, so the different ones are taken from it once.
    core = ListingsModel.from_clean(spark, clean, clean_rows=counts["staging_listings"])
    done = run_concurrently({
        "staging_metrics": lambda: warehouse.write(metrics, "staging", "staging_metrics"),
        "staging_export": lambda: warehouse.export_csv(clean, "staging_listings", single_file=False),
        "staging_unique_id": lambda: duplicated_ids(clean),
        "label_rows": lambda: materialize(clean.select(*(d[1] for d in LABEL_DIMENSIONS)).distinct(), "label_rows").frame,
        "host_names": lambda: materialize(core.host_names, "host_names").frame,
    })
    core.adopt(label_rows=done["label_rows"], host_names=done["host_names"])
    dims = [d[0] for d in LABEL_DIMENSIONS] + ["dim_host"]
    written = run_concurrently({name: (lambda n=name: warehouse.write_counted(getattr(core, n), "core", n)) for name in dims})
    for name, (table, rows) in written.items():
        counts[name] = rows
        core.adopt(**{name: table})
    fact, counts["fact_listings"] = warehouse.write_counted(core.fact_listings, "core", "fact_listings")
    core.adopt(fact_listings=fact)
    core.count_from_fact()

    observed = {"staging_unique_id": done["staging_unique_id"], "staging_valid_price": seen["invalid_price"],
                **{f"non_empty_{t}": counts[t] for t in CORE_TABLES}}
    gate = core_gate(spark, observed)
    publish = {
        "duplicates": lambda: warehouse.write_counted(core.fact_duplicate_listing_ids(), "core",
                                                      "fact_duplicate_listing_ids"),
        "gate": lambda: warehouse.write(gate, "core", "core_quality_gate"),
    }
    if all(passes(rule, observed[name]) for name, rule in CORE_CHECKS):
        core.add_up_areas()
        publish.update({m: (lambda m=m: warehouse.export_csv(getattr(core, m)(), m)) for m in PUBLISHED_MARTS})
    done = run_concurrently(publish)
    if done["duplicates"][1]:
        log.warning("fact_listings grain: %d listing ids occur in more than one row", done["duplicates"][1])
    enforce(gate)
    counts.update({m: done[m] for m in PUBLISHED_MARTS})
    return _counts(spark, counts)


def run_enrichment_refresh(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Enrichment over an already refreshed warehouse; returns rows per written table.

    Titles are searched for keywords once, when their flags are stored. The tables that need
    the flags are written after that; all others depend only on the refreshed tables and are
    written together with the flags. The gate follows.
    """
    model = ListingsModel.from_clean(spark, warehouse.read("staging", "staging_listings"))
    model.adopt(**{name: warehouse.read("core", name) for name in CORE_TABLES})
    writes = {
        "listing_text_features": lambda: warehouse.write_counted(model.text_features, "staging",
                                                                 "listing_text_features"),
        "dim_availability_bucket": lambda: warehouse.write_counted(model.dim_availability_bucket, "core",
                                                                   "dim_availability_bucket"),
        "fact_listings_enriched": lambda: warehouse.write_counted(model.fact_listings_enriched, "core",
                                                                  "fact_listings_enriched"),
        **{name: (lambda n=name: warehouse.write_counted(getattr(model, n)(), "gold", n)) for name in GOLD_TABLES if name != "price_vs_text_features"},
        "min_price_winsor": lambda: model.fact_listings.agg(F.min("price_winsor")).first()[0],
    }
    done = run_concurrently(writes)
    model.adopt(text_features=done["listing_text_features"][0])
    done |= run_concurrently({
        "core_listing_text_features": lambda: warehouse.write_observed(
            model.core_listing_text_features, "core", "core_listing_text_features", flags=flag_total()),
        "price_vs_text_features": lambda: warehouse.write_counted(model.price_vs_text_features(), "gold", "price_vs_text_features"),
    })
    seen = done["core_listing_text_features"][1]
    counts = {name: done[name][1] for name in done if name not in ("core_listing_text_features", "min_price_winsor")}
    counts["core_listing_text_features"] = int(seen["rows"])
    observed = {**{f"non_empty_{t}": counts[t] for t in ENRICHMENT_TABLES},
                "min_price_winsor_positive": done["min_price_winsor"], "wifi_plus_pool": seen["flags"]}
    enforce(warehouse.write(enrichment_gate(spark, observed), "core", "enrichment_quality_gate"))
    order = ["listing_text_features", "dim_availability_bucket", "core_listing_text_features",
             "fact_listings_enriched", *GOLD_TABLES]
    return _counts(spark, {name: counts[name] for name in order})


def run_document_flatten(spark: SparkSession, documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Four flat staging tables from landed documents; unparsable documents are set aside."""
    flattener = DocumentFlattener(documents)
    flattener.__dict__["routed"] = materialize(flattener.routed, "routed_documents").frame
    tables = {**flattener.flat_tables(),
              "unparsable": flattener.unparsable().select("doc_id", "file_name", "route", "payload")}
    done = run_concurrently({
        name: (lambda n=name, df=df: warehouse.write_counted(
            df, "staging", "external_unparsable" if n == "unparsable" else n))
        for name, df in tables.items()})
    counts = {name: done[name][1] for name in tables}
    return _counts(spark, counts)


def run_daily_refresh(spark: SparkSession, export_csv: str, snapshot_date, store_path: str,
                      warehouse: Warehouse, enrich: bool = True) -> DataFrame:
    """The whole daily run from a listings CSV export.

    The export is copied into the snapshot store as the copy of ``snapshot_date``
    (replacing an earlier copy of that day only). The refresh then reads the store,
    whose newest partition is selected by a partition filter, and the enrichment
    follows. Returns the row counts of every table written.
    """
    write_snapshot(read_listings_export(spark, export_csv, snapshot_date), store_path, snapshot_date)
    counts = run_elt_refresh(spark, read_store(spark, store_path), warehouse)
    if enrich:
        counts = counts.unionByName(run_enrichment_refresh(spark, warehouse))
    return counts


# --- queries of (session, input folder) -------------------------------------------------

def _input_digest(spark: SparkSession, source_dir: str) -> str:
    version = input_version(spark, table_path(source_dir, "listings_raw"))
    return hashlib.sha256(repr(version).encode("utf-8")).hexdigest()


def listings_elt_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily full refresh of the listings warehouse from the newest snapshot.

    The refresh records which input version it built, so that the enrichment run
    can tell whether the warehouse is current.
    """
    warehouse = Warehouse(spark)
    warehouse.forget_build("listings_elt")
    counts = run_elt_refresh(spark, listings_raw(spark, source_dir), warehouse)
    warehouse.record_build("listings_elt", _input_digest(spark, source_dir))
    return counts


def listings_enrichment_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrichment run after a full refresh of the same input; the refresh runs first unless the
    warehouse already holds it. Returns the enrichment tables' counts."""
    warehouse = Warehouse(spark)
    if warehouse.built_from("listings_elt") != _input_digest(spark, source_dir):
        listings_elt_refresh(spark, source_dir)
    return run_enrichment_refresh(spark, warehouse)


def external_documents_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed documents into the four external staging tables."""
    return run_document_flatten(spark, read_table(spark, source_dir, "raw_documents"), Warehouse(spark))
