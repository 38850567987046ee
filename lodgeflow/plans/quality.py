"""Quality gates of the listings warehouse.

The core gate runs before any mart is published and must pass; the
enrichment gate runs after the enrichment tables are written. A gate is a
list of named observations with a pass rule each. The refresh jobs take most
observations while writing the tables (row counts, invalid prices, flag
totals) and compute the rest with small aggregates; the standalone gate
queries compute every observation from the tables. Results are kept as a
table of ``(check, observed, passed)``, and ``enforce`` raises on any failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.operators.checks import enforce
from lodgeflow.plans.listings import ListingsModel
from lodgeflow.session import materialize
from lodgeflow.sources.warehouse import Warehouse, run_concurrently

CORE_TABLES = ["dim_host", "dim_room_type", "dim_neighbourhood", "dim_neighbourhood_group", "fact_listings"]
ENRICHMENT_TABLES = [
    "listing_text_features", "core_listing_text_features", "fact_listings_enriched", "avg_price_by_area_room",
    "availability_bucket_by_ng", "corr_availability_reviews_by_ng", "price_vs_text_features",
]
# Checks of each gate in order, with their pass rule.
CORE_CHECKS = [("staging_unique_id", "zero"), ("staging_valid_price", "zero")] + \
              [(f"non_empty_{t}", "positive") for t in CORE_TABLES]
ENRICHMENT_CHECKS = [(f"non_empty_{t}", "positive") for t in ENRICHMENT_TABLES] + \
                    [("min_price_winsor_positive", "positive"), ("wifi_plus_pool", "always")]


def passes(rule: str, value) -> bool:
    if rule == "always":
        return True
    if value is None:
        return False
    return value == 0 if rule == "zero" else value > 0


def gate_table(spark: SparkSession, checks: list[tuple[str, str]], observed: dict, observed_type: str) -> DataFrame:
    rows = [(name, None if observed[name] is None else (float(observed[name]) if observed_type == "double"
                                                         else int(observed[name])), passes(rule, observed[name]))
            for name, rule in checks]
    return spark.createDataFrame(rows, f"check string, observed {observed_type}, passed boolean")


def duplicated_ids(clean: DataFrame) -> int:
    """Id values (NULL is one value) that occur more than once."""
    return clean.groupBy("id").count().where("count > 1").count()


def invalid_price():
    """Aggregate: rows whose price is missing or not above zero."""
    return F.count_if(F.col("price").isNull() | (F.col("price") <= 0))


def flag_total():
    """Aggregate: rows with wifi plus rows with a pool."""
    return F.count_if(F.col("has_wifi")) + F.count_if(F.col("has_pool"))


def core_gate(spark: SparkSession, observed: dict) -> DataFrame:
    return gate_table(spark, CORE_CHECKS, observed, "bigint")


def enrichment_gate(spark: SparkSession, observed: dict) -> DataFrame:
    return gate_table(spark, ENRICHMENT_CHECKS, observed, "double")


def observe_core(clean: DataFrame, tables: dict[str, DataFrame]) -> dict:
    """Every core observation, each as its own small concurrent job."""
    jobs = {
        "staging_unique_id": lambda: duplicated_ids(clean),
        "staging_valid_price": lambda: clean.agg(invalid_price()).first()[0],
        **{f"non_empty_{t}": (lambda t=t: tables[t].count()) for t in CORE_TABLES},
    }
    return run_concurrently(jobs)


def observe_enrichment(tables: dict[str, DataFrame], fact: DataFrame, core_flags: DataFrame) -> dict:
    jobs = {
        **{f"non_empty_{t}": (lambda t=t: tables[t].count()) for t in ENRICHMENT_TABLES},
        "min_price_winsor_positive": lambda: fact.agg(F.min("price_winsor")).first()[0],
        "wifi_plus_pool": lambda: core_flags.agg(flag_total()).first()[0],
    }
    return run_concurrently(jobs)


def core_tables(model: ListingsModel) -> dict[str, DataFrame]:
    return {name: getattr(model, name) for name in CORE_TABLES}


def enrichment_tables(model: ListingsModel) -> dict[str, DataFrame]:
    return {
        "listing_text_features": model.text_features,
        "core_listing_text_features": model.core_listing_text_features,
        "fact_listings_enriched": model.fact_listings_enriched,
        "avg_price_by_area_room": model.avg_price_by_area_room(),
        "availability_bucket_by_ng": model.availability_bucket_by_ng(),
        "corr_availability_reviews_by_ng": model.corr_availability_reviews_by_ng(),
        "price_vs_text_features": model.price_vs_text_features(),
    }


# --- queries of (session, input folder) -------------------------------------------------

def core_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core checks over the tables built from the newest snapshot; raises if one fails."""
    model = ListingsModel.from_source(spark, source_dir)
    results = core_gate(spark, observe_core(model.clean, core_tables(model)))
    return enforce(Warehouse(spark).write(results, "core", "core_quality_gate"))


def enrichment_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrichment checks over the tables built from the newest snapshot; raises if one fails."""
    model = ListingsModel.from_source(spark, source_dir)
    model.adopt(fact_listings=materialize(model.fact_listings, "checked_fact").frame)
    model.adopt(core_listing_text_features=materialize(model.core_listing_text_features, "checked_flags").frame)
    return enforce(enrichment_gate(spark, observe_enrichment(enrichment_tables(model), model.fact_listings,
                                                             model.core_listing_text_features)))
