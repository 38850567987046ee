"""Listings warehouse: newest export -> clean staging -> star schema -> marts.

``ListingsModel`` holds the lazy plans of every table derived from one copy of
the listings export. Tables are built on first use, so a report only plans
what it needs. The refresh job builds the model from tables it has already
written, which cuts lineage between layers.

Semantics kept on purpose:

* The first export line per id wins before the price filter, so an id whose
  first line has a bad price disappears even if a later line is fine.
* A host seen under k names has k dimension rows and each of its listings
  appears k times in the fact; marts over the fact count each copy.
* "Monthly reviews" put a listing's whole review count in the month of its
  last review.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lodgeflow.functions.parsing import nan_to_null, parse_iso_day, parse_number, parse_year_month, year_month
from lodgeflow.functions.text import keyword_flags
from lodgeflow.operators.dedup import keep_first_where_repeated
from lodgeflow.operators.histogram import equal_width_histogram
from lodgeflow.operators.joins import left_join_known, range_lookup
from lodgeflow.operators.keys import dense_rank_in_ranges, label_keys
from lodgeflow.operators.quantiles import (approx_median, approx_quantiles, clip, exact_median,
                                           exact_quantiles, quantile_bounds)
from lodgeflow.operators.stats import complete_pairs, pearson
from lodgeflow.operators.topk import numbered, top_k
from lodgeflow.session import input_version, materialize, path_exists
from lodgeflow.sources.snapshots import latest_snapshot
from lodgeflow.sources.tables import LISTING_COLUMNS, listings_raw, table_path

UNKNOWN = "UNKNOWN"
WINSOR_LOW, WINSOR_HIGH = 0.01, 0.99
STAGING_COLUMNS = LISTING_COLUMNS + ["price_winsor", "occupancy_proxy", "revenue_proxy"]
FACT_COLUMNS = [
    "listing_id", "host_key", "rt_id", "n_id", "ng_id", "price", "price_winsor", "minimum_nights",
    "number_of_reviews", "reviews_per_month", "calculated_host_listings_count", "availability_365",
    "occupancy_proxy", "revenue_proxy",
]
AVERAGED_COLUMNS = ["price_winsor", "revenue_proxy"]  # their means are published per area or room type
FLAG_COLUMNS = ["has_wifi", "has_pool", "has_garden", "is_luxury", "near_subway"]
# Availability buckets: id, label, first and last day (both inclusive).
AVAILABILITY_BUCKETS = [
    (1, "0-60", 0, 60),
    (2, "61-180", 61, 180),
    (3, "181-300", 181, 300),
    (4, "301-365", 301, 365),
]
# Dimension tables: (name, natural column, key column).
LABEL_DIMENSIONS = [
    ("dim_neighbourhood_group", "neighbourhood_group", "ng_id"),
    ("dim_neighbourhood", "neighbourhood", "n_id"),
    ("dim_room_type", "room_type", "rt_id"),
]


def label(c: str) -> Column:
    """A dimension label: the value, or UNKNOWN when missing."""
    return F.coalesce(F.col(c), F.lit(UNKNOWN))


# ----------------------------------------------------------------------- staging

def dedup_first(raw: DataFrame) -> DataFrame:
    """First export line per id (NULL ids are one id), rows unchanged."""
    return keep_first_where_repeated(raw, "id", ["src_line"])


def typed_listings(rows: DataFrame, *also: str) -> DataFrame:
    """Lenient types: numbers and dates that do not parse become NULL, NaN becomes NULL.

    Columns named in ``also`` are kept as they are.
    """
    return rows.select(
        *also, "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "room_type",
        parse_number("price").alias("price"),
        parse_number("minimum_nights").alias("minimum_nights"),
        "number_of_reviews",
        parse_iso_day("last_review").alias("last_review"),
        nan_to_null("reviews_per_month").alias("reviews_per_month"),
        "calculated_host_listings_count", "availability_365",
    )


def priced_listings(raw_latest: DataFrame) -> DataFrame:
    """Typed first lines per id with a positive price: the rows that clipping sees."""
    return typed_listings(dedup_first(raw_latest)).where(F.col("price") > 0)


def add_proxies(kept: DataFrame, low: float | Column | None, high: float | Column | None, *also: str) -> DataFrame:
    """Clipped price, occupancy proxy and revenue proxy."""
    return with_occupancy_and_revenue(kept.withColumn("price_winsor", clip(F.col("price"), low, high))).select(*also, *STAGING_COLUMNS)


def with_occupancy_and_revenue(clipped: DataFrame) -> DataFrame:
    """Occupancy proxy (missing availability reads as 365) and revenue proxy, from availability and clipped price."""
    occupancy = 1 - F.coalesce(F.col("availability_365"), F.lit(365)) / F.lit(365.0)
    return (clipped.withColumn("occupancy_proxy", occupancy)
            .withColumn("revenue_proxy", F.col("price_winsor") * F.col("occupancy_proxy")))


def one_row_per_host_name(listings: DataFrame) -> DataFrame:
    """Repeat each listing for every name of its host, counted in ``_names`` (one if unknown)."""
    copies = F.array_repeat(F.lit(True), F.coalesce("_names", F.lit(1)).cast("int"))
    return listings.withColumn("_copy", F.explode(copies)).drop("_copy", "_names")


def listing_text_features(clean: DataFrame) -> DataFrame:
    """Keyword flags from each clean listing's title."""
    return clean.select("id", "name", *keyword_flags(F.col("name")))


# ------------------------------------------------------------------------- model

# Staging built from an input in this process, by (session, input version).
_STAGED: dict = {}


class ListingsModel:
    """Lazy tables of the warehouse for one copy of the listings export."""

    def __init__(self, spark: SparkSession, raw_latest: DataFrame | None = None,
                 clean: DataFrame | None = None, bounds: tuple | None = None, materialize: bool = False,
                 clean_rows: int | None = None):
        self.spark = spark
        self._materialize = materialize
        self.clean_rows = clean_rows
        self.priced_path: str | None = None
        self._raw_latest = raw_latest
        self._clean = clean
        self._bounds = bounds

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "ListingsModel":
        """Model over the newest snapshot in ``source_dir``.

        The priced staging rows feed the bounds, every dimension and the fact, so
        they are written once to the shared checkpoint folder instead of re-running
        the scan, shuffle and dedup for each consumer. Within a session, models of
        an unchanged input reuse that staging (keyed by the input files' paths,
        sizes and modification times).
        """
        key = (id(spark), input_version(spark, table_path(source_dir, "listings_raw")))
        staged = _STAGED.get(key)
        if staged is not None and staged["spark"] is spark and path_exists(spark, staged["path"]):
            priced = spark.read.parquet(staged["path"])
            model = cls(spark, raw_latest=staged["raw_latest"], bounds=staged["bounds"],
                        clean_rows=staged["rows"])
            model.adopt(priced=priced)
            return model
        model = cls(spark, raw_latest=latest_snapshot(listings_raw(spark, source_dir)), materialize=True)
        bounds = model.bounds
        _STAGED[key] = {"spark": spark, "path": model.priced_path, "raw_latest": model.raw_latest,
                        "bounds": bounds, "rows": model.clean_rows}
        return model

    @classmethod
    def from_clean(cls, spark: SparkSession, clean: DataFrame, clean_rows: int | None = None) -> "ListingsModel":
        """Model over an already written staging table (``clean_rows``: its row count, if known)."""
        return cls(spark, clean=clean, clean_rows=clean_rows)

    def adopt(self, **tables: DataFrame) -> None:
        """Use already written tables in place of their plans, cutting lineage.

        Names are the model's table attributes: ``priced``, ``text_features``,
        ``dim_neighbourhood_group``, ``dim_neighbourhood``, ``dim_room_type``,
        ``dim_host``, ``fact_listings``, ``dim_availability_bucket``,
        ``core_listing_text_features`` and ``fact_listings_enriched``; also ``label_rows``,
        ``host_names`` and ``area_totals``, from which several of these or of the reports are made.
        """
        label_names = {name for name, _, _ in LABEL_DIMENSIONS}
        for name, df in tables.items():
            if name in label_names:
                dims = dict(self.label_dims)
                dims[name] = df
                self.__dict__["label_dims"] = dims
            else:
                self.__dict__[name] = df

    # --- staging ---------------------------------------------------------------
    @classmethod
    def unstaged(cls, spark: SparkSession, source_dir: str) -> "ListingsModel":
        """Model over the newest snapshot that stores nothing; for queries that need no clipped price."""
        return cls(spark, raw_latest=latest_snapshot(listings_raw(spark, source_dir)))

    @property
    def raw_latest(self) -> DataFrame:
        if self._raw_latest is None:
            raise ValueError("this model was built from a staging table")
        return self._raw_latest

    @cached_property
    def deduped(self) -> DataFrame:
        return dedup_first(self.raw_latest)

    @cached_property
    def priced(self) -> DataFrame:
        rows = priced_listings(self.raw_latest)
        if self._materialize:
            stored = materialize(rows, "priced_listings")
            rows, self.clean_rows, self.priced_path = stored.frame, stored.rows, stored.path
        return rows

    @property
    def bounds(self) -> tuple:
        """(low_bound, high_bound, n_prices): exact clipping bounds of clean prices."""
        if self._bounds is None:
            source = self._clean if self._clean is not None else self.priced
            self._bounds = quantile_bounds(source, "price", WINSOR_LOW, WINSOR_HIGH)
        return self._bounds

    @property
    def clean(self) -> DataFrame:
        if self._clean is None:
            low, high, _ = self.bounds
            self._clean = add_proxies(self.priced, low, high)
        return self._clean

    def staging_metrics(self) -> DataFrame:
        """Duplicate lines removed (before the price filter) and clean rows kept (after it)."""
        raw = self.raw_latest.agg(F.count("*").alias("raw_rows"), F.count_distinct("id").alias("ids"),
                                  F.count_if(F.col("id").isNull()).alias("null_ids")).first()
        removed = raw["raw_rows"] - raw["ids"] - (1 if raw["null_ids"] else 0)
        kept = self.clean.count()
        return self.spark.createDataFrame([(removed, kept)], "removed_duplicates bigint, rows bigint")

    def winsor_bounds(self) -> DataFrame:
        low, high, n = self.bounds
        return self.spark.createDataFrame([(low, high, n)], "low_bound double, high_bound double, n_prices bigint")

    def approx_winsor_bounds(self, rank_error: float = 1e-4) -> DataFrame:
        q = approx_quantiles("price", [WINSOR_LOW, WINSOR_HIGH], rank_error)
        return self.priced.agg(q.alias("q")).select(
            F.col("q")[0].cast("double").alias("low_bound"), F.col("q")[1].cast("double").alias("high_bound"))

    @cached_property
    def text_features(self) -> DataFrame:
        return listing_text_features(self.clean)

    # --- core --------------------------------------------------------------------
    @cached_property
    def label_rows(self) -> DataFrame:
        """Rows that hold every label of the clean listings: the listings themselves, unless others are adopted."""
        return self.clean

    @cached_property
    def host_names(self) -> DataFrame:
        """Each (host_id, host_name) pair with the number of clean listings under it."""
        return self.clean.groupBy("host_id", "host_name").agg(F.count("*").alias("own"))

    @cached_property
    def label_dims(self) -> dict[str, DataFrame]:
        return {name: label_keys(self.label_rows, col, key) for name, col, key in LABEL_DIMENSIONS}

    @property
    def dim_neighbourhood_group(self) -> DataFrame:
        return self.label_dims["dim_neighbourhood_group"]

    @property
    def dim_neighbourhood(self) -> DataFrame:
        return self.label_dims["dim_neighbourhood"]

    @property
    def dim_room_type(self) -> DataFrame:
        return self.label_dims["dim_room_type"]

    @cached_property
    def dim_host(self) -> DataFrame:
        """Distinct (host_id, host_name) pairs keyed by the dense rank of host_id (NULL as -1)."""
        pairs = self.host_names.select("host_id", "host_name")  # builds staging first, so its row count is known for sizing the ranges
        keyed = dense_rank_in_ranges(pairs, F.coalesce(F.col("host_id"), F.lit(-1)), "host_key",
                                     rows_hint=self.clean_rows)
        return keyed.select("host_key", "host_id", "host_name")

    @cached_property
    def fact_listings(self) -> DataFrame:
        """One row per clean listing and host name; surrogate keys for every dimension.

        Hosts are reduced to one row per id (key and name count) before the join,
        so the listings of a very large host meet a single row; the copies for extra
        names are made after the join. So are the proxies, which would take up much of the
        rows that move to their host.
        """
        hosts = (self.dim_host.where(F.col("host_id").isNotNull())
                 .groupBy("host_id").agg(F.min("host_key").alias("host_key"), F.count("*").alias("_names")))
        f = self.clean.drop("occupancy_proxy", "revenue_proxy")
        for name, col, key in LABEL_DIMENSIONS:  # first, so that rows go to their host with keys in place of labels
            dim = self.label_dims[name].withColumnRenamed(col, "_label")
            f = f.join(dim, label(col) == F.col("_label"), "left").drop("_label")
        f = left_join_known(f, hosts, "host_id", "id")
        return with_occupancy_and_revenue(one_row_per_host_name(f)).select(F.col("id").alias("listing_id"), *FACT_COLUMNS[1:])

    @cached_property
    def dim_availability_bucket(self) -> DataFrame:
        return self.spark.createDataFrame(
            AVAILABILITY_BUCKETS, "bucket_id int, bucket_label string, min_days bigint, max_days bigint")

    @cached_property
    def fact_listings_enriched(self) -> DataFrame:
        joined = range_lookup(self.fact_listings, F.col("availability_365"),
                              self.dim_availability_bucket, "min_days", "max_days")
        return joined.select(*FACT_COLUMNS, "bucket_id", "bucket_label")

    @cached_property
    def core_listing_text_features(self) -> DataFrame:
        flags = self.text_features.select(F.col("id").alias("listing_id"), *FLAG_COLUMNS)
        return self.fact_listings.select("listing_id").join(flags, "listing_id", "left")

    def fact_duplicate_listing_ids(self) -> DataFrame:
        return (self.fact_listings.where(F.col("listing_id").isNotNull())
                .groupBy("listing_id").agg(F.count("*").alias("occurrences"))
                .where("occurrences > 1"))

    # --- label helpers --------------------------------------------------------------
    def _with_labels(self, df: DataFrame, *names: str) -> DataFrame:
        for name in names:
            _, col, key = next(d for d in LABEL_DIMENSIONS if d[0] == name)
            df = df.join(self.label_dims[name], key)
        return df

    # --- published marts ----------------------------------------------------------
    @cached_property
    def counted_listings(self) -> DataFrame:
        """Clean listings with the number of ``copies`` that each has in the fact: one per name of its host.

        Reports over the fact that need labels instead of keys are computed from these, without
        the copies and without the dimensions. Only hosts with several names take part in the join.
        """
        names = self.clean.where(F.col("host_id").isNotNull()).select("host_id", "host_name").distinct()
        several = names.groupBy("host_id").agg(F.count("*").alias("copies")).where("copies > 1")
        joined = left_join_known(self.clean, several, "host_id", "id")
        return joined.withColumns({"copies": F.coalesce("copies", F.lit(1)), **{c: label(c) for _, c, _ in LABEL_DIMENSIONS}})

    def count_from_fact(self) -> None:
        """Take the rows of ``counted_listings`` from the fact, once that is stored: its copies need no join by host."""
        self.adopt(counted_listings=self._with_labels(self.fact_listings, *(d[0] for d in LABEL_DIMENSIONS)).withColumn("copies", F.lit(1)))

    @cached_property
    def area_totals(self) -> DataFrame:
        """Labels with ``copies`` and, per averaged column, the total and the copies that have a value.

        One row per listing; after ``add_up_areas`` one per district, neighbourhood and room type.
        """
        copies = F.col("copies")
        return self.counted_listings.select(
            *(c for _, c, _ in LABEL_DIMENSIONS), "copies",
            *((F.col(v) * copies).alias(f"{v}_total") for v in AVERAGED_COLUMNS),
            *(F.when(F.col(v).isNotNull(), copies).alias(f"{v}_rows") for v in AVERAGED_COLUMNS))

    def add_up_areas(self) -> None:
        """Add up and store ``area_totals``, so that the reports made from them read the fact once together."""
        labels = [c for _, c, _ in LABEL_DIMENSIONS]
        sums = [F.sum(c).alias(c) for c in self.area_totals.columns if c not in labels]
        self.adopt(area_totals=materialize(self.area_totals.groupBy(*labels).agg(*sums), "area_totals").frame)

    @staticmethod
    def _mean(value: str) -> Column:
        """Mean over the fact; rows without a value don't count."""
        return F.sum(f"{value}_total") / F.sum(f"{value}_rows")

    def avg_price_by_area(self) -> DataFrame:
        return (self.area_totals.groupBy("neighbourhood_group", "neighbourhood").agg(self._mean("price_winsor").alias("avg_price"))
                .orderBy(F.col("avg_price").desc_nulls_last(), "neighbourhood_group", "neighbourhood"))

    def room_type_offer(self) -> DataFrame:
        return (self.area_totals.groupBy("room_type").agg(F.sum("copies").alias("listings"))
                .orderBy(F.col("listings").desc(), "room_type"))

    def room_type_revenue_proxy(self) -> DataFrame:
        return (self.area_totals.groupBy("room_type").agg(self._mean("revenue_proxy").alias("avg_revenue_proxy"))
                .orderBy(F.col("avg_revenue_proxy").desc_nulls_last(), "room_type"))

    def top_hosts(self, k: int = 20) -> DataFrame:
        """Fact rows per host, paired with every name of the host, top k.

        Each of a host's names stands beside all copies of all its listings, so both are
        counted per host first and no pairs are made.
        """
        per_name = self.host_names.where(F.col("host_id").isNotNull())
        host = Window.partitionBy("host_id")
        out = per_name.select("host_name", "host_id", (F.sum("own").over(host) * F.count("*").over(host)).alias("properties"))
        return top_k(out, k, [F.col("properties").desc(), F.col("host_id").asc_nulls_last(),
                              F.col("host_name").asc_nulls_last()])

    def availability_by_district(self) -> DataFrame:
        return (self.counted_listings.groupBy("neighbourhood_group")
                .agg(exact_median("availability_365", "copies").alias("median_availability_365"))
                .orderBy(F.col("median_availability_365").asc_nulls_last(), "neighbourhood_group"))

    def reviews_monthly_by_ng(self) -> DataFrame:
        return (self.clean.where(F.col("last_review").isNotNull())
                .groupBy(label("neighbourhood_group").alias("neighbourhood_group"),
                         year_month("last_review").alias("year_month"))
                .agg(F.sum("number_of_reviews").cast("long").alias("reviews"))
                .orderBy("neighbourhood_group", "year_month"))

    # --- enrichment marts --------------------------------------------------------------
    def avg_price_by_area_room(self) -> DataFrame:
        agg = self.fact_listings.groupBy("ng_id", "n_id", "rt_id").agg(F.avg("price_winsor").alias("avg_price"))
        out = self._with_labels(agg, "dim_neighbourhood_group", "dim_neighbourhood", "dim_room_type")
        return out.select("neighbourhood_group", "neighbourhood", "room_type", "avg_price")

    def availability_bucket_by_ng(self) -> DataFrame:
        agg = (self.fact_listings_enriched.groupBy("ng_id", "bucket_label")
               .agg(exact_median("availability_365").alias("median_availability")))
        out = self._with_labels(agg, "dim_neighbourhood_group")
        return (out.select("neighbourhood_group", "bucket_label", "median_availability")
                .orderBy("neighbourhood_group", F.col("bucket_label").asc_nulls_last()))

    def corr_availability_reviews_by_ng(self) -> DataFrame:
        agg = (self.fact_listings_enriched.groupBy("ng_id")
               .agg(pearson("availability_365", "number_of_reviews").alias("corr_avail_reviews")))
        out = self._with_labels(agg, "dim_neighbourhood_group")
        return out.select("neighbourhood_group", "corr_avail_reviews").orderBy("neighbourhood_group")

    def price_vs_text_features(self) -> DataFrame:
        """Mean clipped price over fact x flag-row pairs of one listing, by room type and three flags.

        Each side is first counted per listing, and every combination is weighted by
        the product of the counts, so no pairs are materialised.
        """
        fact_side = (self.fact_listings.where(F.col("listing_id").isNotNull())
                     .groupBy("listing_id", "rt_id", "price_winsor").agg(F.count("*").alias("_nf")))
        flag_side = (self.core_listing_text_features.where(F.col("listing_id").isNotNull())
                     .groupBy("listing_id", "has_wifi", "has_pool", "is_luxury").agg(F.count("*").alias("_nc")))
        weight = F.col("_nf") * F.col("_nc")
        agg = (fact_side.join(flag_side, "listing_id")
               .groupBy("rt_id", "has_wifi", "has_pool", "is_luxury")
               .agg((F.sum(F.col("price_winsor") * weight) / F.sum(F.when(F.col("price_winsor").isNotNull(), weight)))
                    .alias("avg_price")))
        out = self._with_labels(agg, "dim_room_type")
        return (out.select("room_type", "has_wifi", "has_pool", "is_luxury", "avg_price")
                .orderBy("room_type", "has_wifi", "has_pool", "is_luxury"))

    # --- analyses of the published tables ------------------------------------------------
    def top_priced_areas(self, k: int = 20) -> DataFrame:
        order = [F.col("avg_price").desc_nulls_last(), F.col("neighbourhood_group"), F.col("neighbourhood")]
        top = top_k(self.avg_price_by_area(), k, order)
        return numbered(top, order).select("rank", "neighbourhood_group", "neighbourhood", "avg_price")

    def host_price_stats(self, hosts: int = 10) -> DataFrame:
        """Clipped-price profile of the hosts in the first rows of the top-hosts report."""
        top_ids = self.top_hosts().limit(hosts).select("host_id").distinct()
        rows = (self.clean.where(F.col("host_name").isNotNull())
                .join(F.broadcast(top_ids), "host_id", "left_semi"))
        q = exact_quantiles("price_winsor", [0.25, 0.5, 0.75])
        return (rows.groupBy("host_id", "host_name").agg(
            F.count("price_winsor").alias("listings"), F.min("price_winsor").alias("min"),
            q.alias("_q"), F.max("price_winsor").alias("max"), F.avg("price_winsor").alias("mean"))
            .select("host_id", "host_name", "listings", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
                    "max", "mean")
            .orderBy(F.col("listings").desc(), "host_id", "host_name"))

    def availability_by_room_type(self) -> DataFrame:
        return (self.clean.groupBy("room_type")
                .agg(exact_median("availability_365").alias("median_availability_365"))
                .orderBy(F.col("median_availability_365").asc_nulls_last(), F.col("room_type").asc_nulls_last()))

    def top_districts_by_reviews(self, k: int = 3) -> DataFrame:
        totals = (self.reviews_monthly_by_ng().groupBy("neighbourhood_group")
                  .agg(F.sum("reviews").cast("long").alias("reviews")))
        return top_k(totals, k, [F.col("reviews").desc_nulls_last(), F.col("neighbourhood_group")])

    def top_district_timeline(self, k: int = 3) -> DataFrame:
        top = self.top_districts_by_reviews(k).select("neighbourhood_group")
        return (self.reviews_monthly_by_ng().join(F.broadcast(top), "neighbourhood_group", "left_semi")
                .withColumn("year_month_ts", parse_year_month("year_month"))
                .orderBy("neighbourhood_group", "year_month"))

    def top_neighbourhoods(self, k: int = 20) -> DataFrame:
        counts = (self.clean.where(F.col("neighbourhood").isNotNull())
                  .groupBy("neighbourhood").agg(F.count("id").alias("listings")))
        return top_k(counts, k, [F.col("listings").desc(), F.col("neighbourhood")])

    def price_histogram(self, bins: int = 50) -> DataFrame:
        return equal_width_histogram(self.clean, ["price", "price_winsor"], bins)

    def corr_availability_reviews(self) -> DataFrame:
        return self.clean.agg(complete_pairs("availability_365", "number_of_reviews").cast("long").alias("n_pairs"),
                              pearson("availability_365", "number_of_reviews").alias("corr"))

    def availability_review_pairs(self) -> DataFrame:
        return self.clean.select("id", "availability_365", "number_of_reviews").dropna(
            subset=["availability_365", "number_of_reviews"])

    def approx_median_availability_by_district(self, rank_error: float = 1e-4) -> DataFrame:
        """Over one row per listing and host name, as in the fact; needs neither keys nor clipped prices."""
        rows = self.priced.select("host_id", "availability_365", label("neighbourhood_group").alias("neighbourhood_group"))
        names = (self.priced.where(F.col("host_id").isNotNull()).groupBy("host_id", "host_name").agg(F.lit(1).alias("_one"))
                 .groupBy("host_id").agg(F.count("*").alias("_names")))
        return one_row_per_host_name(rows.join(names, "host_id", "left")).groupBy("neighbourhood_group").agg(
            approx_median("availability_365", rank_error).alias("median_availability_365"))

    def host_listing_count_check(self) -> DataFrame:
        """Hosts whose reported listing count is missing or differs from their clean rows."""
        agg = (self.clean.where(F.col("host_id").isNotNull()).groupBy("host_id")
               .agg(F.count("*").alias("listings"),
                    F.min("calculated_host_listings_count").alias("reported_min"),
                    F.max("calculated_host_listings_count").alias("reported_max")))
        return agg.where(F.col("reported_min").isNull() | F.col("reported_max").isNull()
                         | (F.col("reported_min") != F.col("listings"))
                         | (F.col("reported_max") != F.col("listings")))
