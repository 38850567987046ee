"""What an amenity named in a listing's title adds to its price, area and room type being equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.functions.text import keyword_flags
from lodgeflow.plans.listings import FLAG_COLUMNS, ListingsModel, label

ALL, PRICE = "all", "log price"
TOLERANCE = 1e-9


def moments(groups: DataFrame) -> DataFrame:
    """Sum over groups of the products of any two of their term means, times the group's size.

    A group has few terms: the flags, its room types and its districts.
    """
    first = groups.select("size", "terms", F.inline("terms").alias("a", "x"))
    return (first.select("size", "a", "x", F.inline("terms").alias("b", "y"))
            .groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y") / F.col("size")).alias("moment")))


def amenity_effects(clean: DataFrame) -> DataFrame:
    """Least-squares effect of each title flag on the logarithm of the clipped price.

    District, neighbourhood and room type enter as indicators. Equal rows are counted
    first, and neighbourhoods, which may be many, drop out by subtracting their means. What
    remains to be solved has one row per flag, district and room type. ``effect`` is null
    where the other terms leave a flag undetermined.
    """
    names = F.array_compact(F.array(
        F.lit(ALL), *[F.when(F.col(f), F.lit(f)) for f in FLAG_COLUMNS],
        F.concat(F.lit("district "), label("neighbourhood_group")), F.concat(F.lit("room "), label("room_type"))))
    cells = (clean.withColumns({f: c for f, c in zip(FLAG_COLUMNS, keyword_flags(F.col("name")), strict=True)})
             .select(label("neighbourhood").alias("area"), names.alias("names"), F.ln("price_winsor").alias("price"))
             .groupBy("area", "names").agg(F.count("*").cast("double").alias("size"), F.sum("price").alias("price")))
    totals = F.concat(F.transform("names", lambda n: F.struct(n.alias("term"), F.col("size").alias("total"))),
                      F.array(F.struct(F.lit(PRICE).alias("term"), F.col("price").alias("total"))))
    cells = cells.select("area", "size", totals.alias("terms"))
    areas = (cells.select("area", F.inline("terms")).groupBy("area", "term").agg(F.sum("total").alias("total"))
             .groupBy("area").agg(F.sum(F.when(F.col("term") == ALL, F.col("total"))).alias("size"),
                                  F.collect_list(F.struct("term", "total")).alias("terms")))
    sums = moments(cells).withColumnRenamed("moment", "whole").join(
        moments(areas).withColumnRenamed("moment", "between"), ["a", "b"], "full").fillna(0.0).toPandas()

    terms = sorted(set(sums["a"]) - {ALL, PRICE})
    whole = sums.pivot(index="a", columns="b", values="whole").fillna(0.0)
    within = whole - sums.pivot(index="a", columns="b", values="between").fillna(0.0)
    counts = np.diag(whole.reindex(index=terms, columns=terms))
    scale = np.sqrt(counts)
    listings, effects = dict(zip(terms, counts, strict=True)), {}
    if terms:
        values, vectors = np.linalg.eigh(within.loc[terms, terms].to_numpy() / np.outer(scale, scale))
        free = values < TOLERANCE
        kept = vectors[:, ~free]
        solved = kept @ ((kept.T @ (within.loc[terms, PRICE].to_numpy() / scale)) / values[~free]) / scale
        determined = np.abs(vectors[:, free]).max(axis=1, initial=0.0) < 1e-5
        effects = {t: float(e) for t, e, known in zip(terms, solved, determined, strict=True) if known}
    rows = [(f, round(listings.get(f, 0)), effects.get(f), float(np.expm1(effects[f])) if f in effects else None) for f in FLAG_COLUMNS]
    return clean.sparkSession.createDataFrame(rows, "feature string, listings bigint, effect double, price_change double")


# --- queries of (session, input folder) -------------------------------------------------

def amenity_price_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price effect of each amenity in listing titles, with area and room type held equal."""
    return amenity_effects(ListingsModel.from_source(spark, source_dir).clean)
