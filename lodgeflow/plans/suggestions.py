"""Nightly prices suggested from what comparable listings charge.

The model adds up three parts in logarithms of price: the usual price of a room type in its
district, what the neighbourhood makes of it, and what the features named in the title make
of it. Each part is a median of what the parts before leave open, and parts that rest on few
listings are drawn towards zero. Listings are dealt into folds, and a listing's price is
suggested by the model of all other folds, so its own price has no part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeflow.functions.text import keyword_flags
from lodgeflow.plans.listings import ListingsModel
from lodgeflow.session import materialize

FOLDS = 5
CAUTION = 200  # a part that rests on this many listings counts half
FIRST_PRICE = 100.0  # where no other listing has a price


def _key(c: Column) -> Column:
    """A value as a join key that keeps null apart from every text."""
    return F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("-"))


def _median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("n"))


def suggest_prices(clean: DataFrame) -> DataFrame:
    """``id``, ``price`` and ``suggested_price`` of every clean listing."""
    flags = F.concat_ws("", *(f.cast("int").cast("string") for f in keyword_flags(F.col("name"))))
    rows = materialize(clean.select(
        "id", "price", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("own_fold"), F.log("price").alias("log_price"),
        _key(F.col("neighbourhood_group")).alias("district"), _key(F.col("neighbourhood")).alias("area"),
        _key(F.col("room_type")).alias("room"), flags.alias("flags")), "price_rows").frame
    kinds = ["district", "area", "room", "flags"]
    # Equal listings are counted first; each then teaches the models of all folds but its own.
    counted = rows.where(F.col("price") < float("inf")).groupBy("own_fold", *kinds, "log_price").agg(F.count("*").alias("n"))
    taught = counted.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where("fold != own_fold")

    overall = taught.groupBy("fold").agg(_median(F.col("log_price")).alias("overall"))
    rooms = taught.groupBy("fold", "room").agg(_median(F.col("log_price")).alias("usual_room"))
    usual = taught.groupBy("fold", "district", "room").agg(_median(F.col("log_price")).alias("usual"))

    def part(known: DataFrame, keys: list[str], name: str) -> DataFrame:
        total = F.sum("n")
        return known.groupBy("fold", *keys).agg((_median(F.col("open")) * total / (total + CAUTION)).alias(name))

    open_ = taught.join(usual, ["fold", "district", "room"]).withColumn("open", F.col("log_price") - F.col("usual"))
    places = part(open_, ["district", "area", "room"], "by_place")
    open_ = open_.join(places, ["fold", "district", "area", "room"]).withColumn("open", F.col("open") - F.col("by_place"))
    titles = part(open_, ["flags"], "by_title")

    asked = rows.withColumnRenamed("own_fold", "fold")
    for table, keys in ((overall, []), (rooms, ["room"]), (usual, ["district", "room"]), (places, ["district", "area", "room"]), (titles, ["flags"])):
        asked = asked.join(table, ["fold", *keys], "left")
    expected = F.coalesce("usual", "usual_room", "overall", F.log(F.lit(FIRST_PRICE)))
    zero = F.lit(0.0)
    return asked.select("id", "price", F.exp(expected + F.coalesce("by_place", zero) + F.coalesce("by_title", zero)).alias("suggested_price"))


# --- queries of (session, input folder) -------------------------------------------------

def listing_price_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """A suggested nightly price for every clean listing of the newest copy."""
    return suggest_prices(ListingsModel.unstaged(spark, source_dir).priced)
