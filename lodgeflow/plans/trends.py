"""Movement across the dated copies of the listings export.

* ``price_drift_by_neighbourhood``: how nightly prices of the same listings moved
  between the two newest copies, per neighbourhood.
* ``host_portfolio_changes``: listings each host gained and lost between the two
  newest copies.
* ``availability_trend_by_district``: supply tightness per copy date and district.
* ``listing_lifecycle``: when each listing entered and left, and the copies it missed.
* ``neighbourhood_supply_churn``: listings entering, returning and leaving per
  neighbourhood and copy date.
* ``host_concentration_by_district``: the share of listings held by hosts with ten or
  more listings, per copy date and district.
* ``reviews_received_by_district``: reviews that came in between copies.
* ``review_activity_by_room_type``: listings reviewed in the 90 days up to each copy date.

Each copy is read as the cleaning step reads it: the first line per listing id
(smallest line number) of that date, with prices parsed leniently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lodgeflow.functions.parsing import parse_iso_day, parse_number
from lodgeflow.operators.dedup import keep_first
from lodgeflow.operators.keys import dealt_by
from lodgeflow.operators.quantiles import exact_median
from lodgeflow.plans.listings import label
from lodgeflow.sources.snapshots import DATE_COL, all_dates, newest_dates
from lodgeflow.sources.tables import listings_raw


def _first_lines_of_two_newest(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Per non-null id: struct ``p`` (older copy) and ``n`` (newer copy) of its first line, NULL if absent.

    Both copies are read with a pushed-down date filter and paired with a single
    aggregation per id.
    """
    dates = newest_dates(raw, n=2)
    if len(dates) < 2:
        raise ValueError("two snapshot dates are needed to compare")
    new_d, prev_d = dates
    rows = raw.where(F.col(DATE_COL).isin(prev_d, new_d) & F.col("id").isNotNull())
    payload = F.struct(*[F.col(c) for c in columns])

    def first_on(d) -> Column:
        return F.min_by(payload, F.when(F.col(DATE_COL) == F.lit(d), F.col("src_line")))

    return dealt_by(rows, "id").groupBy("id").agg(first_on(prev_d).alias("p"), first_on(new_d).alias("n"))


def price_drift_by_neighbourhood(raw: DataFrame) -> DataFrame:
    """Listings priced above zero in both newest copies, per neighbourhood of the newer line:
    their count, the exact median price change and the mean relative change."""
    pairs = _first_lines_of_two_newest(raw, ["price", "neighbourhood"])
    prev_price, new_price = parse_number(F.col("p.price")), parse_number(F.col("n.price"))
    moved = (pairs.where((prev_price > 0) & (new_price > 0))
             .select(label("n.neighbourhood").alias("neighbourhood"),
                     (new_price - prev_price).alias("change"),
                     ((new_price - prev_price) / prev_price).alias("relative")))
    return (moved.groupBy("neighbourhood")
            .agg(F.count("*").alias("listings"), exact_median("change").alias("median_change"),
                 F.avg("relative").alias("mean_pct_change"))
            .orderBy(F.col("median_change").desc(), "neighbourhood"))


def host_portfolio_changes(raw: DataFrame) -> DataFrame:
    """Per host, listings held in the older and newer copy, and listings gained and lost.

    A listing that changes host counts as lost by the old host and gained by the new
    one. Hosts whose portfolio did not change are left out.
    """
    pairs = _first_lines_of_two_newest(raw, ["host_id"])
    hp, hn = F.col("p.host_id"), F.col("n.host_id")
    same = hp.eqNullSafe(hn)
    sides = F.array(
        F.struct(hp.alias("host_id"), F.lit(1).alias("prev"), F.lit(0).alias("new"),
                 F.when(~same, 1).otherwise(0).alias("lost"), F.lit(0).alias("gained")),
        F.struct(hn.alias("host_id"), F.lit(0).alias("prev"), F.lit(1).alias("new"),
                 F.lit(0).alias("lost"), F.when(~same, 1).otherwise(0).alias("gained")))
    moves = pairs.select(F.explode(sides).alias("s")).select("s.*").where(F.col("host_id").isNotNull())
    per_host = moves.groupBy("host_id").agg(
        F.sum("prev").cast("long").alias("listings_prev"), F.sum("new").cast("long").alias("listings_new"),
        F.sum("gained").cast("long").alias("gained"), F.sum("lost").cast("long").alias("lost"))
    return per_host.where((F.col("gained") > 0) | (F.col("lost") > 0))


def availability_trend_by_district(raw: DataFrame) -> DataFrame:
    """Per copy date and district: listings priced above zero (first line per id) and their
    exact median availability."""
    first = keep_first(raw, [DATE_COL, "id"], ["src_line"])
    priced = first.where(parse_number(F.col("price")) > 0)
    return (priced.groupBy(DATE_COL, label("neighbourhood_group").alias("neighbourhood_group"))
            .agg(F.count("*").alias("listings"), exact_median("availability_365").alias("median_availability"))
            .orderBy(DATE_COL, "neighbourhood_group"))


def listing_lifecycle(raw: DataFrame) -> DataFrame:
    """Per non-null listing id: first and last copy date containing it, copies containing it,
    copies missed between the first and the last, and the raw price text of its first line
    on the first and on the last date.

    Copy dates are numbered once (a handful of values, one per copy) so that the
    missed copies are a difference of positions; everything else is one aggregation
    per id over the first line of each (date, id).
    """
    _, position = _date_positions(raw)
    first = keep_first(raw.where(F.col("id").isNotNull()), [DATE_COL, "id"], ["src_line"])
    per_id = first.groupBy("id").agg(
        F.min(DATE_COL).alias("first_seen"), F.max(DATE_COL).alias("last_seen"),
        F.count("*").alias("snapshots"),
        F.min(position).alias("_first_pos"), F.max(position).alias("_last_pos"),
        F.min_by("price", DATE_COL).alias("entry_price"), F.max_by("price", DATE_COL).alias("exit_price"))
    missed = (F.col("_last_pos") - F.col("_first_pos") + 1 - F.col("snapshots")).cast("long")
    return per_id.select("id", "first_seen", "last_seen", "snapshots", missed.alias("missed_snapshots"),
                         "entry_price", "exit_price")


def _date_positions(raw: DataFrame) -> tuple[list, Column]:
    """The copy dates in order (a handful of values) and a column with each row's position."""
    dates = all_dates(raw)
    position = F.element_at(F.map_from_arrays(F.array(*[F.lit(d) for d in dates]),
                                              F.array(*[F.lit(i) for i in range(len(dates))])),
                            F.col(DATE_COL))
    return dates, position


def neighbourhood_supply_churn(raw: DataFrame) -> DataFrame:
    """Per neighbourhood and copy date: listings present, entering for the first time,
    returning after missing the previous copy, and leaving since the previous copy.

    A listing's neighbourhood is that of its first line on the date; a leaving listing
    counts for its neighbourhood on the last date it was present. The window runs per
    listing id over at most one row per copy date.
    """
    dates, position = _date_positions(raw)
    first = keep_first(raw.where(F.col("id").isNotNull()), [DATE_COL, "id"], ["src_line"])
    lines = first.select("id", position.alias("pos"), label("neighbourhood").alias("neighbourhood"))
    w = Window.partitionBy("id").orderBy("pos")
    marked = lines.select("id", "pos", "neighbourhood", F.lag("pos").over(w).alias("prev"),
                          F.lead("pos").over(w).alias("next"))
    present = marked.select(
        F.col("pos"), "neighbourhood", F.lit(1).alias("listings"),
        F.when(F.col("prev").isNull(), 1).otherwise(0).alias("entering"),
        F.when(F.col("prev") < F.col("pos") - 1, 1).otherwise(0).alias("returning"),
        F.lit(0).alias("leaving"))
    gone = (marked.where((F.col("pos") < len(dates) - 1)
                         & (F.col("next").isNull() | (F.col("next") > F.col("pos") + 1)))
            .select((F.col("pos") + 1).alias("pos"), "neighbourhood", F.lit(0).alias("listings"),
                    F.lit(0).alias("entering"), F.lit(0).alias("returning"), F.lit(1).alias("leaving")))
    day = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("pos") + 1)
    return (present.unionByName(gone).groupBy(day.alias(DATE_COL), "neighbourhood")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ["listings", "entering", "returning", "leaving"]])
            .orderBy(DATE_COL, "neighbourhood"))


# Listings a host must hold in one copy to count as a professional host.
PROFESSIONAL_MIN_LISTINGS = 10


def host_concentration_by_district(raw: DataFrame, min_listings: int = PROFESSIONAL_MIN_LISTINGS) -> DataFrame:
    """Per copy date and district: listings (first line per non-null id), those held by hosts
    with at least ``min_listings`` listings in that copy, and their share.

    Host sizes are counted per (date, host) and joined back, so the lines of a very
    large host meet one pre-aggregated row instead of forming one window partition.
    """
    first = keep_first(raw.where(F.col("id").isNotNull()), [DATE_COL, "id"], ["src_line"])
    lines = first.select(DATE_COL, "host_id", label("neighbourhood_group").alias("neighbourhood_group"))
    sizes = (lines.where(F.col("host_id").isNotNull()).groupBy(DATE_COL, "host_id")
             .agg(F.count("*").alias("_host_listings")))
    sized = lines.join(sizes, [DATE_COL, "host_id"], "left")
    professional = F.coalesce(F.col("_host_listings") >= min_listings, F.lit(False))
    return (sized.groupBy(DATE_COL, "neighbourhood_group")
            .agg(F.count("*").alias("listings"), F.count_if(professional).alias("professional_listings"))
            .withColumn("professional_share", F.col("professional_listings") / F.col("listings"))
            .orderBy(DATE_COL, "neighbourhood_group"))


# Days before a copy date within which a last review counts as recent activity.
RECENT_REVIEW_DAYS = 90


def review_activity_by_room_type(raw: DataFrame, days: int = RECENT_REVIEW_DAYS) -> DataFrame:
    """Per copy date and room type: listings priced above zero (first line per id), those
    whose last review falls within ``days`` days up to the copy date, and their share."""
    first = keep_first(raw, [DATE_COL, "id"], ["src_line"])
    priced = first.where(parse_number(F.col("price")) > 0)
    reviewed = parse_iso_day(F.col("last_review")).cast("date")
    recent = F.coalesce(reviewed.between(F.date_sub(F.col(DATE_COL), days), F.col(DATE_COL)), F.lit(False))
    return (priced.groupBy(DATE_COL, label("room_type").alias("room_type"))
            .agg(F.count("*").alias("listings"), F.count_if(recent).alias("recently_reviewed"))
            .withColumn("recent_share", F.col("recently_reviewed") / F.col("listings"))
            .orderBy(DATE_COL, "room_type"))


def reviews_received_by_district(raw: DataFrame) -> DataFrame:
    """Reviews received since earlier copies, per copy date and district.

    A listing's count is compared with the highest of its earlier copies: what it has above that
    came in, however many copies missed the listing, and a count that falls and recovers adds
    nothing. A first count has nothing to compare with. Lines without a count are left out.
    """
    lines = raw.where("id is not null").select(DATE_COL, "src_line", "id", "number_of_reviews", "neighbourhood_group")
    # In the order of id, date and line, one sort serves both the first lines and the comparison.
    first = keep_first(dealt_by(lines, "id"), ["id", DATE_COL], ["src_line"]).where("number_of_reviews is not null")
    earlier = Window.partitionBy("id").orderBy(DATE_COL).rowsBetween(Window.unboundedPreceding, -1)
    compared = first.withColumn("highest", F.max("number_of_reviews").over(earlier)).where("highest is not null")
    more = F.col("number_of_reviews") - F.col("highest")
    return compared.groupBy(DATE_COL, label("neighbourhood_group").alias("neighbourhood_group")).agg(
        F.count("*").alias("listings"), F.sum(F.greatest(more, F.lit(0))).alias("reviews_received"), F.count_if(more < 0).alias("falls"))


# --- queries of (session, input folder) -------------------------------------------------

def listing_price_drift_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price movement of listings present in the two newest copies, per neighbourhood."""
    return price_drift_by_neighbourhood(listings_raw(spark, source_dir))


def host_portfolio_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings gained and lost per host between the two newest copies."""
    return host_portfolio_changes(listings_raw(spark, source_dir))


def availability_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median availability per copy date and district."""
    return availability_trend_by_district(listings_raw(spark, source_dir))


def listing_lifecycle_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry, exit, presence and gaps of every listing across the dated copies."""
    return listing_lifecycle(listings_raw(spark, source_dir))


def neighbourhood_supply_churn_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings present, entering, returning and leaving per neighbourhood and copy date."""
    return neighbourhood_supply_churn(listings_raw(spark, source_dir))


def host_concentration_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of listings held by large hosts per copy date and district."""
    return host_concentration_by_district(listings_raw(spark, source_dir))


def review_activity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recently reviewed listings per room type and copy date."""
    return review_activity_by_room_type(listings_raw(spark, source_dir))


def reviews_received_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews received between dated copies per district."""
    return reviews_received_by_district(listings_raw(spark, source_dir))
