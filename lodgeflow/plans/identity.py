"""Same things under different names: listings that came back under a new id, and labels with several spellings."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from lodgeflow.operators.dedup import keep_first
from lodgeflow.operators.groups import chain_starts, linked_groups
from lodgeflow.operators.keys import dealt_by
from lodgeflow.session import materialize
from lodgeflow.sources.snapshots import DATE_COL, all_dates
from lodgeflow.sources.tables import listings_raw

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABEL_COLUMNS = ("neighbourhood_group", "neighbourhood", "room_type")
SHORTEST_TYPO = 5  # labels with fewer characters differ too easily by one


# --- listings under a new id ----------------------------------------------------------

def name_words(name: Column) -> Column:
    """Different words of a title in order: runs of letters and digits, in lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def similar_titles(titles: DataFrame) -> DataFrame:
    """Pairs (``words``, ``earlier_words``) of titles of one host and neighbourhood that share three fifths of their words or more.

    Two such titles have a word in common among the first few of each, if the rarest come
    first. Only titles that share one of those words are compared.
    """
    place = ["host_id", "neighbourhood"]
    words = titles.withColumn("word", F.explode("words"))
    rarity = words.groupBy(*place, "word").agg(F.count("*").alias("titles"))
    size = F.size("words")
    told = (words.join(rarity, [*place, "word"])
            .withColumn("at", F.row_number().over(Window.partitionBy(*place, "words").orderBy("titles", "word")))
            .where(F.col("at") <= size - F.floor((3 * size + 4) / 5) + 1).select(*place, "word", "words"))
    pairs = told.join(told.withColumnRenamed("words", "earlier_words"), [*place, "word"]).drop("word").distinct()
    shared = F.size(F.array_intersect("words", "earlier_words"))
    either = F.size("words") + F.size("earlier_words") - shared
    return pairs.where(5 * shared >= 3 * either).withColumn("similarity", shared / either)


def relisted(raw: DataFrame) -> DataFrame:
    """Listings that continue another: same host and neighbourhood, a similar title, first seen after the other was last seen.

    Of several candidates the most similar counts, then the one seen last, then the smallest id.
    ``original_id`` is where the chain of continued listings begins. Listings with equal titles
    and dates have the same predecessor, which is looked up once for all of them.
    """
    dates = all_dates(raw)
    oldest, newest = (F.lit(dates[0]), F.lit(dates[-1])) if dates else (F.lit(None), F.lit(None))
    columns = ["host_id", "neighbourhood", "name"]
    lines = keep_first(dealt_by(raw.where("id is not null").select(DATE_COL, "src_line", "id", *columns), "id"), ["id", DATE_COL], ["src_line"])

    def told(line: str) -> Column:
        return F.struct(f"{line}.host_id", f"{line}.neighbourhood", name_words(F.col(f"{line}.name")).alias("words")).alias(line)

    # Most listings are in the first and the last copy: they continue none, and none continues them.
    stays = materialize(lines.groupBy("id").agg(
        F.min(DATE_COL).alias("first_seen"), F.max(DATE_COL).alias("last_seen"),
        F.min_by(F.struct(*columns), DATE_COL).alias("begin"), F.max_by(F.struct(*columns), DATE_COL).alias("end"))
        .where((F.col("first_seen") > oldest) | (F.col("last_seen") < newest))
        .select("id", "first_seen", "last_seen", told("begin"), told("end")), "listing_stays").frame

    def side(line: str, day: str) -> DataFrame:
        return stays.select("id", day, f"{line}.*").where("host_id is not null and neighbourhood is not null and size(words) > 0")

    place = ["host_id", "neighbourhood"]
    begun, ended = side("begin", "first_seen").where(F.col("first_seen") > oldest), side("end", "last_seen").where(F.col("last_seen") < newest)
    titles = begun.select(*place, "words").unionByName(ended.select(*place, "words")).distinct()
    earlier = ended.groupBy(*place, F.col("words").alias("earlier_words"), "last_seen").agg(F.min("id").alias("earlier_id"))
    starts = begun.select(*place, "words", "first_seen").distinct()
    best = F.max(F.struct("similarity", "last_seen", (-F.col("earlier_id")).alias("rank"))).alias("best")
    chosen = (starts.join(similar_titles(titles), [*place, "words"]).join(earlier, [*place, "earlier_words"])
              .where("last_seen < first_seen").groupBy(*place, "words", "first_seen").agg(best))
    steps = begun.join(chosen, [*place, "words", "first_seen"]).select(
        F.col("id").alias("node"), (-F.col("best.rank")).alias("before"), "first_seen", "best.similarity")
    # Each step goes to an earlier date, so a chain has fewer steps than there are dates.
    return chain_starts(materialize(steps, "relisted").frame, len(dates)).select(
        F.col("node").alias("id"), F.col("before").alias("previous_id"), F.col("start").alias("original_id"), "first_seen", "similarity")


# --- spellings of a label ---------------------------------------------------------------

def plain_form(label: str) -> str:
    """A label in lower case, without accents and surplus white space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", label.lower()) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.strip())


@F.pandas_udf(T.StringType())
def _plain_forms(labels: pd.Series) -> pd.Series:
    return labels.map(plain_form)


def typo_links(forms: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between forms of a column that differ by one character which is no digit.

    Each form is cut at every such character. Forms that leave the same rest at the same place
    differ by a replacement, and are linked to the smallest of them. A rest that is itself a
    form differs by a deletion.
    """
    long = forms.where(F.char_length("form") >= SHORTEST_TYPO)
    cut = (long.withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("form"))))
           .where(~F.expr("substring(form, at, 1)").rlike(r"\p{Nd}"))
           .withColumn("rest", F.expr("concat(substring(form, 1, at - 1), substring(form, at + 1))")))
    node = F.struct("column_name", "form")
    smallest = cut.groupBy("column_name", "at", "rest").agg(F.min("form").alias("low"))
    replaced = cut.join(smallest, ["column_name", "at", "rest"]).where("form != low").select(
        node.alias("a"), F.struct("column_name", F.col("low").alias("form")).alias("b"))
    shorter = long.select("column_name", F.col("form").alias("rest"))
    deleted = cut.join(shorter, ["column_name", "rest"]).select(node.alias("a"), F.struct("column_name", F.col("rest").alias("form")).alias("b"))
    return replaced.unionByName(deleted).distinct()


def label_proposals(raw: DataFrame) -> DataFrame:
    """One spelling for each group of labels that differ by case, spacing, accents or one typing error: the most frequent one."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in LABEL_COLUMNS)))
    counted = raw.select(pairs.alias("p")).select("p.*").where("label is not null").groupBy("column_name", "label").agg(F.count("*").alias("lines"))
    labels = materialize(counted.withColumn("form", _plain_forms("label")), "labels").frame
    groups = linked_groups(typo_links(labels.select("column_name", "form").distinct()))
    grouped = labels.join(groups, F.struct("column_name", "form") == F.col("node"), "left").withColumn(
        "form", F.coalesce("root.form", "form"))
    # Most lines first, then the smallest label in byte order, which is also code point order.
    best = grouped.groupBy("column_name", "form", "lines").agg(F.min("label").alias("label")).groupBy("column_name", "form").agg(
        F.max_by("label", "lines").alias("proposed_label"))
    return grouped.join(best, ["column_name", "form"]).select("column_name", "label", "lines", "proposed_label")


# --- queries of (session, input folder) -------------------------------------------------

def relisted_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that came back under a new id, with the id they continue and their first one."""
    return relisted(listings_raw(spark, source_dir))


def area_label_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed spelling for every district, neighbourhood and room-type label of any copy."""
    return label_proposals(listings_raw(spark, source_dir))
