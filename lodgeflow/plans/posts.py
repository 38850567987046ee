"""Posts from landed lists of posts: one row per post, in its newest known version."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lodgeflow.session import materialize
from lodgeflow.sources.tables import read_table
from lodgeflow.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POST_LISTS = "jsonplaceholder_posts"  # file names of landed post lists start with this
POST = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("post_id", T.LongType()),
                     T.StructField("title", T.StringType()), T.StructField("body", T.StringType())])
POSTS = T.StructType([T.StructField("posts", T.ArrayType(POST)), T.StructField("skipped", T.LongType()),
                      T.StructField("error", T.StringType())])


def is_key(value) -> bool:
    return type(value) is int and -(1 << 63) <= value < 1 << 63


def as_text(value) -> str | None:
    """A string as it is (half a surrogate pair becomes '?'); other values as JSON text."""
    if value is None:
        return None
    return (value if isinstance(value, str) else json.dumps(value)).encode("utf-8", "replace").decode("utf-8")


def read_posts(payload: str | None) -> tuple[list[tuple], int, str | None]:
    """(posts in order, elements that are no posts, error) of one document."""
    try:
        value = json.loads(payload or "")
    except (ValueError, RecursionError) as exc:
        return [], 0, str(exc)
    if not isinstance(value, list):
        return [], 0, "not a list"
    posts = [(p["userId"], p["id"], as_text(p.get("title")), as_text(p.get("body")))
             for p in value if isinstance(p, dict) and is_key(p.get("userId")) and is_key(p.get("id"))]
    return posts, len(value) - len(posts), None


@F.pandas_udf(POSTS)
def posts_of(payloads: pd.Series) -> pd.DataFrame:
    rows = [read_posts(p) for p in payloads]
    return pd.DataFrame([([dict(zip(POST.names, p, strict=True)) for p in posts], skipped, error) for posts, skipped, error in rows],
                        columns=POSTS.names)


def parse_post_lists(documents: DataFrame) -> DataFrame:
    """Landed post lists with their ``posts``, the number of elements ``skipped`` and any ``error``."""
    lists = documents.where(F.col("file_name").startswith(POST_LISTS))
    return lists.select("doc_id", "file_name", "fetched_at", posts_of("payload").alias("p")).select(
        "doc_id", "file_name", "fetched_at", "p.*")


def newest_posts(parsed: DataFrame) -> DataFrame:
    """One row per user and post id; the newest document decides, then the last place in its list."""
    rows = parsed.select("doc_id", "fetched_at", F.posexplode("posts").alias("place", "post"))
    newest = F.max_by(F.struct("post.title", "post.body"), F.struct("fetched_at", "doc_id", "place"))
    return (rows.groupBy(F.col("post.user_id").alias("user_id"), F.col("post.post_id").alias("post_id"))
            .agg(newest.alias("v"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
            .select("user_id", "post_id", "v.title", "v.body", "first_fetched_at", "last_fetched_at"))


def external_posts_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the newest version of every landed post; documents with unreadable parts are listed apart."""
    parsed = materialize(parse_post_lists(read_table(spark, source_dir, "raw_documents")), "post_lists").frame
    warehouse = Warehouse(spark)
    warehouse.write(parsed.where("error is not null or skipped > 0").drop("posts"), "staging", "external_posts_rejected")
    return warehouse.write(newest_posts(parsed), "staging", "external_posts")
