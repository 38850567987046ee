"""Turns raw documents into a tokenised training set, one stage after another.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables. All but the last return the columns of ``documents``; the last returns where each
document's token ids lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeflow.llm import decontaminate, language_id, queries, simhash_dedup, source_mix
from lodgeflow.session import materialize

LANGUAGES = ("de", "en", "es", "fr")
LEAST_CERTAINTY = 0.5


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the model finds to be in one of ``LANGUAGES``, with at least ``LEAST_CERTAINTY``.

    The others go: texts in other languages that the labels name, texts that could be in
    several languages alike, and null, empty and letterless ones.
    """
    model = language_id.fit_language_model(docs)
    if not model.labels:  # without labelled documents no text has a predicted language
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(docs.select(F.struct(*docs.columns).alias("_doc"), F.col("text").alias("_text")), model, "_text")
    return found.filter(F.col("lang_pred").isin(*LANGUAGES) & (F.col("score") >= LEAST_CERTAINTY)).select("_doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, null last.

    Rows are told apart by a number of their own, as ids can be null or repeat. The numbered
    rows are stored, so that each keeps its number.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents").frame
    ranked = numbered.withColumn("_rank", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row"))
    groups = simhash_dedup.near_duplicate_groups(ranked, "_rank")
    return numbered.join(groups.filter("_rank = component_id").select("_rank._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.find_benchmark_passages(docs, benchmark).filter(~decontaminate.contaminated()).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and leave out documents so that sources have their target share of words.

    A document has one row, under its own id, for each pass over its source that takes
    any of it.
    """
    return source_mix.mixed_documents(docs, source_mix.mix_sources(docs))


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids as binary shards and return each document's place in them."""
    return queries.store_and_read(spark, docs)


STAGES = [
    ("language ID", keep_wanted_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("token store", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_")).frame
    return docs
