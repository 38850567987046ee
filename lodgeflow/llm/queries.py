"""The corpus operators applied to a folder of tables, with production settings.

Each function takes the session and the folder, reads whole tables (``documents``, ``labels``,
``benchmark``, ``pages``) and returns one row per document or page. Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeflow.llm import (decontaminate, hash_ring, language_id, line_quality, merkle_manifest, personal_data, quality_classifier,
                           simhash_dedup, source_mix, token_alignment, token_counts, token_store, url_filter)
from lodgeflow.session import checkpoint_root, fresh_dir

SHARDS = 16
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by id, from which no model learns."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def line_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the line-first cleaning verdict of every document."""
    return line_quality.clean_lines(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_failed_words")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out()))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the store."""
    return store_and_read(spark, _table(spark, sf_dir, "documents"))


def store_and_read(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents to a new token store and look every one of them up by its key."""
    root = fresh_dir(checkpoint_root(spark), "token_store")
    token_store.write_token_store(docs, root, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_store.read_token_store(spark, root, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Output shard and slot of every document, with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return hash_ring.shard_rows(docs, SHARDS, order=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return source_mix.words_taken(source_mix.mix_sources(_table(spark, sf_dir, "documents")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = decontaminate.find_benchmark_passages(
        _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs, labels = _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "labels")
    model = quality_classifier.fit_quality_model(docs, labels.filter(~held_out()))
    return quality_classifier.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitting rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, with the table that answers other token limits."""
    return token_counts.add_token_counts(
        _table(spark, sf_dir, "documents").select("doc_id", "text"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select(
            "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "prefix_chars", "prefix_tokens")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest and inclusion proof of every document, and whether the proof finds changed rows.

    A seventh of the documents, by id, are checked as if their ``n_chars`` had been one more.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaf, changed_leaf = (merkle_manifest.leaf_digest(*fields[:3], n_chars, fields[4]) for n_chars in (fields[3], fields[3] + 1))
    leaves = _table(spark, sf_dir, "documents").select(
        "doc_id", "lang", leaf.alias("digest"), F.when(changed, changed_leaf).alias("changed_digest"))
    proofs, root = merkle_manifest.merkle_proofs(leaves, "lang", ["doc_id"])
    hexed, found = merkle_manifest.hexed, merkle_manifest.folded(F.coalesce("changed_digest", "digest"), F.col("path"))
    return proofs.select(
        "doc_id", hexed("digest").alias("leaf"), hexed("subroot").alias("subroot"), hexed(F.lit(root)).alias("root"),
        F.sha2(merkle_manifest.siblings(F.col("path")), 256).alias("proof_sha256"), hexed(found).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    aligned = token_alignment.align_tokens(
        _table(spark, sf_dir, "documents").select("doc_id", "text"),
        *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' matches, and all spans."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_field_model(docs))
    sure = F.filter("spans", lambda s: s["sure"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
