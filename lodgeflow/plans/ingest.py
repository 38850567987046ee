"""Extraction runs replayed from recorded transport responses.

The job list and the attempts its requests received are tables; a run is a
set of joins and per-job aggregations over them, so no request is sent from
a Spark task and one failing job never stops the others. Outcomes:

* a disabled job is ``skipped``; an unknown type, an API job without endpoint
  or a scrape job without URL is an ``error`` with no attempts;
* otherwise attempts 1..3 are read in order (repeated deliveries of one
  attempt count once, a missing attempt is a failure); the first 2xx makes
  the job ``ok``, three failures make it an ``error``.

Each ok job lands one JSON document: API bodies that parse as JSON are
stored as received, other bodies are wrapped as ``{"_raw_text": body}``, and
scraped pages are stored as ``{url, title, links, length_html}``. The landing
table and the manifest are partitioned by run id and written with dynamic
partition overwrite, so a retried task or a rerun of the same run id writes
each document once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeflow.functions.html import page_parts
from lodgeflow.functions.text import document_tag, job_name, slugify
from lodgeflow.functions.validation import json_probe
from lodgeflow.session import fresh_dir, warehouse_root
from lodgeflow.sources.tables import read_table

JOB_TYPES = ("api", "scrape")
MAX_ATTEMPTS = 3


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt id (repeated deliveries are identical copies)."""
    return attempts.dropDuplicates(["attempt_id"])


def api_document() -> Column:
    """The ``body`` if its ``_probe`` found valid JSON, else a wrapper around its text."""
    wrapped = F.to_json(F.struct(F.coalesce(F.col("body"), F.lit("")).alias("_raw_text")))
    return F.when(F.col("_probe.valid"), F.col("body")).otherwise(wrapped)


def manifest_rows(documents: DataFrame) -> DataFrame:
    """Manifest rows of landed documents; commas in paths are written as '_'."""
    return documents.select(
        "job_seq", "source", "type", F.translate("file_name", ",", "_").alias("path"),
        F.octet_length("document").cast("long").alias("bytes"),
        F.sha2(F.col("document"), 256).alias("sha256"))


class ExtractionRun:
    """Statuses, landed documents and manifest rows of one replayed run."""

    def __init__(self, jobs: DataFrame, attempts: DataFrame):
        self.jobs = jobs
        self.attempts = attempts

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "ExtractionRun":
        return cls(read_table(spark, source_dir, "extract_jobs"), read_table(spark, source_dir, "fetch_attempts"))

    # --- names ------------------------------------------------------------------------
    def names(self) -> DataFrame:
        return self.jobs.select("job_seq", slugify(job_name(F.col("name"))).alias("slug"))

    # --- successful responses -------------------------------------------------------------
    @cached_property
    def attempts_once(self) -> DataFrame:
        return unique_attempts(self.attempts)

    def _successes(self, job_type: str) -> DataFrame:
        typed_jobs = self.jobs.where(F.col("type") == job_type).select("job_seq")
        return (self.attempts_once.where(is_success(F.col("status_code")))
                .join(typed_jobs, "job_seq", "left_semi"))

    def api_payloads(self) -> DataFrame:
        """Decoded API bodies: the body when it is JSON, else a ``_raw_text`` wrapper."""
        probed = self._successes("api").withColumn("_probe", json_probe(F.col("body")))
        return probed.select("attempt_id", "job_seq", "requested_at", "body",
                             F.col("_probe.valid").alias("is_json"), api_document().alias("payload"))

    def pages(self) -> DataFrame:
        """Title, length and links of every successful scrape response."""
        ok = self._successes("scrape")
        parsed = ok.withColumn("_page", page_parts(F.col("body")))
        return parsed.select(
            "attempt_id", "job_seq", "requested_at", "url",
            F.col("_page.title").alias("title"),
            F.char_length("body").cast("long").alias("length_html"),
            F.col("_page.links").alias("links"))

    # --- statuses -----------------------------------------------------------------------------
    def statuses(self) -> DataFrame:
        """One row per job with its outcome."""
        return self._outcomes.drop("_attempt_id")

    @cached_property
    def _outcomes(self) -> DataFrame:
        """Statuses with the id of each job's first successful attempt; reads no response bodies."""
        att = (self.attempts_once.where(F.col("attempt").between(1, MAX_ATTEMPTS))
               .select("job_seq", "attempt", "attempt_id", "requested_at", "status_code", "error"))
        ok = is_success(F.col("status_code"))
        per_job = att.groupBy("job_seq").agg(
            F.min(F.when(ok, F.struct("attempt", "requested_at", "attempt_id"))).alias("_first_ok"),
            F.max(F.struct("attempt", "status_code", "error")).alias("_last"))
        jobs = self.jobs.select(
            "job_seq", job_name(F.col("name")).alias("name"), "type",
            F.coalesce(F.col("enabled"), F.lit(True)).alias("_enabled"), "endpoint", "url")
        j = jobs.join(per_job, "job_seq", "left")
        config_error = (F.when(~F.coalesce(F.col("type").isin(*JOB_TYPES), F.lit(False)),
                               F.concat(F.lit("unknown job type: "), F.coalesce(F.col("type"), F.lit("null"))))
                        .when((F.col("type") == "api") & F.col("endpoint").isNull(), F.lit("api job without endpoint"))
                        .when((F.col("type") == "scrape") & F.col("url").isNull(), F.lit("scrape job without url")))
        last = F.col("_last")
        failure = F.concat(
            F.lit(f"failed after {MAX_ATTEMPTS} attempts: "),
            F.coalesce(last["error"], F.concat(F.lit("HTTP "), last["status_code"].cast("string")),
                       F.lit("no response")))
        status = (F.when(~F.col("_enabled"), F.lit("skipped"))
                  .when(config_error.isNotNull(), F.lit("error"))
                  .when(F.col("_first_ok").isNotNull(), F.lit("ok"))
                  .otherwise(F.lit("error")))
        attempts = (F.when(~F.col("_enabled") | config_error.isNotNull(), F.lit(0))
                    .when(F.col("_first_ok").isNotNull(), F.col("_first_ok.attempt"))
                    .otherwise(F.lit(MAX_ATTEMPTS))).cast("int")
        slug = slugify(F.col("name"))
        j = j.withColumn("status", status)
        return j.select(
            "job_seq", "name", "type", "status", attempts.alias("attempts"),
            F.when(F.col("status") == "ok",
                   F.concat(slug, F.lit("_"), document_tag(F.col("_first_ok.requested_at")), F.lit(".json")))
            .alias("file_name"),
            F.when(F.col("status") == "error", F.coalesce(config_error, failure)).alias("error"),
            F.col("_first_ok.attempt_id").alias("_attempt_id"))

    # --- landed documents and manifest ------------------------------------------------------------
    def documents(self) -> DataFrame:
        """One landed document per ok job: source slug, type, file name and stored text.

        Each job's successful attempt is chosen first; only the bodies of chosen attempts
        are then moved and parsed.
        """
        chosen = self._outcomes.where(F.col("status") == "ok").select(
            F.col("_attempt_id").alias("attempt_id"), "job_seq", slugify(F.col("name")).alias("source"), "type", "file_name")
        bodies = (self.attempts.select("attempt_id", "url", "body").join(chosen, "attempt_id")
                  .dropDuplicates(["attempt_id"]))
        api = F.col("type") == "api"
        parsed = (bodies.withColumn("_probe", json_probe(F.when(api, F.col("body"))))
                  .withColumn("_page", page_parts(F.when(~api, F.col("body")))))
        page = F.struct("url", "_page.title", "_page.links", F.char_length("body").cast("long").alias("length_html"))
        document = F.when(api, api_document()).otherwise(F.to_json(page, {"ignoreNullFields": "false"}))
        return parsed.select("job_seq", "source", "type", "file_name", document.alias("document"))

    def manifest_entries(self) -> DataFrame:
        """Manifest rows of the landed documents: size and SHA-256 of the stored text."""
        return manifest_rows(self.documents())

    def text_landings(self) -> DataFrame:
        """Plain-text (non-JSON) API bodies as ``.txt`` landings."""
        names = self.names()
        txt = self.api_payloads().where(~F.col("is_json")).join(names, "job_seq")
        text = F.coalesce(F.col("body"), F.lit(""))
        return txt.select(
            "attempt_id",
            F.concat(F.col("slug"), F.lit("_"), document_tag(F.col("requested_at")), F.lit(".txt")).alias("file_name"),
            text.alias("text"), F.octet_length(text).cast("long").alias("bytes"))

    def land(self, landing_root: str, run_id: str) -> dict[str, str]:
        """Write this run's documents, then its manifest rows, under ``landing_root``.

        Both tables are partitioned by ``run_id``; rewriting the same run replaces its
        partition, so documents and manifest rows are written once per run. Manifest
        sizes and digests are computed from the stored documents as read back.
        """
        spark = self.jobs.sparkSession
        paths = {"documents": f"{landing_root}/documents", "manifest": f"{landing_root}/manifest"}
        (self.documents().select("*", F.lit(run_id).alias("run_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(paths["documents"]))
        stored = spark.read.parquet(paths["documents"]).where(F.col("run_id") == run_id)
        (manifest_rows(stored).select("*", F.lit(run_id).alias("run_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(paths["manifest"]))
        return paths

    def land_text(self, landing_root: str, run_id: str) -> str:
        path = f"{landing_root}/text"
        (self.text_landings().select("*", F.lit(run_id).alias("run_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
        return path


def _run_id() -> str:
    return fresh_dir("", "run").rsplit("/", 1)[-1]


PAGE_USER_AGENT = "Mozilla/5.0 (compatible; ELT-Extractor/1.0; +https://example.org)"


def planned_requests(jobs: DataFrame) -> DataFrame:
    """The request of every job that would send one.

    API jobs send a POST unless their method is GET or missing. Page requests carry a
    browser-like agent header, except where the job has its own.
    """
    api = F.col("type") == "api"
    target = F.when(api, F.col("endpoint")).when(F.col("type") == "scrape", F.col("url"))
    is_get = ~api | (F.upper(F.coalesce(F.nullif("method", F.lit("")), F.lit("GET"))) == "GET")
    agent = F.create_map(F.lit("User-Agent"), F.lit(PAGE_USER_AGENT))
    has_agent = F.exists(F.map_keys("headers"), lambda name: F.lower(name) == "user-agent")
    page_headers = F.when(F.col("headers").isNull(), agent).when(has_agent, F.col("headers")).otherwise(
        F.map_concat("headers", agent))
    return jobs.where(F.coalesce("enabled", F.lit(True)) & (target != "")).select(
        "job_seq", F.when(is_get, "GET").otherwise("POST").alias("method"), target.alias("url"),
        F.when(api, F.col("params")).alias("params"),
        F.when(api, F.col("headers")).otherwise(page_headers).alias("headers"),
        F.when(api, F.col("json")).alias("json"))


def failure_kind(status: Column) -> Column:
    """Outcome class of one attempt: ok, client_error, rate_limited, server_error or no_response."""
    return (F.when(status.between(200, 299), F.lit("ok"))
            .when(status == 429, F.lit("rate_limited"))
            .when(status.between(400, 499), F.lit("client_error"))
            .when(status >= 500, F.lit("server_error"))
            .when(status.isNull(), F.lit("no_response"))
            .otherwise(F.lit("other")))


def fetch_failure_summary(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per job-name slug: distinct attempts, attempts by outcome class, and jobs that had
    attempts but never succeeded. Repeated deliveries of an attempt count once."""
    names = jobs.select("job_seq", slugify(job_name(F.col("name"))).alias("source"))
    kinds = (unique_attempts(attempts)
             .select("job_seq", failure_kind(F.col("status_code")).alias("kind")))
    per_job = kinds.groupBy("job_seq").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("kind") == "ok").alias("ok"),
        F.count_if(F.col("kind") == "client_error").alias("client_errors"),
        F.count_if(F.col("kind") == "rate_limited").alias("rate_limited"),
        F.count_if(F.col("kind") == "server_error").alias("server_errors"),
        F.count_if(F.col("kind") == "no_response").alias("no_response"))
    joined = per_job.join(names, "job_seq", "left").withColumn(
        "source", F.coalesce(F.col("source"), F.lit("unknown-job")))
    return (joined.groupBy("source").agg(
        F.sum("attempts").cast("long").alias("attempts"), F.sum("ok").cast("long").alias("ok"),
        F.sum("client_errors").cast("long").alias("client_errors"),
        F.sum("rate_limited").cast("long").alias("rate_limited"),
        F.sum("server_errors").cast("long").alias("server_errors"),
        F.sum("no_response").cast("long").alias("no_response"),
        F.count_if(F.col("ok") == 0).cast("long").alias("jobs_never_ok"))
        .orderBy(F.col("jobs_never_ok").desc(), "source"))


# --- queries of (session, input folder) -------------------------------------------------

def raw_document_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slug of every job name."""
    return ExtractionRun.from_source(spark, source_dir).names()


def extract_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry run of the job list: what each job would request."""
    return planned_requests(read_table(spark, source_dir, "extract_jobs"))


def api_payload_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON payloads to land for successful API responses."""
    return ExtractionRun.from_source(spark, source_dir).api_payloads().select("attempt_id", "is_json", "payload")


def page_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, length and links of successful scrape responses."""
    return (ExtractionRun.from_source(spark, source_dir).pages()
            .select("attempt_id", "url", "title", "length_html", "links"))


def raw_extract_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the job list, land the documents and manifest rows, report one status per job."""
    run = ExtractionRun.from_source(spark, source_dir)
    run.land(warehouse_root(spark) + "/raw/landing", _run_id())
    return run.statuses()


def landing_manifest_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest rows appended for the documents of a replayed run."""
    run_id = _run_id()
    paths = ExtractionRun.from_source(spark, source_dir).land(warehouse_root(spark) + "/raw/landing", run_id)
    return spark.read.parquet(paths["manifest"]).where(F.col("run_id") == run_id).drop("run_id")


def raw_text_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain-text API bodies landed as text files, appended to the text landing table."""
    run = ExtractionRun.from_source(spark, source_dir)
    run.land_text(warehouse_root(spark) + "/raw/landing", _run_id())
    return run.text_landings()


def fetch_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extraction health per source: attempts by outcome and jobs that never succeeded."""
    run = ExtractionRun.from_source(spark, source_dir)
    return fetch_failure_summary(run.jobs, run.attempts)
