"""Flattening landed JSON documents into relational staging tables.

A document's file name picks its flattener (first matching prefix). Only
routed documents are checked for validity, with Python's strict JSON rules,
and only valid JSON objects are flattened; the extraction itself is JVM-side
``from_json`` with ``json_object_keys`` telling an absent key from an explicit
null. Repeated documents give repeated rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeflow.functions.validation import json_probe
from lodgeflow.sources.warehouse import Warehouse
from lodgeflow.sources.tables import read_table

# File-name prefixes (of the name without its .json suffix) and the flattener each
# selects; the first match wins and prefixes compare exactly, case included.
DOCUMENT_ROUTES = [
    ("httpbin_get_ip", "ip"),
    ("httpbin_get_headers", "headers"),
    ("python_org_home", "page"),
    ("httpbin_html", "page"),
]

DOCUMENT_SCHEMA = ("struct<origin:string,headers:map<string,string>,url:string,title:string,"
                   "length_html:bigint,links:array<struct<text:string,href:string>>>")

FLAT_SCHEMAS = {
    "external_ip": "origin string",
    "external_headers": "key string, value string",
    "external_pages": "url string, title string, length_html bigint, source_file string",
    "external_page_links": "text string, href string, source_file string",
}


def route_of(file_name: Column, routes: list[tuple[str, str]] = DOCUMENT_ROUTES) -> Column:
    """Route of a landed file name, NULL when no prefix matches."""
    stem = F.regexp_replace(file_name, r"\.json$", "")
    expr = None
    for prefix, route in routes:
        cond = stem.startswith(prefix)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr


def _present_or(keys: Column, key: str, value: Column, absent: Column) -> Column:
    return F.when(F.array_contains(keys, key), value).otherwise(absent)


class DocumentFlattener:
    """Routes, validity and flat tables of one set of landed documents."""

    def __init__(self, documents: DataFrame, routes: list[tuple[str, str]] = DOCUMENT_ROUTES):
        self.documents = documents
        self.routes = routes

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "DocumentFlattener":
        return cls(read_table(spark, source_dir, "raw_documents"))

    def routes_table(self) -> DataFrame:
        return self.documents.select("doc_id", "file_name", route_of(F.col("file_name"), self.routes).alias("route"))

    @cached_property
    def routed(self) -> DataFrame:
        """Routed documents with strict validity and the parsed top level."""
        docs = (self.documents.select("doc_id", "file_name", "payload",
                                      route_of(F.col("file_name"), self.routes).alias("route"))
                .where(F.col("route").isNotNull()))
        probed = docs.withColumn("_probe", json_probe(F.col("payload")))
        return probed.select(
            "doc_id", "file_name", "route", "payload",
            F.col("_probe.valid").alias("valid"), F.col("_probe.is_object").alias("is_object"),
            F.coalesce("_probe.standard", "payload").alias("standard"))

    def _objects(self, route: str) -> DataFrame:
        rows = self.routed.where((F.col("route") == route) & F.col("is_object"))
        return rows.select("file_name", F.json_object_keys("standard").alias("_keys"),
                           F.from_json("standard", DOCUMENT_SCHEMA).alias("_doc"))

    def ip_rows(self) -> DataFrame:
        d = self._objects("ip")
        return d.select(_present_or(F.col("_keys"), "origin", F.col("_doc.origin"), F.lit("")).alias("origin"))

    def header_rows(self) -> DataFrame:
        d = self._objects("headers")
        return d.select(F.explode("_doc.headers").alias("key", "value"))

    def pages(self) -> DataFrame:
        d = self._objects("page")
        k = F.col("_keys")
        return d.select(
            _present_or(k, "url", F.col("_doc.url"), F.lit("")).alias("url"),
            _present_or(k, "title", F.col("_doc.title"), F.lit("")).alias("title"),
            _present_or(k, "length_html", F.col("_doc.length_html"), F.lit(0).cast("bigint")).alias("length_html"),
            F.col("file_name").alias("source_file"))

    def page_links(self) -> DataFrame:
        d = self._objects("page")
        links = d.select("file_name", F.explode("_doc.links").alias("_link"))
        return links.select(F.col("_link.text").alias("text"), F.col("_link.href").alias("href"),
                            F.col("file_name").alias("source_file"))

    def unparsable(self) -> DataFrame:
        return self.routed.where(~F.col("valid"))

    def flat_tables(self) -> dict[str, DataFrame]:
        return {
            "external_ip": self.ip_rows(),
            "external_headers": self.header_rows(),
            "external_pages": self.pages(),
            "external_page_links": self.page_links(),
        }


# --- queries of (session, input folder) -------------------------------------------------

def document_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattener route of every landed document."""
    return DocumentFlattener.from_source(spark, source_dir).routes_table()


def external_ip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One origin value per valid IP echo document."""
    return Warehouse(spark).write(DocumentFlattener.from_source(spark, source_dir).ip_rows(), "staging", "external_ip")


def external_header_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per header entry of valid header echo documents."""
    return Warehouse(spark).write(DocumentFlattener.from_source(spark, source_dir).header_rows(), "staging", "external_headers")


def external_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One metadata row per valid page document."""
    return Warehouse(spark).write(DocumentFlattener.from_source(spark, source_dir).pages(), "staging", "external_pages")


def external_page_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per link of valid page documents."""
    return Warehouse(spark).write(DocumentFlattener.from_source(spark, source_dir).page_links(), "staging", "external_page_links")
