"""Replayed extraction runs: statuses, decoded payloads, landed documents and manifest rows."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from lodgeflow.plans import ingest, ingest_sql
from lodgeflow.plans.ingest import ExtractionRun

JOB_SCHEMA = ("job_seq bigint, type string, name string, enabled boolean, endpoint string, url string, "
              "method string, params map<string,string>, headers map<string,string>, json string")
ATTEMPT_SCHEMA = ("attempt_id bigint, job_seq bigint, url string, attempt int, requested_at timestamp_ntz, "
                  "status_code int, error string, content_type string, body string")
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["raw_document_names", "raw_extract_run"])
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    df = getattr(ExtractionRun.from_source(spark, folder), "names" if name == "raw_document_names" else "statuses")()
    assert_same_rows(df, folder, getattr(ingest_sql, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def scripted(spark):
    # Made-up job list and transport responses: every outcome the run distinguishes.
    jobs = [
        (1, "api", "Rates API/v2 ", None, "http://api/ok", None, "get", None, None, None),
        (2, "api", "flaky", True, "http://api/flaky", None, "POST", None, None, None),
        (3, "api", "gone", True, "http://api/404", None, None, None, None, None),
        (4, "api", "text", True, "http://api/text", None, "PUT", None, None, None),
        (5, "scrape", "python_org_home", True, None, "http://site/", None, None, None, None),
        (6, "api", "off", False, "http://api/off", None, None, None, None, None),
        (7, "ftp", "odd type", True, "ftp://x", None, None, None, None, None),
        (8, "api", None, True, None, None, None, None, None, None),
        (9, "API", "upper", True, "http://api/upper", None, None, None, None, None),
        (10, "scrape", "", True, "http://x", None, None, None, None, None),
    ]
    page = '<html><title> Home </title><a href="/a">A</a><a href="/b">B <i>b</i></a></html>'
    attempts = [
        (1, 1, "http://api/ok", 1, T0, 200, None, "application/json", '{"v": 1, "ñ": null}'),
        (2, 2, "http://api/flaky", 1, T0, 500, None, None, "err"),
        (3, 2, "http://api/flaky", 2, T0 + dt.timedelta(seconds=2), None, "timeout", None, None),
        (4, 2, "http://api/flaky", 3, T0 + dt.timedelta(seconds=6), 200, None, None, "[1, 2]"),
        (4, 2, "http://api/flaky", 3, T0 + dt.timedelta(seconds=6), 200, None, None, "[1, 2]"),
        (5, 3, "http://api/404", 1, T0, 404, None, None, "no"),
        (6, 3, "http://api/404", 2, T0, 404, None, None, "no"),
        (7, 3, "http://api/404", 3, T0, 404, None, None, "no"),
        (8, 4, "http://api/text", 1, T0, 200, None, "text/plain", 'plain "quoted" text'),
        (9, 5, "http://site/", 2, T0 + dt.timedelta(seconds=1), 200, None, "text/html", page),
        (10, 6, "http://api/off", 1, T0, 200, None, None, "{}"),
    ]
    return ExtractionRun(spark.createDataFrame(jobs, JOB_SCHEMA), spark.createDataFrame(attempts, ATTEMPT_SCHEMA))


def test_statuses(scripted):
    got = {r["job_seq"]: (r["name"], r["status"], r["attempts"], r["file_name"], r["error"] is not None)
           for r in scripted.statuses().collect()}
    assert got[1] == ("Rates API/v2 ", "ok", 1, "rates-api-v2_20260901T120000Z.json", False)
    assert got[2] == ("flaky", "ok", 3, "flaky_20260901T120006Z.json", False)
    assert got[3] == ("gone", "error", 3, None, True)
    assert got[4][1:3] == ("ok", 1)
    assert got[5] == ("python_org_home", "ok", 2, "python_org_home_20260901T120001Z.json", False)
    assert got[6] == ("off", "skipped", 0, None, False)
    assert got[7][1:3] == ("error", 0) and got[9][1:3] == ("error", 0)
    assert got[8] == ("job", "error", 0, None, True)
    assert got[10] == ("job", "error", 0, None, True)


def test_documents_and_manifest(spark, scripted, tmp_path):
    docs = {r["job_seq"]: r for r in scripted.documents().collect()}
    assert set(docs) == {1, 2, 4, 5}
    page = json.loads(docs[5]["document"])
    assert page == {"url": "http://site/", "title": "Home", "length_html": 79,
                    "links": [{"text": "A", "href": "/a"}, {"text": "Bb", "href": "/b"}]}
    assert json.loads(docs[1]["document"]) == {"v": 1, "ñ": None}
    assert json.loads(docs[4]["document"]) == {"_raw_text": 'plain "quoted" text'}
    paths = scripted.land(str(tmp_path / "landing"), "run-1")
    scripted.land(str(tmp_path / "landing"), "run-1")
    stored = spark.read.parquet(paths["documents"])
    manifest = spark.read.parquet(paths["manifest"])
    assert stored.count() == 4 and manifest.count() == 4
    by_job = {r["job_seq"]: r["document"] for r in stored.collect()}
    for m in manifest.collect():
        raw = by_job[m["job_seq"]].encode("utf-8")
        assert m["bytes"] == len(raw) and m["sha256"] == hashlib.sha256(raw).hexdigest()
        assert "," not in m["path"]


def test_page_documents(spark, data_root):
    run = ExtractionRun.from_source(spark, f"{data_root}/sf0.01")
    pages = run.pages().collect()
    assert pages and all(p["length_html"] is None or p["length_html"] > 0 for p in pages)
    page_jobs = {r["job_seq"] for r in run.statuses().where("status = 'ok' AND type = 'scrape'").collect()}
    docs = run.documents().where(F.col("type") == "scrape").collect()
    assert {d["job_seq"] for d in docs} == page_jobs
    for d in docs:
        assert set(json.loads(d["document"])) == {"url", "title", "links", "length_html"}


def test_payload_decode_against_python(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["attempt_id"]: (r["is_json"], r["payload"]) for r in ingest.api_payload_decode(spark, folder).collect()}
    run = ExtractionRun.from_source(spark, folder)
    api_jobs = {r[0] for r in run.jobs.where("type = 'api'").select("job_seq").collect()}
    bodies = {r["attempt_id"]: r["body"] for r in run.attempts.collect()
              if r["job_seq"] in api_jobs and r["status_code"] is not None and 200 <= r["status_code"] <= 299}
    assert set(got) == set(bodies)
    for aid, body in bodies.items():
        try:
            value, is_json = json.loads(body), True
        except (TypeError, ValueError):
            value, is_json = {"_raw_text": body or ""}, False
        assert got[aid][0] == is_json
        assert json.loads(got[aid][1]) == value


def test_text_landing(spark, scripted):
    rows = scripted.text_landings().collect()
    assert [(r["file_name"], r["text"], r["bytes"]) for r in rows] == [
        ("text_20260901T120000Z.txt", 'plain "quoted" text', 19)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_failure_summary_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(ingest.fetch_failure_report(spark, folder), folder, ingest_sql.FETCH_FAILURE_SUMMARY_SQL,
                     ordered=True)


def test_failure_summary_of_scripted_run(scripted):
    rows = {r["source"]: tuple(r)[1:] for r in ingest.fetch_failure_summary(scripted.jobs, scripted.attempts).collect()}
    assert rows["gone"] == (3, 0, 3, 0, 0, 0, 1)
    assert rows["flaky"] == (3, 1, 0, 0, 1, 1, 0)


def test_text_landing_against_python(spark, data_root):
    folder = f"{data_root}/odd"
    run = ExtractionRun.from_source(spark, folder)
    slugs = {r["job_seq"]: r["slug"] for r in run.names().collect()}
    api_jobs = {r[0] for r in run.jobs.where("type = 'api'").select("job_seq").collect()}
    want = {}
    for a in run.attempts.collect():
        if a["job_seq"] not in api_jobs or a["status_code"] is None or not 200 <= a["status_code"] <= 299:
            continue
        try:
            json.loads(a["body"])
            continue
        except (TypeError, ValueError):
            pass
        text = a["body"] or ""
        name = f"{slugs[a['job_seq']]}_{a['requested_at'].strftime('%Y%m%dT%H%M%SZ')}.txt"
        want[a["attempt_id"]] = (name, text, len(text.encode("utf-8")))
    got = {r["attempt_id"]: (r["file_name"], r["text"], r["bytes"]) for r in ingest.raw_text_landing(spark, folder).collect()}
    assert got == want and got
