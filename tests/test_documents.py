"""Document flattening against a plain-Python reading of the same documents."""

import json

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, rows_of
from lodgeflow.plans import documents, documents_sql
from lodgeflow.plans.documents import DOCUMENT_ROUTES


def route(file_name):
    stem = file_name[:-5] if file_name.endswith(".json") else file_name
    for prefix, r in DOCUMENT_ROUTES:
        if stem.startswith(prefix):
            return r
    return None


def parsed(folder):
    table = pq.read_table(f"{folder}/raw_documents.parquet").to_pylist()
    out = []
    for d in table:
        r = route(d["file_name"])
        if r is None:
            continue
        try:
            obj = json.loads(d["payload"])
        except ValueError:
            obj = ValueError
        out.append((r, d["file_name"], obj))
    return out


def expected(folder):
    ip, headers, pages, links = [], [], [], []
    for r, name, obj in parsed(folder):
        if not isinstance(obj, dict):
            continue
        if r == "ip":
            ip.append((obj.get("origin", ""),))
        elif r == "headers":
            for k, v in (obj.get("headers") or {}).items():
                headers.append((k, v))
        elif r == "page":
            pages.append((obj.get("url", ""), obj.get("title", ""), obj.get("length_html", 0), name))
            for link in obj.get("links") or []:
                links.append((link.get("text"), link.get("href"), name))
    return {"ip": ip, "headers": headers, "pages": pages, "links": links}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_flatteners_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = expected(folder)
    for key, fn in [("ip", documents.external_ip_rows), ("headers", documents.external_header_rows),
                    ("pages", documents.external_pages), ("links", documents.external_page_links)]:
        got = rows_of(fn(spark, folder).collect())
        assert sorted(got, key=str) == sorted(rows_of(want[key]), key=str), key


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_routes_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(documents.document_routes(spark, folder), folder, documents_sql.DOCUMENT_ROUTES_SQL)


def test_edge_documents(spark):
    # Made-up landed documents covering absent keys, explicit nulls, empty maps and broken JSON.
    docs = [
        (1, "httpbin_get_ip_1.json", '{"origin": "1.2.3.4, 5.6.7.8"}'),
        (2, "httpbin_get_ip_2.json", '{}'),
        (3, "httpbin_get_ip_3.json", '{"origin": null}'),
        (4, "httpbin_get_ip_4.json", '{"origin": "x"} trailing'),
        (5, "httpbin_get_headers_1.json", '{"headers": {}}'),
        (6, "httpbin_get_headers_2.json", '{"headers": null}'),
        (7, "httpbin_get_headers_3.json", '{"headers": {"A": "1", "b": "2"}}'),
        (8, "python_org_home_1.json", '{"url": null, "links": [{"text": null}, {"href": "/x"}, {"href": "/x"}]}'),
        (9, "httpbin_html_1.json", '{"title": "T", "length_html": null, "links": []}'),
        (10, "jsonplaceholder_posts_1.json", '[{"id": 1}]'),
        (11, "Httpbin_get_ip_5.json", '{"origin": "case"}'),
        (12, "httpbin_get_ip_6.json", '[1, 2]'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, file_name string, payload string")
    flat = documents.DocumentFlattener(df)
    assert sorted(rows_of(flat.ip_rows().collect()), key=str) == sorted([("1.2.3.4, 5.6.7.8",), ("",), (None,)], key=str)
    assert sorted(rows_of(flat.header_rows().collect())) == [("A", "1"), ("b", "2")]
    assert sorted(rows_of(flat.pages().collect()), key=str) == sorted(
        [(None, "", 0, "python_org_home_1.json"), ("", "T", None, "httpbin_html_1.json")], key=str)
    assert sorted(rows_of(flat.page_links().collect()), key=str) == sorted(
        [(None, None, "python_org_home_1.json"), (None, "/x", "python_org_home_1.json"),
         (None, "/x", "python_org_home_1.json")], key=str)
    assert [r["doc_id"] for r in flat.unparsable().collect()] == [4]
    routes = {r["doc_id"]: r["route"] for r in flat.routes_table().collect()}
    assert routes[10] is None and routes[11] is None and routes[8] == "page"


def test_flatten_from_a_landing_folder(spark, tmp_path):
    from lodgeflow.sources.files import read_json_documents
    # Made-up landed documents written as files.
    folder = tmp_path / "external"
    folder.mkdir()
    (folder / "httpbin_get_ip_20250901T000000Z.json").write_text('{\n  "origin": "203.0.113.9"\n}', encoding="utf-8")
    (folder / "httpbin_get_headers_20250901T000001Z.json").write_text('{"headers": {"Host": "h"}}', encoding="utf-8")
    (folder / "python_org_home_20250901T000002Z.json").write_text(
        '{"url": "u", "title": "Título", "links": [{"text": "á", "href": "/a"}], "length_html": 10}', encoding="utf-8")
    (folder / "notes.txt").write_text("not a document", encoding="utf-8")
    (folder / "nested").mkdir()
    (folder / "nested" / "httpbin_get_ip_x.json").write_text('{"origin": "hidden"}', encoding="utf-8")
    flat = documents.DocumentFlattener(read_json_documents(spark, str(folder)))
    assert rows_of(flat.ip_rows().collect()) == [("203.0.113.9",)]
    assert rows_of(flat.header_rows().collect()) == [("Host", "h")]
    assert rows_of(flat.pages().collect()) == [("u", "Título", 10, "python_org_home_20250901T000002Z.json")]
    assert rows_of(flat.page_links().collect()) == [("á", "/a", "python_org_home_20250901T000002Z.json")]
