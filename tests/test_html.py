"""Title and anchor extraction from hostile HTML (made-up pages) and from the scraped pages."""

import pytest

from lodgeflow.functions.html import parse_page


def test_title_variants():
    assert parse_page("<html><head><title> Hi there </title></head></html>")[0] == "Hi there"
    assert parse_page("<html><title>   </title></html>")[0] == ""
    assert parse_page("<html><title></title></html>")[0] is None
    assert parse_page("<html><body>no title</body></html>")[0] is None
    assert parse_page("<title>first</title><title>second</title>")[0] == "first"


def test_links_nested_unclosed_and_hidden():
    html = ('<a href="/a">One <b>two</b> </a>'
            '<!-- <a href="/hidden">x</a> -->'
            '<script>var s = "<a href=\'/js\'>y</a>";</script>'
            '<a name="no-href">skip</a>'
            '<a href="">empty</a>'
            '<a href="/q?x=1&amp;y=2">amp</a>'
            '<a href="/open">left open'
            '<a href="/last">  </a>')
    _, links = parse_page(html)
    assert links == [
        {"text": "Onetwo", "href": "/a"},
        {"text": "empty", "href": ""},
        {"text": "amp", "href": "/q?x=1&y=2"},
        {"text": "left open", "href": "/open"},
        {"text": None, "href": "/last"},
    ]


def test_link_cap_and_document_order():
    html = "".join(f'<a href="/{i}">{i}</a>' for i in range(501))
    _, links = parse_page(html)
    assert len(links) == 500
    assert links[0]["href"] == "/0" and links[-1]["href"] == "/499"


def test_unclosed_anchor_at_end():
    _, links = parse_page('<p><a href="/end">tail text')
    assert links == [{"text": "tail text", "href": "/end"}]


def _regex_reading(body):
    """Titles and link targets read with plain regular expressions after dropping comments,
    scripts and styles: an independent reading of pages without overlapping anchors."""
    import html
    import re
    clean = re.sub(r"<!--.*?-->", "", body, flags=re.S)
    clean = re.sub(r"<(script|style)\b.*?</\1\s*>", "", clean, flags=re.S | re.I)
    hrefs = [html.unescape(m.group(2) if m.group(2) is not None else m.group(3))
             for m in re.finditer(r"<a\b[^>]*?\bhref\s*=\s*(\"([^\"]*)\"|'([^']*)')", clean, flags=re.I)][:500]
    t = re.search(r"<title[^>]*>(.*?)</title>", clean, flags=re.S | re.I)
    title = None if t is None or t.group(1) == "" else html.unescape(t.group(1)).strip()
    return title, hrefs


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_scraped_pages_match_a_regex_reading(data_root, scale):
    import pyarrow.parquet as pq
    jobs = {j["job_seq"]: j["type"] for j in pq.read_table(f"{data_root}/{scale}/extract_jobs.parquet").to_pylist()}
    pages = [a["body"] or "" for a in pq.read_table(f"{data_root}/{scale}/fetch_attempts.parquet").to_pylist()
             if jobs.get(a["job_seq"]) == "scrape" and a["status_code"] is not None and 200 <= a["status_code"] <= 299]
    assert pages
    for body in pages:
        title, links = parse_page(body)
        assert (title, [link["href"] for link in links]) == _regex_reading(body)
