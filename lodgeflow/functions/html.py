"""Title and anchor extraction from fetched HTML pages.

Uses the standard library's forgiving ``html.parser`` in an Arrow-batched
pandas UDF: one parse per page, on the executors. Script and style contents
are raw text to the parser, and comments are skipped, so anchors inside them
do not count. An anchor left open ends at the next anchor or at the end of
the page; entity references in text and attribute values are decoded.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# Python workers receive this module's UDFs by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_TYPE = T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())])
PAGE_TYPE = T.StructType([T.StructField("title", T.StringType()), T.StructField("links", T.ArrayType(LINK_TYPE))])
MAX_LINKS = 500


class _PageParser(HTMLParser):
    def __init__(self, max_links: int):
        super().__init__(convert_charrefs=True)
        self.max_links = max_links
        self.title_parts: list[str] | None = None
        self.in_title = False
        self.title_done = False
        self.raw_text = 0
        self.links: list[dict] = []
        self.current: dict | None = None
        self.piece: list[str] = []  # the parser may report one piece of link text in several parts

    def _end_piece(self, *_) -> None:
        if self.current is not None:
            self.current["parts"].append("".join(self.piece).strip())
        self.piece = []

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_piece

    def _close_anchor(self) -> None:
        if self.current is not None:
            self._end_piece()
            text = "".join(self.current.pop("parts"))
            self.current["text"] = text or None
            self.links.append(self.current)
            self.current = None

    def handle_starttag(self, tag, attrs):
        self._end_piece()
        if tag == "a":
            self._close_anchor()
            attrs = dict(attrs)
            if "href" in attrs and len(self.links) < self.max_links:
                self.current = {"href": attrs["href"] or "", "parts": []}
        elif tag == "title" and not self.title_done and not self.in_title:
            self.in_title = True
            self.title_parts = []
        elif tag in ("script", "style"):
            self.raw_text += 1

    def handle_endtag(self, tag):
        self._end_piece()
        if tag == "a":
            self._close_anchor()
        elif tag == "title" and self.in_title:
            self.in_title = False
            self.title_done = True
        elif tag in ("script", "style") and self.raw_text:
            self.raw_text -= 1

    def handle_data(self, data):
        if self.raw_text:
            return
        if self.in_title:
            self.title_parts.append(data)
        if self.current is not None:
            self.piece.append(data)

    def result(self) -> tuple[str | None, list[dict]]:
        self._close_anchor()
        title = None
        if self.title_parts:
            title = "".join(self.title_parts).strip()
        return title, self.links[: self.max_links]


def parse_page(html: str | None, max_links: int = MAX_LINKS) -> tuple[str | None, list[dict]]:
    """(title, links) of one page; links are dicts with ``text`` and ``href``."""
    if html is None:
        return None, []
    parser = _PageParser(max_links)
    parser.feed(html)
    parser.close()
    return parser.result()


@F.pandas_udf(PAGE_TYPE)
def _page_udf(pages: pd.Series) -> pd.DataFrame:
    titles, links = [], []
    for html in pages:
        t, l = parse_page(html)
        titles.append(t)
        links.append(l)
    return pd.DataFrame({"title": titles, "links": links})


def page_parts(html: Column) -> Column:
    """Struct ``(title, links)`` parsed from an HTML column."""
    return _page_udf(html)
