"""Finds benchmark passages in training documents.

A passage is a window of 13 consecutive words of a benchmark item, or the whole item if
it has fewer. Training documents are indexed shard by shard (an FM-index each), all
windows are searched in every shard, and the places found are merged into spans.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F, types as T

from lodgeflow.llm.batches import text_runs, with_fields
from lodgeflow.llm.fm_index import FMIndex
from lodgeflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 13
BLOCK_BYTES = 16_000_000
SHARD_CHARS = 8_000_000
# Words are runs of ASCII letters, digits and everything outside ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
GAP = 1
HITS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]))),
])


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().translate(BREAKS).split()


@dataclass
class Passages:
    """The different windows of benchmark items, as rows of word numbers from 2 on, padded on the right.

    ``owners`` gives each window's place in ``item_groups``, the different lists of items that
    windows belong to.
    """

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    item_groups: list[tuple[str, ...]]

    @staticmethod
    def of(items: list[tuple], window: int) -> Passages:
        numbers: dict[bytes, int] = {}
        parts, owner = [np.zeros((0, window), np.int64)], []
        for place, (_, text) in enumerate(items):
            own = np.array([numbers.setdefault(w, len(numbers) + GAP + 1) for w in words_of(text or "")], np.int64)
            if len(own):
                padded = np.pad(own, (0, max(0, window - len(own))))
                parts.append(np.lib.stride_tricks.sliding_window_view(padded, window))
                owner += [place] * len(parts[-1])
        windows, which = np.unique(np.concatenate(parts), axis=0, return_inverse=True)
        named: list[set] = [set() for _ in windows]
        for w, place in zip(which.ravel().tolist(), owner, strict=True):
            if items[place][0] is not None:
                named[w].add(str(items[place][0]))
        groups: dict[tuple, int] = {}
        owners = np.array([groups.setdefault(tuple(sorted(names)), len(groups)) for names in named], np.int64)
        return Passages(numbers, windows, np.count_nonzero(windows, axis=1), owners, list(groups))


def search_shard(texts: list[str], passages: Passages, found_before: list) -> list[tuple]:
    """(words, words hit, item ids, spans) of each text of one shard.

    A word that no passage has can't lie in an occurrence, so the text is cut there, and
    stretches shorter than the shortest passage are left out of the index.
    """
    number, counts = passages.numbers, []
    parts = []
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        parts.append(np.fromiter((number.get(w, GAP) for w in words), np.int64, len(words)))
        parts.append(np.array([GAP]))  # between documents
    flat = np.concatenate(parts)
    starts = np.cumsum(np.array(counts) + 1) - np.array(counts) - 1
    edge = np.zeros(len(flat) + 1, np.int64)
    items: list[set] = [set(old["item_ids"]) if old else set() for old in found_before]
    for i, old in enumerate(found_before):
        for span in old["spans"] if old else ():
            edge[starts[i] + span["first"]] += 1
            edge[starts[i] + span["last"] + 1] -= 1

    known = np.flatnonzero(flat != GAP)
    if len(known) and len(passages.windows):
        begins = np.append(True, np.diff(known) > 1)
        stretch = np.cumsum(begins) - 1
        known = known[np.bincount(stretch)[stretch] >= passages.lengths.min()]
    if len(known) and len(passages.windows):
        cut = np.flatnonzero(np.diff(known) > 1) + 1  # a gap comes before these
        place = np.insert(known, cut, -1)
        index = FMIndex(np.where(place < 0, GAP, flat[place]), len(number) + GAP)
        window, at = index.find(passages.windows, passages.lengths)
        at = place[at]
        np.add.at(edge, at, 1)
        np.add.at(edge, at + passages.lengths[window], -1)
        doc = np.searchsorted(starts, at, side="right") - 1
        found = np.unique(np.stack([doc, passages.owners[window]]), axis=1)
        for d, group in found.T.tolist():
            items[d].update(passages.item_groups[group])
    hit = np.cumsum(edge)[:-1] > 0
    out = []
    for start, n, names in zip(starts, counts, items, strict=True):
        own = hit[start:start + n]
        turn = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
        out.append((n, int(own.sum()), sorted(names), [{"first": int(a), "last": int(b) - 1} for a, b in turn.reshape(-1, 2)]))
    return out


def passage_search(passages: Passages) -> Callable[[Column, Column], Column]:
    """Column function of a text and of what earlier passages found in it."""
    @F.pandas_udf(HITS)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        results, done = [], 0
        earlier = before.to_dict("records") if before["n_words"].notna().any() else [None] * len(texts)
        for run in text_runs(texts, SHARD_CHARS):
            results += search_shard(run, passages, earlier[done:done + len(run)])
            done += len(run)
        return pd.DataFrame(results, columns=HITS.names)

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = WINDOW,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add what each whole document shares with the benchmark.

    ``n_words``, ``n_hit`` (words inside any occurrence), ``item_ids`` (items with an
    occurrence, as sorted strings) and ``spans`` (first and last word number of each merged
    stretch). Null and wordless texts have no words; an item without an id counts for hits
    but isn't listed. Columns of these names are replaced, all others kept.

    Windows are sent to the tasks in blocks of about ``block_bytes`` of item text. A larger
    benchmark takes one pass over the documents for each block.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = docs.withColumn("spans", F.lit(None).cast(HITS))
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block).select(item, item_text).collect()
        passages = Passages.of([tuple(r) for r in rows], window)
        found = found.withColumn("spans", passage_search(passages)(F.col(text), F.col("spans")))
        if block + 1 < blocks:
            found = materialize(found, "benchmark_passages").frame
    return with_fields(found, F.col("spans"), HITS)


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given spans and what lies between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return "".join([*kept, text[at:]])
