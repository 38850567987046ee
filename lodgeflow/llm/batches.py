"""Helpers for operators that read whole texts in Arrow batches on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.window import Window

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def text_runs(texts: Iterable[str | None], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``most_chars`` characters (a longer text stands alone).

    Null counts as the empty text. Working memory then follows this bound, not the
    size of an Arrow batch.
    """
    run, chars = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and chars + len(text) > most_chars:
            yield run
            run, chars = [], 0
        run.append(text)
        chars += len(text)
    if run:
        yield run


def with_fields(docs: DataFrame, result: Column, fields: T.StructType) -> DataFrame:
    """``docs`` with each field of a struct column as a column; it replaces a column of the same name."""
    return docs.withColumns({f.name: result[f.name] for f in fields})


def least_by_hash(rows: DataFrame, group: str, keys: list[str], most: int, ranges: int = 64) -> DataFrame:
    """Up to ``most`` rows of each group, those with the least hashes of ``keys``.

    Rows are ranked within ranges of the hash first, so no task ranks a whole group.
    """
    hashed = F.xxhash64(*keys)
    rows = rows.withColumn("_range", F.pmod(hashed, F.lit(ranges)))
    for within in ([group, "_range"], [group]):
        place = F.row_number().over(Window.partitionBy(*within).orderBy(hashed, *keys))
        rows = rows.withColumn("_rank", place).filter(F.col("_rank") <= most).drop("_rank")
    return rows.drop("_range")


def training_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> list[tuple]:
    """(text, label) of up to ``per_class`` documents of each label, chosen by a hash of the key.

    The choice reads ``labels`` (key and label) only; texts are then fetched for the chosen
    keys alone. Where keys repeat, all documents of a chosen key are candidates, and a hash of
    their texts chooses among them, so the sample never exceeds its bound. Documents without
    a key aren't chosen.
    """
    named = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).filter("_key is not null and _label is not null")
    chosen = least_by_hash(named, "_label", ["_key"], per_class).distinct()
    candidates = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    rows = least_by_hash(candidates, "_label", ["_key", "_text"], per_class).select("_key", "_text", "_label").collect()
    return [(r[1] or "", r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1] or "", r[2]))]
