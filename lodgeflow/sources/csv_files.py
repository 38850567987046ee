"""Whole CSV files held as rows of ``(path, content)``: checked first, then read record by record.

Spark's CSV reader has no way to refuse a damaged file as a whole, so the files are read
by Python's ``csv`` module in Arrow batches. Files are spread over the tasks; a single
file is read by one task, since quoted line breaks prevent splitting it.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = "end of file"
CHUNK_RECORDS = 10_000


def csv_records(content: bytes) -> Iterator[list[str]]:
    """Header and records of a UTF-8 file, without blank lines.

    Raises ``ValueError`` with the reason when the file can't be read whole, at the latest
    after its last record.
    """
    csv.field_size_limit(2**31 - 1)
    text = bytes(content).decode("utf-8-sig")
    # A closing line of our own stays a record of its own unless a quote is still open.
    lines = io.StringIO(f"{text}\n{END}", newline="")
    width, record = 0, []
    for following in filter(None, csv.reader(lines)):
        if record:
            width = width or len(record)
            if len(record) > width:
                raise ValueError("a record has more fields than the header")
            yield record
        record = following
    if record != [END]:
        raise ValueError("a quote never closes")
    if not width:
        raise ValueError("the file is empty")


def csv_problem(content: str | Column) -> Column:
    """Why a file can't be read whole; null for a sound file."""
    @F.pandas_udf("string")
    def problem(contents: pd.Series) -> pd.Series:
        def of(content) -> str | None:
            try:
                for _ in csv_records(content):
                    pass
            except UnicodeDecodeError:
                return "not UTF-8"
            except ValueError as reason:
                return str(reason)
            return None

        return pd.Series([of(c) for c in contents], dtype=object)

    return problem(content)


def read_csv_files(files: DataFrame, columns: list[str], missing: list[str]) -> DataFrame:
    """Records of sound files as text, numbered from 1 in each ``path``.

    Columns are matched by header name (trimmed, lower-cased, '_' for a space; the first of
    equal names counts). Values in ``missing`` and fields that a record lacks are null.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                records = csv_records(content)
                header = [name.strip().lower().replace(" ", "_") for name in next(records)]
                places = {c: header.index(c) if c in header else len(header) for c in columns}
                done = 0
                while chunk := list(islice(records, CHUNK_RECORDS)):
                    fields = {c: [r[at] if at < len(r) else None for r in chunk] for c, at in places.items()}
                    yield pd.DataFrame({"path": path, "record": range(done + 1, done + len(chunk) + 1), **fields}).astype(
                        dict.fromkeys(columns, object))
                    done += len(chunk)

    schema = ", ".join(["path string", "record bigint", *[f"`{c}` string" for c in columns]])
    rows = files.select("path", "content").mapInPandas(read, schema)
    return rows.select("path", "record", *[F.when(~F.col(c).isin(missing), F.col(c)).alias(c) for c in columns])
