"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(x, 12) for x in r) for r in records]


def _key(r):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> bool:
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], rows_of(cur.fetchall())


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result: same columns, same rows (as bags unless ordered)."""
    got = rows_of(df.collect())
    cols, want = sql_rows(folder, sql)
    assert df.columns == cols
    assert same_rows(got, want, ordered), (
        [r for r in got if r not in want][:3], [r for r in want if r not in got][:3])
