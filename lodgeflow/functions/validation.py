"""Strict per-document checks that Spark's own parsers do not offer.

Spark's JSON readers are lenient (trailing text is accepted, NaN is not), so
document validity uses Python's ``json`` rules inside Arrow-batched pandas
UDFs: the whole text must be one JSON value, white space around it allowed,
NaN, Infinity and repeated keys accepted. The CSV probe reads only the header
and the first records of a file.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# Python workers receive this module's UDFs by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_PROBE_TYPE = T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("is_object", T.BooleanType()),
                                T.StructField("error", T.StringType()), T.StructField("standard", T.StringType())])
FILE_CHECK_TYPE = T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("detail", T.StringType())])


def probe_json_text(text: str | None) -> tuple[bool, bool, str | None, str | None]:
    """(valid, is_object, error message, standard form) of one text under Python's JSON rules.

    The standard form is given only for documents with NaN or Infinity, which Spark's
    parser rejects: the same document with null in their place. Documents nested too
    deeply to be read are invalid.
    """
    if text is None:
        return False, False, "no document", None
    constants = []
    try:
        value = json.loads(text, parse_constant=constants.append)
        standard = json.dumps(value) if constants else None
    except ValueError as exc:
        return False, False, str(exc), None
    except RecursionError:
        return False, False, "nested too deeply", None
    return True, isinstance(value, dict), None, standard


def probe_csv_text(text: str, records: int = 5) -> str | None:
    """Error text if, in the header or the next ``records`` records, a record has more
    fields than the header or a quoted field never closes; else None.

    Quotes open a field only at its start and ``""`` inside quotes is a literal
    quote; newlines inside quotes belong to the field; blank lines are skipped.
    """
    header = None
    seen = 0
    fields, field_len, in_quotes, quoted_at = 0, 0, False, 0
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    i += 2
                    continue
                in_quotes = False
            i += 1
            continue
        if c == '"' and field_len == 0:
            in_quotes, quoted_at, field_len = True, seen, 1
        elif c == ",":
            fields += 1
            field_len = 0
        elif c in "\r\n":
            if c == "\r" and i + 1 < n and text[i + 1] == "\n":
                i += 1
            if fields or field_len:
                count = fields + 1
                if header is None:
                    header = count
                else:
                    seen += 1
                    if count > header:
                        return f"expected {header} fields in record {seen}, saw {count}"
                    if seen >= records:
                        return None
            fields, field_len = 0, 0
        else:
            field_len += 1
        i += 1
    if in_quotes:
        return f"quoted field opened in record {quoted_at + 1} never closes"
    if (fields or field_len) and header is not None:
        count = fields + 1
        if count > header:
            return f"expected {header} fields in record {seen + 1}, saw {count}"
    return None


def file_check(name: str, content: bytes | None, min_bytes: int = 100) -> tuple[bool, str]:
    """(valid, detail) of one raw file by size and name suffix."""
    data = content or b""
    if len(data) < min_bytes:
        return False, ""
    lower = name.lower()
    if lower.endswith(".json"):
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError as exc:
            return False, f"invalid json: {exc}"
        ok, _, err, _ = probe_json_text(text)
        return (True, "") if ok else (False, f"invalid json: {err}")
    if lower.endswith(".csv"):
        err = probe_csv_text(data.decode("utf-8", errors="replace"))
        return (True, "") if err is None else (False, f"invalid csv: {err}")
    return True, ""


@F.pandas_udf(JSON_PROBE_TYPE)
def _json_probe(texts: pd.Series) -> pd.DataFrame:
    rows = [probe_json_text(t) for t in texts]
    return pd.DataFrame(rows, columns=["valid", "is_object", "error", "standard"])


def json_probe(text: Column) -> Column:
    """Struct ``(valid, is_object, error, standard)`` of a text column under strict JSON rules."""
    return _json_probe(text)


def make_file_check(min_bytes: int = 100):
    @F.pandas_udf(FILE_CHECK_TYPE)
    def _check(names: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = [file_check(n, c, min_bytes) for n, c in zip(names, contents)]
        return pd.DataFrame(rows, columns=["valid", "detail"])
    return _check


def file_check_column(name: Column, content: Column, min_bytes: int = 100) -> Column:
    """Struct ``(valid, detail)`` per file from its name and bytes."""
    return make_file_check(min_bytes)(name, content)
