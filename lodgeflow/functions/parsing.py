"""Lenient typing of text columns, as JVM-side column expressions.

Values that do not parse become NULL instead of failing the job, and NaN is
treated as missing, so later filters and aggregates see SQL NULL only.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction) and an optional exponent. Thousands separators, units, currency signs and
# words such as NaN do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Leading or trailing white space, Unicode-aware (also the ASCII separators 1C-1F).
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove white space (tabs and newlines included) at both ends."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """Treat a floating NaN as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: str | Column) -> Column:
    """Text to double: the trimmed text must be a plain number, else NULL."""
    trimmed = strip_whitespace(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_iso_day(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to that day at 00:00 (zone-less); anything else NULL.

    The date is cast to ``timestamp_ntz`` directly, so the result does not depend
    on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")).cast("timestamp_ntz")


def parse_year_month(c: str | Column) -> Column:
    """``yyyy-MM`` label to the first instant of that month; NULL if it does not parse."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}$"),
                  F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")).cast("timestamp_ntz")


def year_month(c: str | Column) -> Column:
    """Month label ``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")
