"""Correlation that is NULL, not an error, on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both values are present.

    NULL for fewer than two pairs or a constant variable; the regression sums
    skip incomplete pairs, and ``try_divide`` turns a zero denominator into NULL.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))


def complete_pairs(x: str, y: str) -> Column:
    """Number of rows where both values are present."""
    return F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull())
