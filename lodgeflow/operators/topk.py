"""Top-k reports with explicit tie-breaks.

``orderBy(...).limit(k)`` plans as a distributed take-ordered: each task keeps
its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).limit(k)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already-limited (small) result 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
