"""Quality gates: raising on failed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame


class QualityCheckError(RuntimeError):
    """Raised by a gate when at least one check failed."""


def enforce(results: DataFrame) -> DataFrame:
    """Evaluate a (small) ``(check, observed, passed)`` table once, raise on any failure, return it."""
    rows = results.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckError("failed checks: " + ", ".join(failed))
    return results.sparkSession.createDataFrame(rows, results.schema)
