"""The quality gate: a pass or fail verdict per run, from its stored report.

A run passes only when exactly one readable report carries its run id and
that report's status is exactly ``SUCCESS``. No report, several reports,
a missing status, ``UNKNOWN``, ``FAILED`` or a lower-case ``success`` all fail.
Only the verdict row of the gated run ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """A run did not pass its quality gate. ``verdict`` holds the verdict rows."""

    def __init__(self, message: str, verdict: DataFrame | None = None, report: DataFrame | None = None):
        super().__init__(message)
        self.verdict = verdict
        self.report = report


def _verdict_columns(reports: Column, status: Column) -> list[Column]:
    single = reports == 1
    return [
        reports.alias("reports"),
        F.when(single, status).alias("status"),
        F.coalesce(single & status.eqNullSafe(F.lit("SUCCESS")), F.lit(False)).alias("passed"),
    ]


def verdicts(reports: DataFrame) -> DataFrame:
    """One verdict per run id among ``reports`` (rows with run_id and status)."""
    per_run = (
        reports.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("status").alias("_s"))
    )
    return per_run.select("run_id", *_verdict_columns(F.col("_n"), F.col("_s")))


def run_verdict(reports: DataFrame, run_id: str) -> DataFrame:
    """The verdict of one run: always exactly one row, even with no report."""
    mine = reports.where(F.col("run_id") == F.lit(run_id))
    counted = mine.agg(F.count(F.lit(1)).alias("_n"), F.max("status").alias("_s"))
    return counted.select(F.lit(run_id).alias("run_id"), *_verdict_columns(F.col("_n"), F.col("_s")))


def enforce(verdict: DataFrame, run_id: str) -> DataFrame:
    """Raise :class:`QualityGateError` naming ``run_id`` unless its verdict passed."""
    row = verdict.where(F.col("run_id") == F.lit(run_id)).select("reports", "status", "passed").first()
    if row is None or not row.passed:
        detail = "no verdict" if row is None else f"reports={row.reports}, status={row.status!r}"
        raise QualityGateError(f"quality gate failed for run {run_id!r} ({detail})", verdict=verdict)
    return verdict
