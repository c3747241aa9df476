"""Aggregates used by the jobs and the quality checks.

A :class:`Metric` is a display name plus an aggregate ``Column`` yielding a
double. Metrics of one table are meant to be evaluated together in a single
``agg`` so the table is scanned once whatever the number of checks. Counts
are plain ones, which Spark can answer from the footers of Parquet files (see
:func:`tallyho.sources.files.footer_session`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """A named aggregate over one table."""

    name: str
    column: Column


def row_count() -> Metric:
    """All rows, all-NULL ones included. 0 over an empty table."""
    return Metric("row_count", F.count(F.lit(1)).cast("double"))


def missing_count(column: str) -> Metric:
    """Rows whose ``column`` is NULL. Empty text and NaN are not missing."""
    return Metric(f"missing_count({column})", (F.count(F.lit(1)) - F.count(F.col(column))).cast("double"))


def minimum(column: str) -> Metric:
    """Smallest non-NULL value; NaN ranks above every number; NULL over no values.

    Values are compared as doubles; text that is not a number counts as NULL
    rather than failing the scan.
    """
    return Metric(f"min({column})", F.min(F.col(column).try_cast("double")))


METRICS = {"row_count": row_count, "missing_count": missing_count, "min": minimum}


def validate_metric(kind: str, column: str | None = None) -> None:
    """Raise ValueError unless ``kind`` is a known metric with the column it needs."""
    if kind not in METRICS:
        raise ValueError(f"unknown metric {kind!r}; expected one of {sorted(METRICS)}")
    if kind != "row_count" and not column:
        raise ValueError(f"metric {kind!r} needs a column")


def metric(kind: str, column: str | None = None) -> Metric:
    """The metric named ``kind`` (``row_count``, ``missing_count`` or ``min``)."""
    validate_metric(kind, column)
    if kind == "row_count":
        return row_count()
    return METRICS[kind](column)


def measures(specs: Sequence[tuple[str, str | None]]) -> list[Column]:
    """The metrics ``specs`` (kind and column) as aggregates named ``m0``, ``m1``, ..."""
    return [metric(kind, column).column.alias(f"m{i}") for i, (kind, column) in enumerate(specs)]


def sum_by(df: DataFrame, keys: str | Sequence[str], measure: str, alias: str) -> DataFrame:
    """Sum ``measure`` per key under ``alias``.

    NULL measures are skipped, a group with no values sums to NULL, a NULL key
    forms its own group. Spark aggregates partially before the shuffle, so a
    hot key costs one partial row per task, not one row per record.
    """
    key_list = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*key_list).agg(F.sum(measure).alias(alias))


def customer_totals(
    df: DataFrame,
    key: str = "customer",
    count_alias: str = "rows",
    total_alias: str = "total_quantity",
) -> DataFrame:
    """Rows and 64-bit quantity total per customer (NULL total when no quantities)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_alias),
        F.sum(F.col("quantity").cast("long")).alias(total_alias),
    )


def missing_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``missing``, its NULL count, in one scan."""
    names = list(df.columns if columns is None else columns)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name STRING, missing BIGINT")
    counts = df.agg(*[(F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"m{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(names)]
    )
    return counts.select(F.inline(rows))
