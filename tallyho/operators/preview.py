"""Previews for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None, show: bool = False) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (else in no defined order).

    An ordered preview plans as a top-k (each task keeps its ``n`` best rows),
    never a full sort. ``show`` also prints the schema and the rows.
    """
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if show:
        head.printSchema()
        head.show(n, truncate=False)
    return head
