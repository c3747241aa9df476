"""Bounded samples for fitting models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, by: str, limit: int) -> DataFrame:
    """Up to ``limit`` distinct rows, the same ones each time: those whose hash of ``by`` falls into one share of all.

    Equal rows count once, so one that fills a third of the table does not fill the sample, nor do
    copies shrink it. Only sampled rows leave the tasks that read them.
    """
    different = rows.agg(F.approx_count_distinct(by)).first()[0]
    shares = max(1, math.ceil(different / (0.8 * limit)))
    chosen = rows.where(F.pmod(F.xxhash64(by), F.lit(shares)) == 0)
    return chosen.distinct().orderBy(F.xxhash64(by), *rows.columns).limit(limit)
