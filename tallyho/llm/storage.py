"""Intermediate tables in the session's shared scratch folder.

Multi-step jobs write what several later steps read, instead of computing it
again. The files lie below ``spark.checkpoint.dir``, so they outlive any
executor; the folder's owner decides when old runs are cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyho.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
