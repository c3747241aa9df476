"""Quality-report stores.

A report store is a folder of JSON reports. Reports written by this package
are appended as JSON lines, one report per line, never overwriting earlier
runs. They are dealt to folders by a hash of their run id, so a gate reads the
reports of its own run and few others, however long the history. Report files written by other tools (one indented JSON object per file)
are read as raw files with :func:`read_report_files` and parsed by
:func:`tallyho.operators.reports.scan_report_files`, which flags unreadable
files instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.schemas import REPORT_SCHEMA


#: Folders that a store's reports are dealt to.
BUCKETS = 256


def _bucket(run_id: Column) -> Column:
    return F.pmod(F.xxhash64(run_id), F.lit(BUCKETS)).cast("int")


def write_report(reports: DataFrame, path: str) -> None:
    """Append ``reports`` (rows in the report schema) to the store at ``path``."""
    reports.withColumn("bucket", _bucket(F.col("run_id"))).write.mode("append").partitionBy("bucket").json(path)


def read_reports(
    spark: SparkSession, path: str, multiline: bool = False, strict: bool = True, run_id: str | None = None
) -> DataFrame:
    """Load every report of a store, or those of one ``run_id``; a missing or unreadable store is an error.

    A folder of JSON lines that is not divided by run id is read as a whole.
    ``multiline`` reads stores of indented one-object-per-file reports. Without
    ``strict``, damaged reports read as rows of NULLs instead of failing the read.
    """
    stored = (
        spark.read.schema(T.StructType([*REPORT_SCHEMA.fields, T.StructField("bucket", T.IntegerType())]))
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("multiLine", multiline)
        .json(path)
    )
    if run_id is not None:
        own = (F.col("bucket") == _bucket(F.lit(run_id))) | F.col("bucket").isNull()
        stored = stored.where(own).where(F.col("run_id") == run_id)
    return stored.select(REPORT_SCHEMA.names)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw report files under ``path`` (a folder or glob): path, modified, body.

    Each file is one row whatever its content, so unreadable files survive to
    be flagged downstream. Sub-folders are searched too, so a store laid out
    by date (``reports/2026/01/01/run.json``) reads from its root.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("body"),
    )
