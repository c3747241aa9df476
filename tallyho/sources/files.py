"""File-based sources and sinks: CSV exports, Parquet sinks, catalog tables.

Scale notes. Spark cannot split a CSV file read with ``multiLine``, so large
files are read in byte ranges (:mod:`tallyho.sources.csv_ranges`), also when types are inferred.
Schema inference costs a full extra pass over the input. Parquet reads prune columns and push filters
into the scan, so tables are kept in Parquet wherever we choose the format.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.schemas import EVENT_SCHEMA
from tallyho.session import is_file, session_with
from tallyho.sources.csv_ranges import MalformedCsv, read_csv_ranges

#: Larger CSV files are read by several tasks, each of about so many bytes.
RANGE_BYTES = 128 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = True,
    escape: str = '"',
    infer: bool = True,
    range_bytes: int | None = RANGE_BYTES,
) -> DataFrame:
    """Read a CSV export with a header row.

    Without ``schema`` the column types are inferred from all rows, or every
    column is text if ``infer`` is off. Quoted
    fields may hold line breaks (``multiline``) and quotes doubled inside them
    (``escape='"'``, as spreadsheet exports write them). Leading and trailing
    blanks of fields are kept; an empty field reads as NULL.

    Files of more than ``range_bytes`` are split, which needs quotes as RFC 4180 has them; with None,
    each file is read by one task. Other quotes fail the read, unless types are inferred: that pass
    finds them before any row is returned, and each file is then read by one task.
    """
    if range_bytes and multiline and escape == '"':
        # Only file sizes are read here.
        largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
        if (largest or 0) > range_bytes:
            try:
                return read_csv_ranges(spark, path, range_bytes, schema, infer)
            except PythonException as error:
                if schema is not None or not infer or MalformedCsv.__name__ not in str(error):
                    raise
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", escape)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    Spark's default writer options apply: fields are trimmed of outer blanks,
    which is why a read-back can differ from what was computed.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def read_bronze(spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read a stream sink folder, seeing only files its commit log lists.

    A folder written by a streaming file sink carries a ``_spark_metadata`` log;
    Spark then reads exactly the committed files, so stray or half-written
    files are ignored. With ``schema`` given, a sink with no committed data
    reads as an empty table instead of failing schema inference.
    """
    return spark.read.schema(schema).parquet(path)


def read_files(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every Parquet file matching a glob ``pattern``, committed or not.

    Unlike :func:`read_bronze`, a pattern bypasses a sink's commit log, so every
    matching data file counts. Use it to inspect or salvage a sink folder.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(pattern)


def id_range(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """A ``id`` column of the integers in ``[start, end)``, generated in parallel."""
    return spark.range(start, end, 1, num_partitions)


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Make ``name`` hold the rows of ``df`` and nothing else.

    With ``path`` each load goes to a new folder below it, and ``name`` is a view that is switched
    to it in one step: readers see all of the old rows or all of the new ones at any time. Earlier
    loads stay on storage until their owner removes them. Without ``path`` the catalog manages a
    Parquet table, which is dropped and written anew; meanwhile, readers find no whole table.
    """
    spark = df.sparkSession
    if path is None:
        if _is_view(spark, name):
            spark.sql(f"DROP VIEW {name}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        df.write.format("parquet").saveAsTable(name)
        return spark.table(name)
    location = f"{path.rstrip('/')}/load-{uuid.uuid4().hex}"
    df.write.parquet(location)
    if not _is_view(spark, name):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location.replace('`', '``')}`")
    return spark.table(name)


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def footer_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` that counts rows and values of Parquet tables by their files' footers.

    That holds for tables read through it, if they are counted as a whole and nothing else is
    computed; other queries scan them as usual. Plain minima and maxima would be taken from footers
    too, but fail for a file that holds NULLs only, so the ``min`` metric is written as one that is scanned.
    """
    settings = {"spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text", "spark.sql.parquet.aggregatePushdown": True}
    return session_with(spark, **settings)


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` in a form Spark's file stream source accepts.

    The source reads a folder or a glob pattern. A single file is given as a
    one-file glob: its last character written as a character class.
    """
    if is_file(spark, path) and path[-1].isalnum():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (folder, glob or one file) as a stream from the first file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
