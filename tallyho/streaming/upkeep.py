"""Repairs of tables that an ingest keeps writing to: sales that it lost, and sales that it set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.recovery import legible_sales
from tallyho.operators.topics import landing_differences
from tallyho.session import scratch_root
from tallyho.sources.versions import SinkTables

#: Equal rows that one row is expanded to at a time, so that one very common sale is no burden for a task.
_EXPANDED = 100_000


def backfill_sales(spark: SparkSession, tables: SinkTables, messages: DataFrame, name: str = "sales") -> int:
    """Append the sales of ``messages`` that table ``name`` lacks; returns how many.

    ``messages`` are those that the ingest has passed; a message that it is still to land would be
    landed twice. Rows that the table holds too often stay. Sales carry no id, so equal ones are
    told apart by number only.
    """
    scratch_root(spark)
    version = tables.current(spark)
    lost = landing_differences(messages, tables.read(spark, name, version)).where("difference < 0")
    lost = lost.select("customer", "quantity", (-F.col("difference")).alias("rows")).checkpoint()
    count = lost.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if count:
        parts = F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(_EXPANDED).cast("long"))
        dealt = lost.withColumn("first", F.explode(parts)).repartition("customer", "quantity", "first")
        rows = dealt.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(_EXPANDED), F.col("rows") - F.col("first")))))
        tables.change(spark, version, append={name: rows.select("customer", "quantity")})
    return count


def recover_quarantined(spark: SparkSession, tables: SinkTables, sales: str = "sales", quarantine: str = "quarantine") -> DataFrame:
    """Move sales that quarantined messages still state legibly to table ``sales``; returns the moved messages.

    Both tables change in one step, so no message is lost or counted twice if the job stops.
    """
    scratch_root(spark)
    version = tables.current(spark)
    read = legible_sales(tables.read(spark, quarantine, version)).checkpoint()
    moved = read.where("legible_quantity IS NOT NULL").select(
        "topic", "partition", "offset", "timestamp", F.col("legible_customer").alias("customer"), F.col("legible_quantity").alias("quantity")
    )
    if not moved.isEmpty():
        tables.change(spark, version, append={sales: moved}, replace={quarantine: read.where("legible_quantity IS NULL")})
    return moved
