"""Running per-customer totals over the topic stream.

A streaming aggregation keeps, per parsed customer, the message count and the
64-bit quantity total in the state store (inside the checkpoint), so a restart
continues the totals. Each micro-batch emits only the customers it changed
(update mode) and appends them to a changelog folder partitioned by batch id.
The current totals are the latest entry per customer; a batch replayed after a
failure re-appends identical rows, which the read collapses.

A long-lived stream's changelog keeps growing, so :func:`compact_customer_totals`
writes the current totals as a snapshot. Changes lie in one folder per
``SEGMENT_BATCHES`` batches, and reads that start from a snapshot list only the
folders that hold later batches.

For very many customers, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) and size
``spark.sql.shuffle.partitions`` before the first start: the state keeps the
partition count it was created with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.json_codec import parse_sales
from tallyho.session import list_names
from tallyho.sources.topics import Topic, read_topic

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("customer", T.StringType(), True),
        T.StructField("messages", T.LongType(), True),
        T.StructField("total_quantity", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


#: Batches whose changes share a folder.
SEGMENT_BATCHES = 100


def _segment(changelog: str, batch_id: int) -> str:
    return f"{changelog.rstrip('/')}/segment={batch_id // SEGMENT_BATCHES}"


def running_totals(events: DataFrame) -> DataFrame:
    """Per customer: message rows and the sum of non-NULL quantities as BIGINT."""
    return events.groupBy("customer").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )


def stream_customer_totals(
    spark: SparkSession,
    topic: Topic,
    changelog: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running-totals query over ``topic``, appending changes to ``changelog``."""
    totals = running_totals(parse_sales(read_topic(spark, topic, streaming=True)))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(_segment(changelog, batch_id))

    writer = totals.writeStream.outputMode("update").foreachBatch(append_changes).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_per_customer(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer").agg(
        F.max_by("messages", "batch_id").alias("messages"),
        F.max_by("total_quantity", "batch_id").alias("total_quantity"),
        F.max("batch_id").alias("batch_id"),
    )


def _changes_since(spark: SparkSession, changelog: str, snapshot: str | None) -> DataFrame:
    read = spark.read.schema(CHANGELOG_SCHEMA)
    snap = read.parquet(snapshot) if snapshot else None
    covered = snap.agg(F.max("batch_id").alias("b")).first().b if snap else None
    first = (covered or 0) // SEGMENT_BATCHES
    later = [n for n in list_names(spark, changelog) if n.startswith("segment=") and int(n[8:]) >= first]
    changes = spark.createDataFrame([], CHANGELOG_SCHEMA)
    if later:
        changes = read.option("basePath", changelog).parquet(*(f"{changelog.rstrip('/')}/{n}" for n in later))
        changes = changes.select(CHANGELOG_SCHEMA.names)
    if covered is None:
        return changes
    # batch_id is the changelog's partition column, so this filter prunes folders.
    return snap.unionByName(changes.where(F.col("batch_id") > F.lit(covered)))


def read_customer_totals(spark: SparkSession, changelog: str, snapshot: str | None = None) -> DataFrame:
    """Current totals: the latest entry per customer, optionally starting from a snapshot."""
    return _latest_per_customer(_changes_since(spark, changelog, snapshot)).drop("batch_id")


def compact_customer_totals(
    spark: SparkSession, changelog: str, snapshot_path: str, previous_snapshot: str | None = None
) -> str:
    """Write the current totals, with the batch each came from, as a new snapshot folder."""
    _latest_per_customer(_changes_since(spark, changelog, previous_snapshot)).write.parquet(snapshot_path)
    return snapshot_path
