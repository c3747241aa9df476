"""Stream ingest: topic messages landed as typed rows in an append-only Parquet sink.

The plan is projections only (decode, parse once, flatten): no shuffle and no
state, so it scales with source parallelism. Progress lives in the checkpoint
and the sink's own commit log; together they make a restart resume after the
last committed batch without rewriting earlier rows.

A checkpoint and its sink folder are one unit. Starting a new checkpoint on a
sink that already holds data would make the sink skip batch ids it has seen
before and silently drop new rows, so :func:`append_stream` refuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.json_codec import parse_sales
from tallyho.operators.topics import faults, once_per_message
from tallyho.session import has_entries
from tallyho.sources.topics import KafkaTopic, Topic, read_topic


class CheckpointMismatch(RuntimeError):
    """A new checkpoint was paired with a sink folder that already holds data."""


def _sink_has_data(spark: SparkSession, path: str) -> bool:
    return has_entries(spark, path, hidden=False) or has_entries(spark, f"{path}/_spark_metadata")


def _checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    return has_entries(spark, f"{checkpoint}/offsets") or has_entries(spark, f"{checkpoint}/commits")


def guard_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Raise :class:`CheckpointMismatch` when a fresh checkpoint meets a non-empty sink.

    A stream that resumes does not look into its sink at all.
    """
    if not _checkpoint_started(spark, checkpoint) and _sink_has_data(spark, path):
        raise CheckpointMismatch(
            f"sink {path!r} already holds data but checkpoint {checkpoint!r} is new; "
            "resume with the sink's own checkpoint or write to a new sink"
        )


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of streaming ``df`` to a Parquet folder.

    ``available_now`` processes everything available and then stops; otherwise
    the query runs until stopped, on ``processing_time`` or the default trigger.
    """
    guard_checkpoint(df.sparkSession, path, checkpoint)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def sales_ingest(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land every message of ``topic`` as a (customer, quantity) row in the sink at ``path``."""
    events = parse_sales(read_topic(spark, topic, streaming=True))
    return append_stream(events, path, checkpoint, available_now=available_now, processing_time=processing_time)


def quarantining_ingest(
    spark: SparkSession,
    topic: Topic,
    path: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land faultless messages in the sink at ``path`` and faulty ones, with their log position, at ``quarantine``.

    Each table is a stream of its own with a checkpoint below ``checkpoint``, so both resume
    without losing or repeating rows, whichever of them stopped. Both must start at the same
    message, so a Kafka topic cannot start at its moving latest offset.
    """
    if isinstance(topic, KafkaTopic) and topic.starting_offsets == "latest":
        raise ValueError("two streams read the topic: set starting_offsets to 'earliest' or to fixed offsets")
    position = ("topic", "partition", "offset", "timestamp", "value")
    events = parse_sales(read_topic(spark, topic, streaming=True), keep=position).withColumns(faults())
    faulty = F.col("missing_customer") | F.col("missing_quantity") | F.col("non_positive_quantity")
    trigger = {"available_now": available_now, "processing_time": processing_time}
    sales = append_stream(events.where(~faulty).select("customer", "quantity"), path, f"{checkpoint}/sales", **trigger)
    return sales, append_stream(events.where(faulty), quarantine, f"{checkpoint}/quarantine", **trigger)


def deduplicated_ingest(
    deliveries: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land each message of the stream ``deliveries`` once, as ``message_id``, ``customer`` and ``quantity``.

    Deliveries may lie any time apart, so the stream remembers a fixed-width key of every message
    it has landed; over long topics, keep that state in RocksDB.
    """
    messages = once_per_message(deliveries)
    return append_stream(messages, path, checkpoint, available_now=available_now, processing_time=processing_time)


def run_until_idle(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish, however long it takes, and raise its error if it failed.

    With ``timeout_seconds``, a query that takes longer is stopped and :class:`TimeoutError` is raised.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish within {timeout_seconds}s")
    error = query.exception()
    if error is not None:
        raise error
    return query
