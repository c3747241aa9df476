"""Topic jobs: parsing, profiling, publishing and the streaming ingest.

The topic table holds messages in the stream source's envelope. Streaming
queries here read it as a :class:`~tallyho.sources.topics.FileTopic` from its
first row, run with the ``availableNow`` trigger so they end once all input is
processed, and return the sink's committed content as a batch DataFrame. Their
sinks and checkpoints go to a new folder under the session's scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.functions.json_codec import encode_json, parse_sales
from tallyho.operators.preview import preview
from tallyho.operators.topics import (
    late_messages,
    message_null_profile,
    payload_fields,
    replayed_messages,
    topic_partition_stats,
)
from tallyho.plans.tables import read_table, table_path
from tallyho.schemas import ENVELOPE_SCHEMA, EVENT_SCHEMA, QUARANTINE_SCHEMA
from tallyho.session import new_run_dir, session_with
from tallyho.sources.files import read_bronze
from tallyho.sources.topics import FileTopic, read_topic, write_topic
from tallyho.sources.versions import Sink, SinkTables
from tallyho.streaming.ingest import append_stream, quarantining_ingest, run_until_idle, sales_ingest
from tallyho.streaming.totals import read_customer_totals, stream_customer_totals
from tallyho.streaming.upkeep import recover_quarantined

MESSAGE_ORDER = ("timestamp", "partition", "offset")

# DuckDB reading of the payloads under the ingest's rules: one JSON object,
# customer as text of any scalar, quantity only a JSON integer within 32 bits.
# ``j`` holds the payload when it is a JSON object and NULL otherwise, so the
# JSON functions only ever see valid text.
_VALID_PAYLOADS_SQL = (
    "SELECT *, decode(value) AS payload, "
    "CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM topic_messages"
)
_OBJECT_PAYLOADS_SQL = f"SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM ({_VALID_PAYLOADS_SQL})"
_PARSED_CUSTOMER_SQL = (
    "CASE json_type(j, '$.customer') WHEN 'VARCHAR' THEN json_extract_string(j, '$.customer') "
    "WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.customer') AS VARCHAR) END"
)
_PARSED_QUANTITY_SQL = (
    "CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract(j, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
    "THEN CAST(json_extract(j, '$.quantity') AS INTEGER) END"
)
# Every topic row with its payload text and parsed customer and quantity.
PARSED_TOPIC_SQL = (
    f"SELECT *, {_PARSED_CUSTOMER_SQL} AS customer, {_PARSED_QUANTITY_SQL} AS quantity FROM ({_OBJECT_PAYLOADS_SQL})"
)

# Every topic row as stored: what a replay of the whole topic must return.
TOPIC_ROWS_SQL = "SELECT * FROM topic_messages"


def topic_of(tables_dir: str) -> FileTopic:
    """The topic table of ``tables_dir`` as a file topic."""
    return FileTopic(table_path(tables_dir, "topic_messages"))


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload text with its parsed customer and quantity."""
    messages = read_table(spark, tables_dir, "topic_messages")
    return parse_sales(messages, keep_payload=True).select("payload", "customer", "quantity")


PARSED_MESSAGES_SQL = f"SELECT payload, customer, quantity FROM ({PARSED_TOPIC_SQL})"


def partition_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, messages whose parsed customer or quantity is missing."""
    return message_null_profile(read_table(spark, tables_dir, "topic_messages"))


PARTITION_NULL_PROFILE_SQL = (
    'SELECT "partition", COUNT(*) AS messages, COUNT(*) FILTER (WHERE customer IS NULL) AS customer_missing, '
    "COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity_missing, "
    "COUNT(*) FILTER (WHERE customer IS NULL AND quantity IS NULL) AS both_missing "
    f'FROM ({PARSED_TOPIC_SQL}) GROUP BY "partition"'
)


def partition_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, the delivered log positions and times."""
    return topic_partition_stats(read_table(spark, tables_dir, "topic_messages"))


PARTITION_LOG_STATS_SQL = (
    'SELECT topic, "partition", COUNT(*) AS messages, COUNT(DISTINCT "offset") AS distinct_offsets, '
    'MIN("offset") AS min_offset, MAX("offset") AS max_offset, MIN("timestamp") AS first_timestamp, '
    'MAX("timestamp") AS last_timestamp FROM topic_messages GROUP BY topic, "partition"'
)


def partition_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how many delivered rows exactly repeat another."""
    return replayed_messages(read_table(spark, tables_dir, "topic_messages"))


PARTITION_REPLAYS_SQL = (
    'SELECT topic, "partition", CAST(SUM(n) AS BIGINT) AS messages, COUNT(*) AS distinct_rows, '
    'CAST(SUM(n) - COUNT(*) AS BIGINT) AS replays FROM (SELECT topic, "partition", key, value, "offset", '
    '"timestamp", timestampType, COUNT(*) AS n FROM topic_messages GROUP BY ALL) GROUP BY topic, "partition"'
)


def partition_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages created earlier than one already delivered at a lower offset of their partition."""
    return late_messages(read_table(spark, tables_dir, "topic_messages"))


PARTITION_LATE_MESSAGES_SQL = (
    'SELECT topic, "partition", "offset", "timestamp", latest_before, '
    'CAST(epoch_us(latest_before) - epoch_us("timestamp") AS DOUBLE) / 1e6 AS seconds_late FROM ('
    'SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" '
    'RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM topic_messages) '
    'WHERE "timestamp" < latest_before'
)


def first_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 messages by timestamp, partition and offset, for display."""
    return preview(read_table(spark, tables_dir, "topic_messages"), 20, order_by=list(MESSAGE_ORDER))


FIRST_MESSAGES_SQL = 'SELECT * FROM topic_messages ORDER BY "timestamp", "partition", "offset" LIMIT 20'


def encoded_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze row with its JSON encoding as UTF-8 bytes (NULL members kept)."""
    bronze = read_table(spark, tables_dir, "bronze_sales").select("customer", "quantity")
    return encode_json(bronze, ["customer", "quantity"])


def publish_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every bronze row as a keyless JSON record to a new file topic; read it back."""
    topic = FileTopic(new_run_dir(spark, "topic"))
    write_topic(encoded_bronze(spark, tables_dir).select("value"), topic)
    return read_topic(spark, topic, streaming=False).select("key", "value")


def replay_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic as a stream from its first row into a sink; return what was committed."""
    run = new_run_dir(spark, "topic-source")
    stream = read_topic(spark, topic_of(tables_dir), streaming=True)
    run_until_idle(append_stream(stream, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return read_bronze(spark, f"{run}/sink", ENVELOPE_SCHEMA)


def ingest_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every topic message as a typed sales row; return the committed sink."""
    run = new_run_dir(spark, "ingest")
    run_until_idle(sales_ingest(spark, topic_of(tables_dir), f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return read_bronze(spark, f"{run}/sink")


INGESTED_SQL = f"SELECT customer, quantity FROM ({PARSED_TOPIC_SQL})"


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic with faulty messages set aside; return those, with their log position and faults."""
    run = new_run_dir(spark, "quarantine")
    topic, tables = topic_of(tables_dir), (f"{run}/sales", f"{run}/quarantine")
    for query in quarantining_ingest(spark, topic, *tables, f"{run}/checkpoint", available_now=True):
        run_until_idle(query)
    return read_bronze(spark, tables[1], QUARANTINE_SCHEMA)


def recovered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic with faulty messages set aside, then move those that still state a sale legibly; return the moved ones."""
    run = new_run_dir(spark, "recovery")
    sinks = {"sales": Sink(f"{run}/sales", EVENT_SCHEMA), "quarantine": Sink(f"{run}/quarantine", QUARANTINE_SCHEMA)}
    paths = (sink.path for sink in sinks.values())
    for query in quarantining_ingest(spark, topic_of(tables_dir), *paths, f"{run}/checkpoint", available_now=True):
        run_until_idle(query)
    return recover_quarantined(spark, SinkTables(f"{run}/versions", sinks))


QUARANTINED_SQL = (
    'SELECT topic, "partition", "offset", "timestamp", value, customer, quantity, customer IS NULL AS missing_customer, '
    "quantity IS NULL AS missing_quantity, COALESCE(quantity <= 0, false) AS non_positive_quantity "
    f"FROM ({PARSED_TOPIC_SQL}) WHERE customer IS NULL OR quantity IS NULL OR quantity <= 0"
)


def streamed_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-customer message counts and quantity totals after the whole topic."""
    run = new_run_dir(spark, "customer-totals")
    query = stream_customer_totals(
        spark, topic_of(tables_dir), f"{run}/changelog", f"{run}/checkpoint", available_now=True
    )
    run_until_idle(query)
    return read_customer_totals(spark, f"{run}/changelog")


STREAMED_CUSTOMER_TOTALS_SQL = (
    "SELECT customer, COUNT(*) AS messages, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM ("
    + INGESTED_SQL
    + ") GROUP BY customer"
)


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the producers of ``topic_messages`` really send, and in which types."""
    # Payloads may repeat a name inside a member.
    lenient = session_with(spark, **{"spark.sql.variant.allowDuplicateKeys": True})
    return payload_fields(read_table(lenient, tables_dir, "topic_messages"))
