"""Messages told apart from their deliveries: each landed once, retries, daily sales, and what the ingest lost.

A producer that retries sends a message again under its id, at a later offset. Rows of one
topic partition with equal id and payload are therefore deliveries of one message; without an
id, only rows at one offset are. Payloads are compared by their SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions.json_codec import parse_sales
from tallyho.operators.topics import landing_differences
from tallyho.plans.tables import read_table, table_path
from tallyho.plans.topics import PARSED_TOPIC_SQL
from tallyho.schemas import EVENT_SCHEMA, NUMBERED_ENVELOPE_SCHEMA
from tallyho.session import new_run_dir, stateful_session
from tallyho.sources.files import read_bronze, read_parquet_stream
from tallyho.streaming.ingest import deduplicated_ingest, run_until_idle

_SENT = ["topic", "partition", "message_id", "digest"]


def _digested(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("digest", F.sha2("value", 256))


def sold_messages(deliveries: DataFrame) -> DataFrame:
    """Each message once: ``message_id``, parsed ``customer`` and ``quantity``, and ``sent``, its earliest create time."""
    lone = F.when(F.col("message_id").isNull(), F.col("offset")).alias("lone_offset")
    keep = (*_SENT, "offset", "timestamp")
    parsed = parse_sales(_digested(deliveries), keep=keep)
    # Customer and quantity follow from the payload; as keys, they keep the aggregation on fixed-width values.
    return parsed.groupBy(*_SENT, lone, "customer", "quantity").agg(F.min("timestamp").alias("sent"))


def customer_sales_by_day(deliveries: DataFrame) -> DataFrame:
    """Messages and quantity per UTC day and customer, retried and replayed messages counted once."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent") / 86400).cast("int")).alias("day")
    return sold_messages(deliveries).groupBy(day, "customer").agg(
        F.count("*").alias("messages"), F.sum(F.col("quantity").cast("long")).alias("total_quantity")
    )


def resent(deliveries: DataFrame) -> DataFrame:
    """Messages delivered at several offsets, with the first and last of them."""
    rows = _digested(deliveries.where(F.col("message_id").isNotNull()))
    sends = rows.groupBy(*_SENT).agg(
        F.count_distinct("offset").alias("sends"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min_by("timestamp", "offset").alias("first_timestamp"),
        F.max_by("timestamp", "offset").alias("last_timestamp"),
    )
    again = sends.where("sends > 1").withColumn("offset", F.col("first_offset"))
    # Only the payloads of messages sent again are fetched; null digests (null payloads) are equal.
    keys = ["topic", "partition", "message_id", "offset"]
    payloads = rows.select(*keys, F.coalesce("digest", F.lit("")).alias("digest"), "value")
    found = again.withColumn("digest", F.coalesce("digest", F.lit(""))).join(payloads, [*keys, "digest"])
    columns = ["sends", "first_offset", "last_offset", "first_timestamp", "last_timestamp"]
    return found.select("topic", "partition", "message_id", "value", *columns).distinct()


def deduplicated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message of ``producer_messages`` once; return the committed sink."""
    run = new_run_dir(spark, "deduplicated")
    deliveries = read_parquet_stream(stateful_session(spark), table_path(tables_dir, "producer_messages"), NUMBERED_ENVELOPE_SCHEMA)
    run_until_idle(deduplicated_ingest(deliveries, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    landed = [NUMBERED_ENVELOPE_SCHEMA["message_id"], *EVENT_SCHEMA.fields]
    return read_bronze(spark, f"{run}/sink", T.StructType(landed))


def daily_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold per customer and day of ``producer_messages``."""
    return customer_sales_by_day(read_table(spark, tables_dir, "producer_messages"))


def resent_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of ``producer_messages`` that a retrying producer sent again."""
    return resent(read_table(spark, tables_dir, "producer_messages"))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of ``topic_messages`` that ``bronze_sales`` lacks or holds too often."""
    return landing_differences(read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "bronze_sales"))


PARSED_DELIVERIES_SQL = PARSED_TOPIC_SQL.replace("FROM topic_messages", "FROM producer_messages")
_MESSAGES_SQL = (
    "SELECT any_value(customer) AS customer, any_value(quantity) AS quantity, MIN(\"timestamp\") AS sent "
    f"FROM ({PARSED_DELIVERIES_SQL}) "
    "GROUP BY topic, \"partition\", message_id, value, CASE WHEN message_id IS NULL THEN \"offset\" END"
)
DEDUPLICATED_SALES_SQL = (
    f"SELECT message_id, any_value(customer) AS customer, any_value(quantity) AS quantity FROM ({PARSED_DELIVERIES_SQL}) "
    'GROUP BY topic, "partition", message_id, CASE WHEN message_id IS NOT NULL THEN value END, '
    'CASE WHEN message_id IS NULL THEN "offset" END'
)
DAILY_CUSTOMER_SALES_SQL = (
    "SELECT CAST(sent AS DATE) AS day, customer, COUNT(*) AS messages, CAST(SUM(quantity) AS BIGINT) AS total_quantity "
    f"FROM ({_MESSAGES_SQL}) GROUP BY 1, 2"
)
RESENT_PAYLOADS_SQL = (
    'SELECT topic, "partition", message_id, value, COUNT(DISTINCT "offset") AS sends, MIN("offset") AS first_offset, '
    'MAX("offset") AS last_offset, arg_min("timestamp", "offset") AS first_timestamp, '
    'arg_max("timestamp", "offset") AS last_timestamp FROM producer_messages WHERE message_id IS NOT NULL '
    'GROUP BY 1, 2, 3, 4 HAVING COUNT(DISTINCT "offset") > 1'
)
INGEST_RECONCILIATION_SQL = (
    "SELECT customer, quantity, CAST(SUM(d) AS BIGINT) AS delivered, CAST(SUM(1 - d) AS BIGINT) AS landed, "
    "CAST(SUM(1 - 2 * d) AS BIGINT) AS difference FROM "
    f"(SELECT customer, quantity, 1 AS d FROM ({PARSED_TOPIC_SQL}) UNION ALL SELECT customer, quantity, 0 FROM bronze_sales) "
    "GROUP BY 1, 2 HAVING SUM(1 - 2 * d) <> 0"
)
