"""Per-partition profiles of a topic's messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.json_codec import STRICT_JSON, parse_sales
from tallyho.operators.reports import member_texts, readable_json_object
from tallyho.session import scratch_root


def topic_partition_stats(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, distinct offsets, offset range and time range.

    More messages than distinct offsets means replays or a recreated log;
    fewer distinct offsets than the offset range means lost offsets. Spark
    plans the distinct count as a shuffle on (topic, partition, offset), so
    even one huge partition is spread over many tasks.
    """
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def message_null_profile(messages: DataFrame) -> DataFrame:
    """Per partition: messages and how many parse to a NULL customer, quantity or both."""
    parsed = parse_sales(messages, keep=("partition",))
    customer_null = F.col("customer").isNull()
    quantity_null = F.col("quantity").isNull()
    return parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(customer_null).alias("customer_missing"),
        F.count_if(quantity_null).alias("quantity_missing"),
        F.count_if(customer_null & quantity_null).alias("both_missing"),
    )


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, distinct rows, and replays (exact repeats).

    A replay is a delivered row equal in every envelope field and payload to
    another delivered row, as a consumer restarted before committing would
    see. The rows are first counted per exact copy, keys and payloads by their
    SHA-256 digests, so the shuffle carries no payload and the per-partition
    step aggregates one row per distinct message.
    """
    digests = [F.sha2(c, 256).alias(c) for c in ("key", "value")]
    envelope = [*digests, "topic", "partition", "offset", "timestamp", "timestampType"]
    copies = messages.groupBy(*envelope).agg(F.count(F.lit(1)).alias("_n"))
    per_partition = copies.groupBy("topic", "partition").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_partition.withColumn("replays", F.col("messages") - F.col("distinct_rows"))


def late_messages(messages: DataFrame, bucket_width: int = 1_000_000) -> DataFrame:
    """Messages created earlier than a message already delivered before them.

    Within each (topic, partition), a message is late when its ``timestamp`` is
    earlier than the latest ``timestamp`` among messages at strictly lower
    offsets. Returns topic, partition, offset, timestamp, latest_before and
    seconds_late for every late message (replays of a late message included).

    A topic partition can be arbitrarily large, and one offset may be
    replayed any number of times, so no window spans either. Copies are first
    collapsed to distinct (offset, timestamp) pairs by a partially aggregated
    group-by, which is checkpointed because two later steps read it. Offsets are cut into buckets of ``bucket_width``; the latest time
    before each bucket comes from a prefix maximum over the small per-bucket
    table, and the running maximum inside a bucket is a window over the
    distinct pairs of at most ``bucket_width`` offsets. The late pairs are then
    joined back to the messages, so every copy is reported; adaptive execution
    splits a heavily replayed pair on that join. The result is the same for any
    bucket width.
    """
    keys = ["topic", "partition"]
    rows = messages.select(*keys, "offset", "timestamp")
    pairs = rows.distinct().withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_width)).cast("long"))
    scratch_root(messages.sparkSession)
    pairs = pairs.checkpoint()
    lower_offsets = (
        Window.partitionBy(*keys, "_bucket").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    )
    within = pairs.withColumn("_within", F.max("timestamp").over(lower_offsets))
    per_bucket = within.groupBy(*keys, "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = per_bucket.select(
        *keys, "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_before_bucket")
    )
    latest = F.greatest(F.col("_within"), F.col("_before_bucket"))
    late_pairs = (
        within.join(before_bucket, [*keys, "_bucket"], "left")
        .withColumn("latest_before", latest)
        .where(F.col("timestamp") < F.col("latest_before"))
        .select(*keys, "offset", "timestamp", "latest_before")
    )
    late = rows.join(late_pairs, [*keys, "offset", "timestamp"])
    return late.select(
        *keys,
        "offset",
        "timestamp",
        "latest_before",
        ((F.unix_micros("latest_before") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("seconds_late"),
    )


def faults() -> dict[str, Column]:
    """What is wrong with a parsed message, by column name: each true or false, never NULL."""
    return {
        "missing_customer": F.col("customer").isNull(),
        "missing_quantity": F.col("quantity").isNull(),
        "non_positive_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
    }


def once_per_message(deliveries: DataFrame) -> DataFrame:
    """``message_id``, parsed ``customer`` and ``quantity`` of each message, in a batch or over a stream's whole life.

    Deliveries with equal topic, partition, ``message_id`` and payload are one message; without
    an id, those at one offset are. Payloads are parsed first and compared by their SHA-256
    digests, so only short rows are shuffled and kept as state: a digest is 32 bytes, half its hex text.
    """
    numbered = F.col("message_id").isNotNull()
    keyed = deliveries.withColumns(
        {"digest": F.when(numbered, F.unhex(F.sha2("value", 256))), "lone_offset": F.when(~numbered, F.col("offset"))}
    )
    keys = ("topic", "partition", "message_id", "digest", "lone_offset")
    return parse_sales(keyed, keep=keys).dropDuplicates(list(keys)).select("message_id", "customer", "quantity")


def landing_differences(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Pairs of customer and quantity that landed more or less often than they were delivered."""
    sides = parse_sales(messages).withColumns({"d": F.lit(1), "l": F.lit(0)}).unionByName(
        bronze.select("customer", "quantity").withColumns({"d": F.lit(0), "l": F.lit(1)})
    )
    counts = sides.groupBy("customer", "quantity").agg(F.sum("d").alias("delivered"), F.sum("l").alias("landed"))
    return counts.withColumn("difference", F.col("landed") - F.col("delivered")).where("difference <> 0")


def payload_fields(messages: DataFrame) -> DataFrame:
    """Per topic, the top-level members that payloads have and their JSON types, with how many messages have each.

    Numbers are ``integer`` if written without fraction and exponent, else ``decimal``. Payloads that are no
    single JSON object count in a row of their own, with NULL ``field`` and ``type``.
    """
    # As a column, the texts are parsed once, although both the check and the types below read them.
    payload, texts = F.col("payload"), F.col("texts")
    decoded = messages.select("topic", "timestamp", F.col("value").cast("string").alias("payload"))
    parsed = decoded.withColumn("texts", member_texts(payload))
    values = F.map_values(F.from_json(payload, "map<string,variant>", STRICT_JSON))
    # Both arrays are made once per payload; inside the function, they would be parsed for each member.
    kinds = F.coalesce(F.transform(values, F.schema_of_variant), F.array().cast("array<string>"))
    member = lambda kind, entry: F.struct(entry["key"].alias("field"), _json_type(kind, entry["value"]).alias("type"))
    members = F.zip_with(kinds, F.map_entries(texts), member)
    none = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    listed = F.when(readable_json_object(payload, texts), F.array_distinct(members)).otherwise(none)
    return parsed.select("topic", "timestamp", F.inline(listed)).groupBy("topic", "field", "type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )


def _json_type(kind: Column, text: Column) -> Column:
    named = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
    found = F.when(text.rlike(r"^-?[0-9]+\z"), "integer").otherwise("decimal")
    for start, name in named.items():
        found = F.when(kind.startswith(start), name).otherwise(found)
    return found
