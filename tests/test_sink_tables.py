"""Tables that an ingest and other jobs share, and topics read by offset. All messages are made up for the tests."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from tallyho.operators.recovery import legible_sales
from tallyho.schemas import ENVELOPE_SCHEMA


def plainly_read(payload):
    """``(customer, quantity)`` of a payload that states a sale legibly, else None."""
    try:
        pairs = json.loads((payload or b"").decode("utf-8", "replace"), object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        return None
    if isinstance(pairs, list) and len(pairs) == 1:
        pairs = pairs[0]
    if not isinstance(pairs, tuple):
        return None
    named = lambda name: [v for k, v in pairs[1] if k.lower() == name]
    customers, quantities = named("customer"), named("quantity")
    if len(customers) != 1 or len(quantities) != 1 or customers[0] is None or isinstance(customers[0], (list, tuple)):
        return None
    quantity = quantities[0]
    if isinstance(quantity, str):
        try:
            quantity = json.loads(quantity.strip(" \t\r\n"))
        except ValueError:
            return None
    if isinstance(quantity, bool) or not isinstance(quantity, (int, float)) or quantity != quantity // 1 or not 1 <= quantity < 2**31:
        return None
    customer = customers[0] if isinstance(customers[0], str) else json.dumps(customers[0])
    return customer, int(quantity)


def test_legible_sales_match_a_plain_reading(spark, data_root):
    made = [
        b'{"Customer": "A", "QUANTITY": "5"}', b'[{"customer": 7, "quantity": 5.0}]', b'{"customer": true, "quantity": " 1e2 "}',
        b'{"customer": "A", "quantity": 2.5}', b'{"customer": "A", "Customer": "B", "quantity": 1}', b'{"customer": {"a": 1}, "quantity": 1}',
        b'{"customer": "{a", "quantity": 1}', b'{"customer": "A", "quantity": 2147483648}', b'{"customer": "A", "quantity": [1]}',
        b'[{"customer": "A", "quantity": 1}, 2]', b'[[{"customer": "A", "quantity": 1}]]', b'{"customer": "A", "quantity": "1,000"}',
        b'{"customer": "A", "quantity": "1", "x": {"k": 1, "k": 2}}', b'{"customer": "", "quantity": 1} x', b'{"customer": null, "quantity": 3}',
        b'{"customer": "A", "quantity": null}', b'{"customer": "A", "quantity": "0x5"}', b"[]", b"", b"5", None,
    ]
    tables = [spark.createDataFrame([(p and bytearray(p),) for p in made], "value binary")]
    for scale in ("sf0.01", "odd"):
        path = os.path.join(data_root, scale, "topic_messages.parquet")
        tables += [spark.read.parquet(path).select("value")] if os.path.exists(path) else []
    for messages in tables:
        for row in legible_sales(messages).collect():
            found = None if row.legible_quantity is None else (row.legible_customer, row.legible_quantity)
            assert found == plainly_read(row.value), row.value


def numbered(spark, rows):
    values = [(None, bytearray(b'{"customer": "P%d", "quantity": %d}' % (p, o + 1)), "t", p, o) for p, o in rows]
    made = spark.createDataFrame(values, "key binary, value binary, topic string, partition int, offset long")
    return made.withColumns({"timestamp": F.timestamp_seconds("offset"), "timestampType": F.lit(0)}).select(ENVELOPE_SCHEMA.names)
