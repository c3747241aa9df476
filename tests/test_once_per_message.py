"""Deliveries of one message told from messages of their own, on made-up payloads."""

from tallyho.operators.topics import once_per_message
from tests.support import plan_text, spark_bag

COLUMNS = "topic string, partition int, offset long, message_id long, value binary"
SALE, OTHER = b'{"customer": "Ada", "quantity": 2}', b'{"customer": "Ada", "quantity": 3}'
DELIVERIES = [
    ("sales", 0, 1, 7, SALE),
    ("sales", 0, 1, 7, SALE),  # replayed
    ("sales", 0, 5, 7, SALE),  # sent again
    ("sales", 0, 6, 7, OTHER),
    ("sales", 1, 1, 7, SALE),
    ("sales", 0, 7, 8, None),
    ("sales", 0, 8, 8, None),
    ("sales", 0, 9, 8, b""),
    ("sales", 0, 10, None, SALE),
    ("sales", 0, 10, None, SALE),
    ("sales", 0, 11, None, SALE),
    ("sales", 0, 12, None, None),
]


def test_odd_deliveries(spark):
    messages = once_per_message(spark.createDataFrame(DELIVERIES, COLUMNS))
    expected = {(7, "Ada", 2): 2, (7, "Ada", 3): 1, (8, None, None): 2, (None, "Ada", 2): 2, (None, None, None): 1}
    assert spark_bag(messages) == expected


def test_digests_are_shuffled_as_bytes(spark):
    assert "unhex(sha2(" in plan_text(once_per_message(spark.createDataFrame(DELIVERIES, COLUMNS)))
