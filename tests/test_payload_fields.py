"""Fields of payloads that are odd, unreadable or missing; all of them are made up for the test."""

import datetime

from tallyho.operators.topics import payload_fields
from tests.support import plan_text

PAYLOADS = [
    b'{"a": 1, "a": "x", "a": 2}',
    b'{"a": 1.0, "b": [1], "c": {"d": 1}, "e": null, "f": true}',
    b'{"a": "1"}',
    b"{}",
    b'{"a": 1} {"a": 1}',
    b"{'a': 1}",
    b'{"a": 1, "b": }',
    b"[1]",
    b"",
    None,
]


def messages(spark):
    sent = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([("sales", sent, p) for p in PAYLOADS], "topic string, timestamp timestamp, value binary")


def test_odd_payloads(spark):
    found = {(row.field, row.type): row.messages for row in payload_fields(messages(spark)).collect()}
    types = {("a", "integer"): 1, ("a", "string"): 2, ("a", "decimal"): 1, ("b", "array"): 1}
    assert found == types | {("c", "object"): 1, ("e", "null"): 1, ("f", "boolean"): 1, (None, None): 6}


def test_member_texts_are_parsed_once(spark):
    assert plan_text(payload_fields(messages(spark))).count("from_json(MapType(StringType,StringType") == 1
