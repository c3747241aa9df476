import math

from pyspark.sql import functions as F

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest

from tallyho.functions import (
    ColumnNameCollision,
    column_renames,
    derive_sales,
    encode_json,
    lenient_double,
    normalize_columns,
    parse_sales,
)
from tallyho.schemas import EVENT_SCHEMA
from tallyho.sources import id_range

LENIENT = [
    ("5", 5.0),
    (" 3 ", 3.0),
    ("\t14", 14.0),
    ("2.5", 2.5),
    ("7.0", 7.0),
    ("1e2", 100.0),
    ("2.5E1", 25.0),
    ("-3", -3.0),
    ("+4", 4.0),
    ("0", 0.0),
    ("5d", 5.0),
    ("5F", 5.0),
    ("NaN", float("nan")),
    ("Infinity", float("inf")),
    ("1,000", None),
    ("1_000", None),
    ("abc", None),
    ("n/a", None),
    ("TBD", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_lenient_double_reads_numbers_and_nulls_the_rest(spark):
    df = spark.createDataFrame([(t,) for t, _ in LENIENT], "raw string")
    got = [r.q for r in df.select(lenient_double("raw").alias("q")).collect()]
    for (text, want), value in zip(LENIENT, got):
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


# Payload cases, made up for the test (several deliberately malformed), and the
# fields they must give (customer, quantity).
PAYLOADS = [
    ('{"customer":"a","quantity":5}', "a", 5),
    ('{"customer":"a"}', "a", None),
    ('{"quantity":5}', None, 5),
    ('{"customer":"a","quantity":"5"}', "a", None),
    ('{"customer":"a","quantity":5.0}', "a", None),
    ('{"customer":"a","quantity":1e2}', "a", None),
    ('{"customer":"a","quantity":3000000000}', "a", None),
    ('{"customer":7,"quantity":5}', "7", 5),
    ('{"Customer":"a","quantity":5}', None, 5),
    ('{"customer":"a","quantity":5,"x":1}', "a", 5),
    ('{"customer":"","quantity":0}', "", 0),
    ('{"customer":"a","quantity":-2}', "a", -2),
    ('{"customer":" A\\u00e9 ","quantity":1}', " Aé ", 1),
    ('{"customer":null,"quantity":null}', None, None),
    ('[{"customer":"a","quantity":5}]', None, None),
    ('{"customer":"a","quantity":', None, None),
    ('{"customer":"a","quantity":5} trailing', None, None),
    ('{"customer":"a","quantity":5}\n', "a", 5),
    ('{"customer":"a","quantity":5}{"customer":"b"}', None, None),
    ('{"customer":"a}{b","quantity":5}', "a}{b", 5),
    ('{"customer":"a","quantity":5}]', None, None),
    ('{"customer":"a","quantity":5},0]', None, None),
    ('{"customer":{"x":1},"quantity":5} ', '{"x":1}', 5),
    ("plain text", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parse_sales_follows_the_event_rules(spark):
    df = spark.createDataFrame([(None if p is None else bytearray(p.encode()),) for p, _, _ in PAYLOADS], "value binary")
    got = parse_sales(df, keep_payload=True).collect()
    assert len(got) == len(PAYLOADS)
    for (payload, customer, quantity), row in zip(PAYLOADS, got):
        assert row.payload == payload
        assert (row.customer, row.quantity) == (customer, quantity), payload


def test_encode_json_keeps_null_members(spark):
    df = spark.createDataFrame([("a", None), (None, 3), (None, None)], EVENT_SCHEMA)
    values = [bytes(r.value).decode() for r in encode_json(df, ["customer", "quantity"]).collect()]
    for text in values:
        assert '"customer":' in text and '"quantity":' in text


customers = st.one_of(st.none(), st.text(max_size=12))
quantities = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(customers, quantities), min_size=1, max_size=20))
def test_encode_then_parse_is_the_identity(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = parse_sales(encode_json(df, ["customer", "quantity"]).select("value"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_normalize_columns_renames_without_trimming(spark):
    df = spark.createDataFrame([(1, "x", 2)], "`Order ID` int, ` Customer  Name` string, `Qty.` int")
    assert normalize_columns(df).columns == ["order_id", "_customer__name", "qty."]
    assert column_renames(["A B", "c"]) == [(1, "A B", "a_b"), (2, "c", "c")]


def test_normalize_columns_raises_on_collision_naming_both(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ColumnNameCollision, match="'A B'.*'a_b'"):
        normalize_columns(df)


def test_derive_sales_matches_the_demo_producer(spark):
    sales = derive_sales(id_range(spark, 1, 101))
    per = {
        r.customer: (r.n, r.s, r.lo, r.hi)
        for r in sales.groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("quantity").alias("s"),
            F.min("quantity").alias("lo"),
            F.max("quantity").alias("hi"),
        )
        .collect()
    }
    assert per == {
        "Customer_0": (33, 16830, 30, 990),
        "Customer_1": (34, 17170, 10, 1000),
        "Customer_2": (33, 16500, 20, 980),
    }


def test_payloads_that_are_not_strict_json_give_nulls(spark):
    from tallyho.functions.json_codec import parse_sales

    rows = [("{'customer':'a','quantity':5}",), ('{"customer":"a","quantity":NaN}',)]
    got = parse_sales(spark.createDataFrame(rows, "value STRING")).collect()
    assert [tuple(r) for r in got] == [(None, None)] * 2
