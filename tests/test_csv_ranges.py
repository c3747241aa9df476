"""Byte ranges of CSV files against Spark's reader of whole files. All exports are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest

from tallyho.plans.sales import customer_sales_etl
from tallyho.sources import read_csv
from tallyho.sources.csv_ranges import _range_ends, read_csv_ranges
from tests.support import plan_text, spark_bag


HEADER = ["Order ID", "Customer Name", "Quantity", 'No"tes']


def export(path, rows, end="\n", last=True, header=HEADER):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & set('",\n\r') else v
    text = end.join(",".join(map(quoted, row)) for row in [header, *rows]) + end * last
    with open(path, "w", newline="") as file:
        file.write(text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    notes = ["", "plain", "two\nlines", 'say "so"', 'a,b\n"c"\n\n\nd', '"', '""\n', "\n", " blank ", "é ü\n" * 40, "x" * 300]
    return [[str(i), rng.choice(["Acme", 'B"olt, Inc', " Crux", ""]), str(i % 7), rng.choice(notes)] for i in range(400)]


@pytest.mark.parametrize("end, last", [("\n", True), ("\n", False), ("\r\n", True)])
def test_ranges_give_the_rows_of_whole_files(spark, scratch, rows, end, last):
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    export(f"{folder}/a.csv", rows, end, last)
    export(f"{folder}/b.csv", rows[:3], end, last)
    export(f"{folder}/c.csv", [], end, last)
    whole = read_csv(spark, folder, infer=False, range_bytes=None)
    for size in (37, 400, 5000, 1 << 20):
        found = read_csv_ranges(spark, folder, size)
        assert found.columns == whole.columns and spark_bag(found) == spark_bag(whole), size


def test_a_large_file_is_read_by_many_tasks(spark, scratch, rows):
    path = os.path.join(scratch, "orders.csv")
    export(path, rows)
    ranged = read_csv(spark, path, infer=False, range_bytes=2000)
    assert ranged.rdd.getNumPartitions() >= os.path.getsize(path) // 2000
    assert read_csv(spark, path, infer=False).rdd.getNumPartitions() == 1
    expected = customer_sales_etl(spark, path, f"{scratch}/whole", range_bytes=None)
    assert spark_bag(customer_sales_etl(spark, path, f"{scratch}/ranges", range_bytes=2000)) == spark_bag(expected)
    assert "Quantity:string" not in plan_text(ranged.select("Customer Name")).split("from_csv")[0]
    ranged.createOrReplaceTempView("ranged_orders")
    assert spark.sql("SELECT COUNT(*) FROM ranged_orders").first()[0] == len(rows)


def test_types_are_inferred_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "typed.csv")
    values = [[str(i), str(i), "1.5", "2026-01-02", "2026-01-02 03:04:05", "true", "", "two\nlines", str(i)] for i in range(300)]
    values[-1][1], values[-1][8] = str(1 << 40), " "  # The last row decides on two of the types.
    export(path, values, header=[f"Column {i}" for i in range(9)])
    whole, ranged = read_csv(spark, path, range_bytes=None), read_csv(spark, path, range_bytes=5000)
    assert whole.rdd.getNumPartitions() == 1 and ranged.rdd.getNumPartitions() >= os.path.getsize(path) // 5000
    assert ranged.dtypes == whole.dtypes and len({kind for _, kind in whole.dtypes}) == 7
    assert spark_bag(ranged) == spark_bag(whole)


@pytest.mark.parametrize("lines", [["n", "1", "  ", "3"], ["n", "1", "", "3"], ["n"], ["n", "n", "n"], ["a,b", "1", "2,x", "3,4,5"]])
def test_types_of_odd_exports(spark, scratch, lines):
    path = os.path.join(scratch, "odd.csv")
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    whole, ranged = read_csv(spark, path, range_bytes=None), read_csv(spark, path, range_bytes=4)
    assert ranged.dtypes == whole.dtypes and spark_bag(ranged) == spark_bag(whole)


def test_ranges_without_quotes_keep_no_text():
    lines = pa.record_batch({"value": ["a,b"] * 50, "file": [1] * 50, "start": [0] * 20 + [80] * 30})
    assert [row.to_pylist()[0] for row in _range_ends(iter([lines]), frozenset())] == [
        {"file": 1, "start": start, "head": None, "tail": None, "header": False} for start in (0, 80)
    ]


def test_stray_quotes_are_read_whole_if_types_are_inferred(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    with open(path, "w") as file:
        file.write("a,b\n" + "x,1\n" * 20 + 'x,5" pipe\n' + "y,2\n" * 20)
    assert spark_bag(read_csv(spark, path, range_bytes=50)) == spark_bag(read_csv(spark, path, range_bytes=None))
    with pytest.raises(Exception, match="range_bytes=None"):
        read_csv(spark, path, infer=False, range_bytes=50).collect()


def test_stray_quotes_fail_the_read(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    with open(path, "w") as file:
        file.write("a,b\n" + 'x,5" pipe\ny,2\n' * 20)
    with pytest.raises(Exception, match="range_bytes=None"):
        read_csv_ranges(spark, path, 50).collect()
    assert read_csv(spark, path, infer=False, range_bytes=None).count() == 40
