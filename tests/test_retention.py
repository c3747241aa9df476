"""Customer retention on lines with blank names, unreadable dates, repeats and an order id that several customers use."""

import datetime

from tallyho.plans.order_lines import customer_retention
from tests.support import spark_bag

COLUMNS = "order_id long, order_date string, customer_name string, product string, quantity string, unit_price string, notes string"
LINES = [
    (1, "2026-01-05", "Ada Ltd", "SKU-1", "2", "1.50", None),
    (1, "2026-01-05", "Ada Ltd", "SKU-1", "2", "1.50", None),  # exported twice
    (1, "2026-01-05", "Ada Ltd", "SKU-1", "2", "1.50", "gate 3"),
    (1, "05/01/2026", " ADA  LTD", "SKU-2", "n/a", "4.00", None),
    (0, "2026-02-01", "ada ltd", "SKU-1", "1", "10.00", None),
    (0, "2026-02-01", "Bo", "SKU-1", "1", "20.00", None),
    (0, "2026-02-09", "Cy", "SKU-1", None, "20.00", None),
    (2, "2026-03-01", "Cy", "SKU-1", "1", None, None),
    (3, "2026-01-01", None, "SKU-1", "1", "1.00", None),
    (3, "2026-01-01", " ", "SKU-1", "1", "1.00", None),
    (3, "soon", "Bo", "SKU-1", "1", "1.00", None),
    (3, None, "Bo", "SKU-1", "1", "1.00", None),
]


def test_odd_lines(spark, scratch):
    spark.createDataFrame(LINES, COLUMNS).repartition(3).write.parquet(f"{scratch}/order_lines.parquet")
    january, february, march = (datetime.date(2026, month, 1) for month in (1, 2, 3))
    assert spark_bag(customer_retention(spark, scratch)) == {
        (january, january, 1, 1, 6.0): 1,
        (january, february, 1, 1, 10.0): 1,
        (february, february, 2, 1, 20.0): 1,
        (february, march, 1, 1, None): 1,
    }


def test_no_lines(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/order_lines.parquet")
    assert not customer_retention(spark, scratch).collect()
