"""Typed order lines from the raw sales-order export, and revenue computed from them."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tallyho.functions.casting import lenient_double
from tallyho.plans.sql import lenient_double_sql
from tallyho.plans.tables import read_table
from tallyho.session import new_run_dir, scratch_root
from tallyho.sources.files import replace_table


@arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode's composed form (NFC), which Spark has no function for."""
    names = text.dictionary_encode()
    known = [name and normalize("NFC", name) for name in names.dictionary.to_pylist()]
    return pa.array(known, pa.string()).take(names.indices)


def written_date(text: Column) -> Column:
    """The date of ``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``yyyy-MM-dd HH:mm:ss`` text; NULL for any other."""
    turned = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
    return F.when(turned.rlike(r"^\d{4}-\d{2}-\d{2}\z"), turned.try_cast("date")).when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), text.try_cast("timestamp_ntz").cast("date")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Order lines with typed columns, each exported line once; what does not parse is NULL in its column alone."""
    name = F.regexp_replace(F.regexp_replace("customer_name", r"[ \t\r\n]+", " "), "^ | \\z", "")
    price = F.regexp_extract("unit_price", r"^\$?(\d{1,10})[.,](\d{2})\z", 1)
    cents = F.regexp_extract("unit_price", r"^\$?(\d{1,10})[.,](\d{2})\z", 2)
    return lines.distinct().select(
        "order_id",
        written_date(F.col("order_date")).alias("order_date"),
        composed(F.when(name != "", name)).alias("customer_name"),
        F.upper("product").alias("product"),
        lenient_double("quantity").alias("quantity"),
        F.when(price != "", F.concat(price, F.lit("."), cents)).cast("decimal(12,2)").alias("unit_price"),
        "notes",
    )


def typed_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_lines`` typed and stored as table ``order_lines_typed``, replacing an earlier one."""
    typed = typed_lines(read_table(spark, tables_dir, "order_lines"))
    return replace_table(typed, "order_lines_typed", new_run_dir(spark, "order-lines-typed"))


_DATE_SQL = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) "
    "WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN TRY_CAST(order_date[7:10] || '-' || order_date[4:5] || '-' || order_date[1:2] AS DATE) "
    "WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(TRY_CAST(order_date AS TIMESTAMP) AS DATE) END"
)
TYPED_ORDER_LINES_SQL = (
    f"SELECT order_id, {_DATE_SQL} AS order_date, "
    "NULLIF(nfc_normalize(trim(regexp_replace(customer_name, '[ \\t\\r\\n]+', ' ', 'g'), ' ')), '') AS customer_name, "
    f"upper(product) AS product, {lenient_double_sql('quantity')} AS quantity, "
    "CASE WHEN regexp_full_match(unit_price, '[$]?[0-9]{1,10}[.,][0-9]{2}') "
    "THEN CAST(replace(replace(unit_price, '$', ''), ',', '.') AS DECIMAL(12,2)) END AS unit_price, notes "
    "FROM (SELECT DISTINCT * FROM order_lines)"
)


def product_revenue(typed: DataFrame) -> DataFrame:
    """Revenue per month and product; lines without a usable quantity or price are counted, not valued."""
    worth = F.col("quantity") * F.col("unit_price").cast("double")
    valued = F.col("unit_price").isNotNull() & (F.abs("quantity") < float("inf"))
    return typed.groupBy(F.trunc("order_date", "month").alias("month"), "product").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.coalesce(valued, F.lit(False))).alias("unvalued_lines"),
        F.sum(F.when(valued, worth)).alias("revenue"),
    )


def monthly_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product and month of ``order_lines``."""
    return product_revenue(typed_lines(read_table(spark, tables_dir, "order_lines")))


_VALUED_SQL = "unit_price IS NOT NULL AND quantity IS NOT NULL AND isfinite(quantity)"
MONTHLY_PRODUCT_REVENUE_SQL = (
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product, COUNT(*) AS lines, "
    f"COUNT(*) FILTER (WHERE NOT ({_VALUED_SQL})) AS unvalued_lines, "
    f"SUM(quantity * CAST(unit_price AS DOUBLE)) FILTER (WHERE {_VALUED_SQL}) AS revenue "
    f"FROM ({TYPED_ORDER_LINES_SQL}) GROUP BY 1, 2"
)


def _valued() -> Column:
    usable = F.col("unit_price").isNotNull() & (F.abs("quantity") < float("inf"))
    return F.when(usable, F.col("quantity") * F.col("unit_price").cast("double"))


def retained_customers(typed: DataFrame) -> DataFrame:
    """Per month of first order and later month: customers who order, their orders and revenue.

    Names that differ only in case are one customer. Lines are added up per customer, month and
    order first, so a customer who places most orders brings one row for each of them.
    """
    known = typed.where("customer_name IS NOT NULL AND order_date IS NOT NULL")
    orders = known.groupBy(F.lower("customer_name").alias("customer"), F.trunc("order_date", "month").alias("month"), "order_id").agg(
        F.sum(_valued()).alias("revenue")
    )
    first = orders.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    return orders.join(first, "customer").groupBy("cohort_month", "month").agg(
        F.count_distinct("customer").alias("customers"), F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue")
    )


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of ``order_lines`` order again in later months."""
    return retained_customers(typed_lines(read_table(spark, tables_dir, "order_lines")))


CUSTOMER_RETENTION_SQL = (
    "WITH l AS (SELECT *, lower(customer_name) AS customer, CAST(date_trunc('month', order_date) AS DATE) AS month FROM "
    f"({TYPED_ORDER_LINES_SQL}) WHERE customer_name IS NOT NULL AND order_date IS NOT NULL), "
    "c AS (SELECT customer, MIN(month) AS cohort_month FROM l GROUP BY 1) "
    "SELECT cohort_month, month, COUNT(DISTINCT customer) AS customers, COUNT(DISTINCT order_id) AS orders, "
    f"SUM(quantity * CAST(unit_price AS DOUBLE)) FILTER (WHERE {_VALUED_SQL}) AS revenue FROM l JOIN c USING (customer) GROUP BY 1, 2"
)


def product_pairs(typed: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, with how much more often than chance (``lift``)."""
    scratch_root(typed.sparkSession)
    held = typed.where("product IS NOT NULL").select("order_id", "product").distinct().checkpoint()
    orders = held.select("order_id").distinct().count()
    one, other = (held.select("order_id", F.col("product").alias(f"product_{x}")) for x in "ab")
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    counts = held.groupBy("product").agg(F.count("*").alias("held"))
    for x in "ab":
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{x}"), F.col("held").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products of ``order_lines`` are ordered together."""
    return product_pairs(typed_lines(read_table(spark, tables_dir, "order_lines")))


PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH h AS (SELECT DISTINCT order_id, product FROM ({TYPED_ORDER_LINES_SQL}) WHERE product IS NOT NULL), "
    "c AS (SELECT product, COUNT(*) AS n FROM h GROUP BY 1), "
    "p AS (SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders FROM h a JOIN h b "
    "ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2) "
    "SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b, "
    "CAST(orders AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM h) / (CAST(a.n AS DOUBLE) * b.n) AS lift "
    "FROM p JOIN c a ON a.product = product_a JOIN c b ON b.product = product_b"
)
