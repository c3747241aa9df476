"""Batch sales jobs: customer totals from a CSV export, and order-line profiles.

The customer-totals job reads a raw sales-order CSV export, reads its quantity
text leniently, normalises the column names and totals the quantity per
customer name, then writes the totals as a CSV folder. The plan is one scan,
a partial aggregate per task, one shuffle on the customer name and a final
aggregate; a customer holding a large share of the lines costs one partial
row per task, so no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions.casting import lenient_cast, lenient_double
from tallyho.functions.naming import column_renames, normalize_columns
from tallyho.operators.aggregates import customer_totals, sum_by
from tallyho.plans.sql import lenient_double_sql
from tallyho.plans.tables import read_table
from tallyho.session import scratch_root
from tallyho.sources.files import RANGE_BYTES, read_csv, write_csv

TOTAL_COLUMN = "per_customer_sales_quantity"


def customer_sales_totals(orders: DataFrame) -> DataFrame:
    """Quantity per customer name of raw order rows (column names as exported)."""
    named = normalize_columns(orders)
    missing = {"customer_name", "quantity"} - set(named.columns)
    if missing:
        raise ValueError(f"sales export lacks columns {sorted(missing)}; has {named.columns}")
    typed = lenient_cast(named.select("customer_name", "quantity"), "quantity")
    return sum_by(typed, "customer_name", "quantity", TOTAL_COLUMN)


# Customer totals of the order-line export: empty and NULL names are one group.
CUSTOMER_SALES_ETL_SQL = (
    "SELECT NULLIF(customer_name, '') AS customer_name, SUM("
    + lenient_double_sql("quantity")
    + ") AS per_customer_sales_quantity FROM order_lines GROUP BY 1"
)


def customer_sales_etl(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: T.StructType | str | None = None,
    multiline: bool = True,
    range_bytes: int | None = RANGE_BYTES,
) -> DataFrame:
    """Total quantity per customer of the CSV export at ``src``, written to ``dst``.

    Without ``schema`` every column is read as text, so names keep their
    spelling (``007`` is not ``7``) and the quantity is read leniently from what
    was written. Files above ``range_bytes`` are read by several tasks, also if
    fields hold line breaks; ``multiline=False`` does so in one pass, for exports
    without any. The totals are written as CSV with a
    header, replacing earlier output, and returned as a DataFrame. They are
    checkpointed first, so the export is read once.
    """
    scratch_root(spark)
    orders = read_csv(spark, src, schema=schema, infer=False, multiline=multiline, range_bytes=range_bytes)
    totals = customer_sales_totals(orders).checkpoint()
    write_csv(totals, dst)
    return totals


def csv_readback(spark: SparkSession, path: str) -> DataFrame:
    """Customer totals as a downstream reader sees the CSV folder at ``path``.

    Names are read as text, and may hold line breaks.
    """
    schema = f"customer_name STRING, {TOTAL_COLUMN} STRING"
    back = spark.read.option("header", True).option("multiLine", True).schema(schema).csv(path)
    return back.select("customer_name", lenient_double(TOTAL_COLUMN).alias(TOTAL_COLUMN))


# The totals as read back from the CSV: names trimmed of outer blanks and
# tabs, NULL when empty; one row per written total.
CSV_READBACK_SQL = (
    "SELECT NULLIF(trim(customer_name, ' ' || chr(9)), '') AS customer_name, per_customer_sales_quantity "
    f"FROM ({CUSTOMER_SALES_ETL_SQL})"
)


def order_lines_as_read(lines: DataFrame) -> DataFrame:
    """Order lines as the CSV job sees them: empty names NULL, quantity read leniently."""
    return lines.select(
        *[c for c in lines.columns if c not in ("customer_name", "quantity")],
        F.when(F.col("customer_name") != "", F.col("customer_name")).alias("customer_name"),
        lenient_double("quantity").alias("quantity"),
    )


def order_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's raw quantity text and its lenient double value."""
    lines = read_table(spark, tables_dir, "order_lines")
    return lines.select("order_id", F.col("quantity").alias("raw"), lenient_double("quantity").alias("quantity"))


ORDER_QUANTITIES_SQL = (
    "SELECT order_id, quantity AS raw, " + lenient_double_sql("quantity") + " AS quantity FROM order_lines"
)


def unparsed_quantities(lines: DataFrame) -> DataFrame:
    """Non-blank quantity texts the lenient cast turns into NULL, with lines and orders."""
    raw = F.col("quantity")
    failing = lines.where(raw.isNotNull() & ~raw.rlike(r"^\s*\z") & lenient_double(raw).isNull())
    return failing.groupBy(raw.alias("raw")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def quantity_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quantity texts of ``order_lines`` that do not parse, with how often each occurs."""
    return unparsed_quantities(read_table(spark, tables_dir, "order_lines"))


QUANTITY_CAST_FAILURES_SQL = (
    "SELECT quantity AS raw, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders FROM order_lines "
    "WHERE quantity IS NOT NULL AND NOT regexp_full_match(quantity, '[ \\t\\n\\x0B\\f\\r]*') AND "
    + lenient_double_sql("quantity")
    + " IS NULL GROUP BY quantity"
)


def column_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position, original and normalised name.

    Built from the schema, which is metadata; raises when two names collide.
    """
    schema = "position INT, original STRING, normalized STRING"
    return spark.createDataFrame(column_renames(df.columns), schema)


ORDER_LINE_COLUMNS_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS original, "
    "replace(lower(column_name), ' ', '_') AS normalized FROM information_schema.columns "
    "WHERE table_name = 'order_lines'"
)

# The order lines as read from their CSV export: empty text reads as NULL.
CSV_SCAN_SQL = (
    "SELECT order_id, NULLIF(order_date, '') AS order_date, NULLIF(customer_name, '') AS customer_name, "
    "NULLIF(product, '') AS product, NULLIF(quantity, '') AS quantity, NULLIF(unit_price, '') AS unit_price, "
    "NULLIF(notes, '') AS notes FROM order_lines"
)


def order_line_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised names of the ``order_lines`` columns, in order."""
    return column_listing(spark, read_table(spark, tables_dir, "order_lines"))


def bronze_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and 64-bit quantity total per exact customer text of ``bronze_sales``."""
    return customer_totals(read_table(spark, tables_dir, "bronze_sales"), "customer", "rows", "total_quantity")


BRONZE_CUSTOMER_TOTALS_SQL = (
    'SELECT customer, COUNT(*) AS "rows", CAST(SUM(quantity) AS BIGINT) AS total_quantity '
    "FROM bronze_sales GROUP BY customer"
)


def _cleaned_name(name):
    # Outer blanks removed and inner runs of blanks collapsed to one space.
    return F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+\z", ""), r"\s+", " ")


def name_variants(lines: DataFrame, column: str = "customer_name") -> DataFrame:
    """Spellings of one customer name that differ only by blanks, case or Unicode form.

    Names are compared after trimming and collapsing blanks, under the ICU
    ``UNICODE_CI`` collation, which ignores case and treats composed and
    decomposed characters as equal. One row per spelling that has at least one
    other variant: customer_key (the group's smallest spelling), spelling,
    lines (with that exact spelling), variants (spellings in the group) and
    group_lines. Such variants split a customer's totals in the CSV job, which
    compares names exactly.

    Lines are first counted per exact spelling (partially aggregated, so a
    customer holding a large share of the lines costs one row per spelling and
    task); only the distinct spellings are then compared under the collation.
    """
    name = F.col(column)
    # Exact spellings first: a binary hash aggregate over the lines. The
    # collation (costly per value) then runs on distinct spellings only.
    spellings = lines.where(name.isNotNull()).groupBy(name.alias("spelling")).agg(F.count(F.lit(1)).alias("lines"))
    cleaned = _cleaned_name(F.col("spelling"))
    per_spelling = spellings.where(cleaned != "").withColumn("_key", F.collate(cleaned, "UNICODE_CI"))
    groups = (
        per_spelling.groupBy("_key")
        .agg(
            F.min("spelling").alias("customer_key"),
            F.count(F.lit(1)).alias("variants"),
            F.sum("lines").alias("group_lines"),
        )
        .where(F.col("variants") > 1)
    )
    return per_spelling.join(groups, "_key").select("customer_key", "spelling", "lines", "variants", "group_lines")


def customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names of ``order_lines`` written in more than one way."""
    return name_variants(read_table(spark, tables_dir, "order_lines"))


_CLEANED_NAME_SQL = "regexp_replace(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
CUSTOMER_NAME_VARIANTS_SQL = (
    f"WITH per AS (SELECT lower(nfc_normalize({_CLEANED_NAME_SQL})) AS k, customer_name AS spelling, "
    "COUNT(*) AS lines FROM order_lines WHERE customer_name IS NOT NULL "
    f"AND {_CLEANED_NAME_SQL} <> '' GROUP BY 1, 2), "
    "g AS (SELECT k, MIN(spelling) AS customer_key, COUNT(*) AS variants, SUM(lines) AS group_lines "
    "FROM per GROUP BY k HAVING COUNT(*) > 1) "
    "SELECT customer_key, spelling, lines, variants, CAST(group_lines AS BIGINT) AS group_lines FROM per JOIN g USING (k)"
)
