"""Quality jobs: declared check suites, reports, the bronze quality run.

The bronze quality job reproduces a gate run as one Spark application:
snapshot the committed bronze rows into a named table, measure what the checks
need while its rows are written, store the report under the run id, then gate on the
stored report and raise when the run did not pass. The report is stored
before the gate decides, so a failed run always leaves its report behind.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.aggregates import missing_by_column
from tallyho.operators.checks import DEFAULT_CHECKS, Check, check_measures, check_results, evaluate_rules, threshold_grid
from tallyho.operators.gate import QualityGateError, enforce, run_verdict
from tallyho.operators.preview import preview
from tallyho.operators.reports import build_report, summarise_suites
from tallyho.plans.sales import order_lines_as_read
from tallyho.plans.sql import lenient_double_sql
from tallyho.plans.tables import read_table
from tallyho.session import new_run_dir
from tallyho.sources.files import footer_session, read_bronze, replace_table
from tallyho.sources.reports import read_reports, write_report

# The measured values every rule is tried against when tabulating its outcomes.
THRESHOLD_PROBES = (None, float("nan"), -1.0, 0.0, 1.0, 999.0, 1000.0, 1001.0)

REPORT_COLUMNS = (
    "run_id",
    "pipeline",
    "execution_time",
    "status",
    "duration_seconds",
    "exit_code",
    "total_checks",
    "passed",
    "failed",
    "warnings",
    "checks",
)


def check_targets(spark: SparkSession, tables_dir: str) -> Mapping[str, DataFrame]:
    """The tables check rules may target, as the checks see them."""
    return {
        "bronze_sales": read_table(spark, tables_dir, "bronze_sales"),
        "order_lines": order_lines_as_read(read_table(spark, tables_dir, "order_lines")),
    }


def suite_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared check of ``check_rules`` evaluated on its target table."""
    rules = read_table(spark, tables_dir, "check_rules")
    return evaluate_rules(rules, check_targets(spark, tables_dir))


_METRICS_SQL = " UNION ALL ".join(
    [
        "SELECT 'bronze_sales' AS t, 'row_count' AS metric, NULL AS column_name, CAST(COUNT(*) AS DOUBLE) AS actual FROM bronze_sales",
        "SELECT 'bronze_sales', 'missing_count', 'customer', CAST(COUNT(*) FILTER (WHERE customer IS NULL) AS DOUBLE) FROM bronze_sales",
        "SELECT 'bronze_sales', 'missing_count', 'quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS DOUBLE) FROM bronze_sales",
        "SELECT 'bronze_sales', 'min', 'quantity', CAST(MIN(quantity) AS DOUBLE) FROM bronze_sales",
        "SELECT 'order_lines', 'row_count', NULL, CAST(COUNT(*) AS DOUBLE) FROM ol",
        "SELECT 'order_lines', 'missing_count', 'customer_name', CAST(COUNT(*) FILTER (WHERE customer_name IS NULL) AS DOUBLE) FROM ol",
        "SELECT 'order_lines', 'missing_count', 'quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS DOUBLE) FROM ol",
        "SELECT 'order_lines', 'min', 'quantity', MIN(quantity) FROM ol",
    ]
)

SUITE_RESULTS_SQL = (
    "WITH ol AS (SELECT NULLIF(customer_name, '') AS customer_name, "
    + lenient_double_sql("quantity")
    + " AS quantity FROM order_lines), m AS ("
    + _METRICS_SQL
    + ") SELECT r.suite, r.ordinal, r.name, m.actual, CASE WHEN (CASE r.op WHEN '>' THEN m.actual > r.threshold "
    "WHEN '=' THEN m.actual = r.threshold WHEN '<' THEN m.actual < r.threshold END) THEN 'PASSED' "
    "WHEN r.severity = 'warn' THEN 'WARNED' ELSE 'FAILED' END AS status "
    "FROM check_rules r LEFT JOIN m ON r.target_table = m.t AND r.metric = m.metric "
    "AND r.column_name IS NOT DISTINCT FROM m.column_name"
)


def suite_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rolled-up report per declared suite."""
    return summarise_suites(suite_results(spark, tables_dir), key="suite")


SUITE_REPORTS_SQL = (
    "SELECT suite, CASE WHEN COUNT(*) FILTER (WHERE status = 'PASSED') = COUNT(*) THEN 'SUCCESS' ELSE 'FAILED' END AS status, "
    "CAST(CASE WHEN COUNT(*) FILTER (WHERE status = 'PASSED') = COUNT(*) THEN 0 ELSE 1 END AS INTEGER) AS exit_code, "
    "COUNT(*) AS total_checks, COUNT(*) FILTER (WHERE status = 'PASSED') AS passed, "
    "COUNT(*) FILTER (WHERE status = 'FAILED') AS failed, COUNT(*) FILTER (WHERE status = 'WARNED') AS warnings, "
    "list({'name': name, 'status': status, 'actual': CASE WHEN status <> 'PASSED' THEN CAST(actual AS VARCHAR) END} "
    f"ORDER BY ordinal) AS checks FROM ({SUITE_RESULTS_SQL}) GROUP BY suite"
)


def bronze_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per column of ``bronze_sales``, from the footers of its files."""
    return missing_by_column(read_table(footer_session(spark), tables_dir, "bronze_sales"), ["customer", "quantity"])


BRONZE_MISSING_COUNTS_SQL = (
    "SELECT 'customer' AS column_name, COUNT(*) FILTER (WHERE customer IS NULL) AS missing FROM bronze_sales "
    "UNION ALL SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM bronze_sales"
)


def rule_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared rule's status for a range of measured values, NULL and NaN included."""
    return threshold_grid(read_table(spark, tables_dir, "check_rules"), THRESHOLD_PROBES)


RULE_OUTCOMES_SQL = (
    "SELECT r.suite, r.ordinal, v.actual, CASE WHEN (CASE r.op WHEN '>' THEN v.actual > r.threshold "
    "WHEN '=' THEN v.actual = r.threshold WHEN '<' THEN v.actual < r.threshold END) THEN 'PASSED' "
    "WHEN r.severity = 'warn' THEN 'WARNED' ELSE 'FAILED' END AS status FROM check_rules r, "
    "(VALUES (CAST(NULL AS DOUBLE)), (CAST('NaN' AS DOUBLE)), (-1.0), (0.0), (1.0), (999.0), (1000.0), (1001.0)) v(actual)"
)


def suite_report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each suite's report twice (runs r1 and r2) to a new store and read it back."""
    store = new_run_dir(spark, "report-store")
    # The reports are computed once; the checkpoint cuts their lineage so the
    # second append does not rescan the target tables.
    reports = suite_reports(spark, tables_dir).checkpoint(eager=True)
    for run in ("r1", "r2"):
        keyed = reports.select(
            F.concat(F.lit(f"{run}-"), F.col("suite")).alias("run_id"),
            F.col("suite").alias("pipeline"),
            "status",
            "exit_code",
            "total_checks",
            "passed",
            "failed",
            "warnings",
            "checks",
        )
        write_report(keyed, store)
    return read_reports(spark, store).select(
        "run_id", "pipeline", "status", "exit_code", "total_checks", "passed", "failed", "warnings", "checks"
    )


SUITE_REPORT_STORE_SQL = " UNION ALL ".join(
    f"SELECT '{run}-' || suite AS run_id, suite AS pipeline, status, exit_code, total_checks, passed, failed, "
    f"warnings, checks FROM ({SUITE_REPORTS_SQL})"
    for run in ("r1", "r2")
)


def bronze_quality_job(
    spark: SparkSession,
    path: str,
    report_path: str,
    run_id: str,
    pipeline: str = "bronze_quality",
    checks: Sequence[Check] = DEFAULT_CHECKS,
    snapshot_table: str = "sales",
    snapshot_path: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Snapshot the bronze sink at ``path``, check it, store the report, then gate.

    Returns the report row. When the run did not pass and ``raise_on_failure``
    is set, raises :class:`QualityGateError` after the report is stored; the
    error carries the report. The gate passes only with exactly one report for
    ``run_id``, so each attempt of a run (a retry after a failure included)
    needs its own run id; a reused id makes the gate fail.
    """
    started = time.time()
    execution_time = datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    bronze, observed = read_bronze(spark, path), Observation()
    measures = check_measures(checks)
    replace_table(bronze.observe(observed, F.count(F.lit(1)).alias("rows"), *measures), snapshot_table, snapshot_path)
    names = [f"m{i}" for i in range(len(measures))]
    measured = spark.createDataFrame([tuple(observed.get[m] for m in names)], ", ".join(f"{m} DOUBLE" for m in names))
    results = check_results(measured, checks)
    report = build_report(results, run_id, pipeline, execution_time, time.time() - started)
    write_report(report, report_path)
    # A damaged report of an earlier run has no run id, so it has no say in this one.
    stored = read_reports(spark, report_path, strict=False, run_id=run_id)
    verdict = run_verdict(stored, run_id)
    if raise_on_failure:
        try:
            enforce(verdict, run_id)
        except QualityGateError as error:
            error.report = report
            raise
    return report.select(*REPORT_COLUMNS)


# The committed bronze rows, their count, and the count a snapshot must load.
BRONZE_ROWS_SQL = "SELECT customer, quantity FROM bronze_sales"
BRONZE_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM bronze_sales"
BRONZE_ROWS_LOADED_SQL = "SELECT COUNT(*) AS rows_loaded FROM bronze_sales"


def snapshot_load(spark: SparkSession, path: str, table: str, table_path: str | None = None) -> DataFrame:
    """Replace ``table`` with the committed rows of the sink at ``path``; count them."""
    loaded = replace_table(read_bronze(spark, path), table, table_path)
    return loaded.agg(F.count(F.lit(1)).alias("rows_loaded"))


def inspect_bronze(spark: SparkSession, path: str, show: bool = True) -> DataFrame:
    """Row count of the bronze sink at ``path``; also shows its schema and up to 20 rows."""
    bronze = read_bronze(spark, path)
    if show:
        bronze.printSchema()
        preview(bronze, 20).show(20, truncate=False)
    return bronze.agg(F.count(F.lit(1)).alias("row_count"))
