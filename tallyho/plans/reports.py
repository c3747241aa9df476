"""Analytics over stored quality reports and the per-run gate.

Every query parses the report files once (:func:`scan_report_files`) and
works on the parsed rows; unreadable files are kept and flagged there, and
dropped by the analytics that need readable reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import reports as ops
from tallyho.operators.gate import QualityGateError, enforce, run_verdict, verdicts
from tallyho.plans.tables import read_table

# DuckDB parse of the report bodies. A body is readable when it is a single
# JSON object; ``j`` holds it then, and NULL otherwise, so that the JSON
# functions only ever see valid text.
_VALID_BODIES_SQL = "SELECT *, CASE WHEN json_valid(body) THEN body END AS v FROM report_files"
_OBJECT_BODIES_SQL = f"SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM ({_VALID_BODIES_SQL})"


def _text(member: str) -> str:
    return f"json_extract_string(j, '$.{member}')"


def _integer(member: str, kind: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{member}') IN ('BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(j, '$.{member}') AS {kind}) END"
    )


SCANNED_REPORTS_SQL = (
    f"SELECT path, modified, j IS NOT NULL AS readable, {_text('run_id')} AS run_id, "
    f"{_text('pipeline')} AS pipeline, {_text('execution_time')} AS execution_time, "
    f"{_text('status')} AS status, "
    f"CASE WHEN json_type(j, '$.duration_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN CAST(json_extract(j, '$.duration_seconds') AS DOUBLE) END AS duration_seconds, "
    f"{_integer('exit_code', 'INTEGER')} AS exit_code, {_integer('total_checks', 'BIGINT')} AS total_checks, "
    f"{_integer('passed', 'BIGINT')} AS passed, {_integer('failed', 'BIGINT')} AS failed, "
    f"{_integer('warnings', 'BIGINT')} AS warnings, "
    f"CASE WHEN json_type(j, '$.checks') = 'ARRAY' THEN from_json(json_extract(j, '$.checks'), "
    f"'[{{\"name\": \"VARCHAR\", \"status\": \"VARCHAR\", \"actual\": \"VARCHAR\"}}]') END AS checks, "
    f"{_text('log_file')} AS log_file FROM ({_OBJECT_BODIES_SQL})"
)

_LISTED_SQL = (
    "SELECT path, run_id, pipeline, position, checks[position].name AS name, "
    "checks[position].status AS status, checks[position].actual AS actual FROM ("
    "SELECT path, run_id, pipeline, checks, CAST(generate_subscripts(checks, 1) AS INTEGER) AS position "
    f"FROM ({SCANNED_REPORTS_SQL}) WHERE readable AND checks IS NOT NULL)"
)


def scanned_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report file parsed, with unreadable files flagged."""
    return ops.scan_report_files(read_table(spark, tables_dir, "report_files"))


def run_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pass or fail verdict per run id with a readable stored report."""
    return verdicts(scanned_reports(spark, tables_dir).where(F.col("readable")))


RUN_VERDICTS_SQL = (
    "SELECT run_id, COUNT(*) AS reports, CASE WHEN COUNT(*) = 1 THEN MAX(status) END AS status, "
    "COALESCE(COUNT(*) = 1 AND MAX(status) = 'SUCCESS', false) AS passed "
    f"FROM ({SCANNED_REPORTS_SQL}) WHERE readable AND run_id IS NOT NULL GROUP BY run_id"
)


def listed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed check of every readable stored report."""
    return ops.report_checks(scanned_reports(spark, tables_dir))


LISTED_CHECKS_SQL = _LISTED_SQL


def failed_report_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FAILED checks of every readable stored report with their measured values."""
    return ops.failed_checks(scanned_reports(spark, tables_dir))


FAILED_REPORT_CHECKS_SQL = (
    f"SELECT path, run_id, position, name, actual FROM ({_LISTED_SQL}) WHERE status = 'FAILED'"
)


def inconsistent_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable reports whose counters are missing or disagree with their check list."""
    return ops.report_consistency(scanned_reports(spark, tables_dir))


INCONSISTENT_REPORTS_SQL = (
    "SELECT * FROM (SELECT path, run_id, total_checks, passed, failed, warnings, "
    "CAST(COALESCE(len(list_filter(checks, lambda c: c.status = 'PASSED')), 0) AS BIGINT) AS listed_passed, "
    "CAST(COALESCE(len(list_filter(checks, lambda c: c.status = 'FAILED')), 0) AS BIGINT) AS listed_failed "
    f"FROM ({SCANNED_REPORTS_SQL}) WHERE readable) WHERE total_checks IS NULL OR passed IS NULL "
    "OR failed IS NULL OR warnings IS NULL OR passed <> listed_passed OR failed <> listed_failed "
    "OR passed + failed + warnings <> total_checks"
)


def check_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check name, how often stored reports listed it and how often it FAILED."""
    return ops.check_failure_rates(scanned_reports(spark, tables_dir))


CHECK_FAILURE_RATES_SQL = (
    "SELECT name, COUNT(*) AS listed, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed "
    f"FROM ({_LISTED_SQL}) GROUP BY name"
)


def daily_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per execution day, stored reports by outcome."""
    return ops.daily_quality_summary(scanned_reports(spark, tables_dir))


DAILY_QUALITY_SUMMARY_SQL = (
    "SELECT CAST(substr(execution_time, 1, 10) AS DATE) AS day, COUNT(*) AS reports, "
    "COUNT(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed, "
    "COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')) AS other "
    f"FROM ({SCANNED_REPORTS_SQL}) WHERE readable "
    "AND regexp_full_match(execution_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(execution_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1"
)


def latest_report_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently written readable report of each pipeline."""
    return ops.latest_report_per_pipeline(scanned_reports(spark, tables_dir))


LATEST_REPORT_PER_JOB_SQL = (
    "SELECT pipeline, path, run_id, status, modified FROM ("
    "SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY modified DESC, path DESC) AS rn "
    f"FROM ({SCANNED_REPORTS_SQL}) WHERE readable AND pipeline IS NOT NULL) WHERE rn = 1"
)


def retried_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that stored several reports, and whether the attempts disagree."""
    return ops.retried_runs(scanned_reports(spark, tables_dir))


RETRIED_RUNS_SQL = (
    "SELECT run_id, COUNT(*) AS files, COUNT(DISTINCT status) AS statuses, MIN(modified) AS first_modified, "
    "MAX(modified) AS last_modified, arg_max(status, (modified, path)) AS last_status "
    f"FROM ({SCANNED_REPORTS_SQL}) WHERE readable AND run_id IS NOT NULL GROUP BY run_id HAVING COUNT(*) >= 2"
)


def gate_run(spark: SparkSession, tables_dir: str, run_id: str, raise_on_failure: bool = True) -> DataFrame:
    """The verdict of run ``run_id`` from the stored reports; raises when it did not pass."""
    verdict = run_verdict(scanned_reports(spark, tables_dir).where(F.col("readable")), run_id)
    if raise_on_failure:
        enforce(verdict, run_id)
    return verdict


__all__ = [
    "QualityGateError",
    "check_failure_rates",
    "daily_quality_summary",
    "failed_report_checks",
    "gate_run",
    "inconsistent_reports",
    "latest_report_per_job",
    "listed_checks",
    "retried_runs",
    "run_verdicts",
    "scanned_reports",
]


def failure_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each pipeline's checks began to fail in the stored reports, for how long, and whether they recovered."""
    return ops.quality_incidents(scanned_reports(spark, tables_dir))


FAILURE_INCIDENTS_SQL = (
    "WITH e AS (SELECT pipeline, path, modified, UNNEST(checks) AS c FROM "
    f"({SCANNED_REPORTS_SQL}) WHERE readable AND pipeline IS NOT NULL), "
    "l AS (SELECT pipeline, c.name AS name, path, modified, COALESCE(BOOL_OR(c.status = 'FAILED'), false) AS fails "
    "FROM e WHERE c.name IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT *, COUNT(*) FILTER (WHERE NOT fails) OVER (PARTITION BY pipeline, name ORDER BY modified, path "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS series FROM l) "
    "SELECT pipeline, name, arg_min(path, (modified, path)) FILTER (WHERE fails) AS first_path, "
    "MIN(modified) FILTER (WHERE fails) AS started, MAX(modified) FILTER (WHERE fails) AS last_failed, "
    "COUNT(*) FILTER (WHERE fails) AS failures, MAX(modified) FILTER (WHERE NOT fails) AS resolved "
    "FROM s GROUP BY pipeline, name, series HAVING BOOL_OR(fails)"
)
