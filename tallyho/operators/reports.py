"""Quality reports: roll-up of check results and analytics over stored reports.

A report holds a run's counters, overall status and its check list. Stored
report files come in many shapes (indented or one-line, retried runs, missing
members, truncated bodies), so every analytic starts from
:func:`scan_report_files`, which parses each file once and flags the ones that
are not a single JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.json_codec import STRICT_JSON, single_json_value
from tallyho.schemas import REPORT_SCHEMA


def _entry_actual(actual: Column, status: Column) -> Column:
    # The measured value as text ('387.0'), for checks that did not pass.
    return F.when(status != F.lit("PASSED"), actual.cast("string"))


def summarise_suites(results: DataFrame, key: str = "suite") -> DataFrame:
    """Roll check results (key, ordinal, name, actual, status) up to one report per key.

    status is SUCCESS only when every check passed (a WARNED check also makes
    it FAILED); exit_code 0 for SUCCESS else 1; counters satisfy
    passed + failed + warnings = total_checks; checks lists every check in
    ordinal order with ``actual`` as text for checks that did not pass.
    """
    status = F.col("status")
    entry = F.struct(
        F.col("ordinal").alias("ordinal"),
        F.col("name").alias("name"),
        status.alias("status"),
        _entry_actual(F.col("actual"), status).alias("actual"),
    )
    rolled = results.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(status == "PASSED").alias("passed"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "WARNED").alias("warnings"),
        # A suite's entries are bounded by its declared checks.
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    ok = F.col("passed") == F.col("total_checks")
    return rolled.select(
        F.col(key),
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("exit_code"),
        "total_checks",
        "passed",
        "failed",
        "warnings",
        F.transform(
            "_entries",
            lambda e: F.struct(e["name"].alias("name"), e["status"].alias("status"), e["actual"].alias("actual")),
        ).alias("checks"),
    )


def build_report(
    results: DataFrame,
    run_id: str,
    pipeline: str,
    execution_time: str,
    duration_seconds: float,
) -> DataFrame:
    """One report row (the stored report schema) from one suite's check results."""
    keyed = results.withColumn("_run", F.lit(run_id))
    rolled = summarise_suites(keyed, key="_run")
    return rolled.select(
        F.col("_run").alias("run_id"),
        F.lit(pipeline).alias("pipeline"),
        F.lit(execution_time).alias("execution_time"),
        "status",
        F.lit(round(duration_seconds, 2)).cast("double").alias("duration_seconds"),
        "exit_code",
        "total_checks",
        "passed",
        "failed",
        "warnings",
        "checks",
    )


def member_texts(body: Column) -> Column:
    """The top-level members of a JSON object, with their values as text."""
    return F.from_json(body, "map<string, string>", STRICT_JSON)


def readable_json_object(body: Column, texts: Column | None = None) -> Column:
    """True when ``body`` parses as one JSON object (indented or on one line).

    ``texts`` are its :func:`member_texts`, if the caller has a column of them: it saves a parse.
    """
    return F.coalesce(
        F.json_object_keys(body).isNotNull()
        & (member_texts(body) if texts is None else texts).isNotNull()
        & single_json_value(body),
        F.lit(False),
    )


def scan_report_files(files: DataFrame) -> DataFrame:
    """Parse raw report files (path, modified, body): one row per file.

    ``readable`` flags bodies that parse as a single JSON object; the fields of
    unreadable files are all NULL. Members keep their written values; absent
    members are NULL; unknown members are ignored.
    """
    body = F.col("body")
    readable = readable_json_object(body)
    parsed = F.from_json(body, REPORT_SCHEMA, STRICT_JSON)
    staged = files.select("path", "modified", readable.alias("readable"), parsed.alias("_r"))
    fields = [F.when(F.col("readable"), F.col("_r")[f.name]).alias(f.name) for f in REPORT_SCHEMA.fields]
    return staged.select("path", "modified", "readable", *fields)


def _readable(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("readable"))


def report_checks(scanned: DataFrame) -> DataFrame:
    """One row per listed check of every readable report, values as written."""
    exploded = _readable(scanned).select(
        "path", "run_id", "pipeline", F.posexplode("checks").alias("_pos", "_c")
    )
    return exploded.select(
        "path",
        "run_id",
        "pipeline",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.name").alias("name"),
        F.col("_c.status").alias("status"),
        F.col("_c.actual").alias("actual"),
    )


def failed_checks(scanned: DataFrame) -> DataFrame:
    """Listed checks whose status is exactly FAILED, with their measured values."""
    return (
        report_checks(scanned)
        .where(F.col("status") == "FAILED")
        .select("path", "run_id", "position", "name", "actual")
    )


def _count_status(checks: Column, status: str) -> Column:
    return F.coalesce(F.size(F.filter(checks, lambda c: c["status"] == status)), F.lit(0)).cast("long")


def report_consistency(scanned: DataFrame) -> DataFrame:
    """Readable reports whose counters are missing or disagree with their check list."""
    listed = _readable(scanned).select(
        "path",
        "run_id",
        "total_checks",
        "passed",
        "failed",
        "warnings",
        F.when(F.col("checks").isNull(), F.lit(0).cast("long"))
        .otherwise(_count_status(F.col("checks"), "PASSED"))
        .alias("listed_passed"),
        F.when(F.col("checks").isNull(), F.lit(0).cast("long"))
        .otherwise(_count_status(F.col("checks"), "FAILED"))
        .alias("listed_failed"),
    )
    counters = [F.col(c) for c in ("total_checks", "passed", "failed", "warnings")]
    any_missing = counters[0].isNull()
    for c in counters[1:]:
        any_missing = any_missing | c.isNull()
    disagree = (
        any_missing
        | (F.col("passed") != F.col("listed_passed"))
        | (F.col("failed") != F.col("listed_failed"))
        | ((F.col("passed") + F.col("failed") + F.col("warnings")) != F.col("total_checks"))
    )
    return listed.where(disagree)


def check_failure_rates(scanned: DataFrame) -> DataFrame:
    """Per check name: how often it was listed and how often it FAILED."""
    return report_checks(scanned).groupBy("name").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )


EXECUTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def daily_quality_summary(scanned: DataFrame) -> DataFrame:
    """Per day of execution_time (as written, no zone shift): reports by outcome."""
    text = F.col("execution_time")
    valid = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z") & F.try_to_timestamp(
        text, F.lit(EXECUTION_TIME_FORMAT)
    ).isNotNull()
    dated = _readable(scanned).where(F.coalesce(valid, F.lit(False))).select(
        F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd").alias("day"), "status"
    )
    status = F.col("status")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(status == "SUCCESS").alias("succeeded"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(~F.coalesce(status.isin("SUCCESS", "FAILED"), F.lit(False))).alias("other"),
    )


def _latest(*fields: str) -> Column:
    # The struct max orders by modified, then path (unique), so the values of
    # the most recently written file win; ties on modified go to the greatest path.
    return F.max(F.struct(F.col("modified"), F.col("path"), *[F.col(f) for f in fields]))


def latest_report_per_pipeline(scanned: DataFrame) -> DataFrame:
    """The most recently written readable report of each pipeline."""
    latest = (
        _readable(scanned)
        .where(F.col("pipeline").isNotNull())
        .groupBy("pipeline")
        .agg(_latest("run_id", "status").alias("_l"))
    )
    return latest.select(
        "pipeline",
        F.col("_l.path").alias("path"),
        F.col("_l.run_id").alias("run_id"),
        F.col("_l.status").alias("status"),
        F.col("_l.modified").alias("modified"),
    )


def retried_runs(scanned: DataFrame) -> DataFrame:
    """Runs with two or more stored reports, and whether the attempts disagree."""
    runs = (
        _readable(scanned)
        .where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct(F.col("status")).alias("statuses"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
            _latest("status").alias("_l"),
        )
    )
    return runs.where(F.col("files") >= 2).select(
        "run_id",
        "files",
        "statuses",
        "first_modified",
        "last_modified",
        F.col("_l.status").alias("last_status"),
    )


def quality_incidents(scanned: DataFrame) -> DataFrame:
    """Unbroken series of failing reports per pipeline and check: first and last failure, their number, and the recovery.

    Reports are ordered by ``modified``, then ``path``; only those that list the check count, and one fails
    if any of its entries of that name is FAILED. ``resolved`` is when the next one passed, or NULL.

    A series is known by the last passing report before it, which the report that ends it has in common.
    That report is found as a running maximum: within each day, and over the days before from one
    row a day, so no window spans the whole history of a check.
    """
    keys = ["pipeline", "name"]
    entries = _readable(scanned).where(F.col("pipeline").isNotNull()).select("pipeline", "path", "modified", F.inline("checks"))
    failing = F.coalesce(F.max(F.col("status") == "FAILED"), F.lit(False))
    listed = entries.where(F.col("name").isNotNull()).groupBy(*keys, "modified", "path").agg(failing.alias("fails"))
    place = F.struct("modified", "path")
    dated = listed.withColumns({"day": F.to_date("modified"), "_passed": F.when(~F.col("fails"), place)})
    daily = dated.groupBy(*keys, "day").agg(F.max("_passed").alias("_passed"))
    days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select(*keys, "day", F.max("_passed").over(days).alias("_earlier"))
    today = Window.partitionBy(*keys, "day").orderBy("modified", "path").rowsBetween(Window.unboundedPreceding, -1)
    series = dated.withColumn("_today", F.max("_passed").over(today)).join(before, [*keys, "day"])
    failed = lambda column: F.when(F.col("fails"), column)
    found = series.groupBy(*keys, F.coalesce("_today", "_earlier").alias("_since")).agg(
        F.min(failed(place)).alias("_first"),
        F.max(failed(F.col("modified"))).alias("last_failed"),
        F.count_if("fails").alias("failures"),
        F.max(F.when(~F.col("fails"), F.col("modified"))).alias("resolved"),
    )
    return found.where("failures > 0").select(
        *keys, F.col("_first.path").alias("first_path"), F.col("_first.modified").alias("started"), "last_failed", "failures", "resolved"
    )
