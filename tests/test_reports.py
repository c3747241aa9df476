import datetime
import os

import pytest
from pyspark.sql import functions as F

from tallyho.operators import (
    QualityGateError,
    enforce,
    failed_checks,
    report_consistency,
    run_verdict,
    scan_report_files,
    verdicts,
)
from tallyho.plans.quality import bronze_quality_job
from tallyho.schemas import EVENT_SCHEMA, REPORT_FILE_SCHEMA
from tallyho.sources import read_report_files, read_reports, write_report
from tallyho.streaming import append_stream, run_until_idle

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)

# Report bodies made up for the test: one good report, an indented retry of
# another run, broken and non-object bodies, and a report without a run id.
BODIES = [
    ("a.json", T0, '{"run_id": "r1", "pipeline": "p", "status": "SUCCESS", "total_checks": 2, "passed": 2, '
     '"failed": 0, "warnings": 0, "checks": [{"name": "x", "status": "PASSED"}, {"name": "y", "status": "PASSED"}]}'),
    ("b1.json", T0, '{\n  "run_id": "r2",\n  "status": "FAILED",\n  "total_checks": 1,\n  "passed": 0,\n  "failed": 1,\n'
     '  "warnings": 0,\n  "checks": [\n    {"name": "y", "status": "FAILED", "actual": "-3"}\n  ]\n}'),
    ("b2.json", T0 + datetime.timedelta(minutes=5), '{"run_id": "r2", "status": "SUCCESS", "total_checks": 0}'),
    ("c.json", T0, '{"run_id": "r3", "status": "FAILED", "che'),
    ("d.json", T0, '[{"run_id": "r4", "status": "SUCCESS"}]'),
    ("e.json", T0, ""),
    ("f.json", T0, None),
    ("g.json", T0, '{"pipeline": "p", "status": "success"}'),
    ("h.json", T0, '{"run_id": "r5", "status": "success"}'),
    ("i.json", T0, '{"run_id": "r6", "status": "SUCCESS"}{"run_id": "r6"}'),
    ("j.json", T0, '{"run_id": "r7", "status": "SUCCESS"}\u2028'),
]


@pytest.fixture()
def scanned(spark):
    return scan_report_files(spark.createDataFrame(BODIES, REPORT_FILE_SCHEMA))


def test_scan_flags_unreadable_files_and_keeps_every_file(scanned):
    rows = {r.path: r for r in scanned.collect()}
    assert len(rows) == len(BODIES)
    assert {p for p, r in rows.items() if not r.readable} == {"c.json", "d.json", "e.json", "f.json", "i.json", "j.json"}
    assert rows["d.json"].run_id is None and rows["c.json"].status is None
    assert rows["b1.json"].checks[0].actual == "-3"
    assert rows["a.json"].checks[0].actual is None


def test_verdicts_pass_only_a_single_success(scanned):
    got = {r.run_id: (r.reports, r.status, r.passed) for r in verdicts(scanned.where("readable")).collect()}
    assert got == {"r1": (1, "SUCCESS", True), "r2": (2, None, False), "r5": (1, "success", False)}


def test_run_verdict_has_a_row_without_reports(scanned):
    row = run_verdict(scanned.where("readable"), "nope").first()
    assert (row.run_id, row.reports, row.status, row.passed) == ("nope", 0, None, False)


def test_enforce_raises_naming_the_run(scanned):
    readable = scanned.where("readable")
    enforce(run_verdict(readable, "r1"), "r1")
    for run in ("r2", "r5", "nope"):
        with pytest.raises(QualityGateError, match=run):
            enforce(run_verdict(readable, run), run)


def test_failed_checks_and_consistency(scanned):
    assert [(r.path, r.position, r.name, r.actual) for r in failed_checks(scanned).collect()] == [("b1.json", 1, "y", "-3")]
    flagged = {r.path for r in report_consistency(scanned).collect()}
    assert flagged == {"b2.json", "g.json", "h.json"}


def test_report_files_source_reads_whole_files(spark, scratch):
    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    for name, _, body in BODIES:
        if body is not None:
            with open(os.path.join(folder, name), "w") as f:
                f.write(body)
    files = read_report_files(spark, folder)
    got = {os.path.basename(r.path): r.readable for r in scan_report_files(files).collect()}
    assert got["b1.json"] is True and got["a.json"] is True and got["d.json"] is False


def test_report_store_appends_and_reads_back(spark, scratch):
    store = os.path.join(scratch, "store")
    rows = [("r1", "p", "SUCCESS", [("x", "PASSED", None)]), ("r2", "p", "FAILED", [("x", "FAILED", "0.0")])]
    df = spark.createDataFrame(rows, "run_id string, pipeline string, status string, checks array<struct<name:string,status:string,actual:string>>")
    write_report(df.where("run_id = 'r1'"), store)
    write_report(df.where("run_id = 'r2'"), store)
    back = {r.run_id: r for r in read_reports(spark, store).collect()}
    assert set(back) == {"r1", "r2"}
    assert back["r2"].checks[0].actual == "0.0" and back["r1"].checks[0].actual is None


def test_missing_store_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_reports(spark, os.path.join(scratch, "absent")).collect()


def _sink(spark, scratch, rows):
    src = os.path.join(scratch, "src")
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(src)
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(src)
    sink = os.path.join(scratch, "sink")
    run_until_idle(append_stream(stream, sink, os.path.join(scratch, "ck"), available_now=True))
    return sink


def test_quality_job_stores_report_then_raises(spark, scratch):
    sink = _sink(spark, scratch, [("a", 5), ("b", -50), (None, 3)])
    store = os.path.join(scratch, "reports")
    with pytest.raises(QualityGateError, match="run-7") as failed:
        bronze_quality_job(spark, sink, store, "run-7", snapshot_table="sales_t1")
    stored = read_reports(spark, store).where(F.col("run_id") == "run-7").collect()
    assert len(stored) == 1
    report = stored[0]
    assert (report.status, report.exit_code, report.total_checks, report.passed, report.failed, report.warnings) == (
        "FAILED", 1, 4, 2, 2, 0)
    assert [(c.name, c.status, c.actual) for c in report.checks] == [
        ("row_count > 0", "PASSED", None),
        ("missing_count(customer) = 0", "FAILED", "1.0"),
        ("missing_count(quantity) = 0", "PASSED", None),
        ("min(quantity) > 0", "FAILED", "-50.0"),
    ]
    assert failed.value.report.first().run_id == "run-7"
    assert spark.table("sales_t1").count() == 3


def test_quality_job_passes_clean_bronze(spark, scratch):
    sink = _sink(spark, scratch, [("a", 5), ("", 1)])
    report = bronze_quality_job(spark, sink, os.path.join(scratch, "reports"), "run-8", snapshot_table="sales_t2").first()
    assert (report.status, report.exit_code, report.passed) == ("SUCCESS", 0, 4)
    assert len(report.execution_time) == 19 and report.duration_seconds >= 0


def test_snapshot_load_twice_gives_the_same_table(spark, scratch):
    from tallyho.plans.quality import snapshot_load

    sink = _sink(spark, scratch, [("a", 5), ("a", 5), (None, None)])
    table_dir = os.path.join(scratch, "snap")
    assert snapshot_load(spark, sink, "sales_t3", table_dir).first().rows_loaded == 3
    assert snapshot_load(spark, sink, "sales_t3", table_dir).first().rows_loaded == 3
    assert spark.table("sales_t3").schema.simpleString() == "struct<customer:string,quantity:int>"


def test_damaged_store_fails_fast(spark, scratch):
    store = os.path.join(scratch, "store")
    spark.createDataFrame([("r1", "SUCCESS")], "run_id string, status string").write.json(store)
    # A truncated report line, made up for the test.
    with open(os.path.join(store, "part-broken.json"), "w") as f:
        f.write('{"run_id": "r2", "status": \n')
    with pytest.raises(Exception):
        read_reports(spark, store).collect()


def test_quality_job_on_an_empty_sink_fails_cleanly(spark, scratch):
    sink = _sink(spark, scratch, [])
    store = os.path.join(scratch, "reports")
    with pytest.raises(QualityGateError) as failed:
        bronze_quality_job(spark, sink, store, "run-empty", snapshot_table="sales_t4")
    report = failed.value.report.first()
    assert (report.status, report.passed, report.failed) == ("FAILED", 2, 2)
    assert [(c.status, c.actual) for c in report.checks] == [
        ("FAILED", "0.0"), ("PASSED", None), ("PASSED", None), ("FAILED", None)]


def test_indented_report_files_read_as_a_store(spark, scratch):
    store = os.path.join(scratch, "indented")
    os.makedirs(store)
    for name, _, body in BODIES[:3]:
        with open(os.path.join(store, name), "w") as f:
            f.write(body)
    got = sorted((r.run_id, r.status) for r in read_reports(spark, store, multiline=True).collect())
    assert got == [("r1", "SUCCESS"), ("r2", "FAILED"), ("r2", "SUCCESS")]


def _scan(spark, rows):
    return scan_report_files(spark.createDataFrame(rows, REPORT_FILE_SCHEMA))


def test_daily_summary_keeps_valid_times_only(spark):
    from tallyho.operators import daily_quality_summary

    rows = [
        (f"{i}.json", T0, '{"execution_time": "%s", "status": %s}' % (t, s))
        for i, (t, s) in enumerate(
            [
                ("2026-01-01 10:00:00", '"SUCCESS"'),
                ("2026-01-01 23:59:59", '"FAILED"'),
                ("2026-01-01 12:00:00", "null"),
                ("2026-01-02 00:00:00", '"success"'),
                ("2026-02-30 10:00:00", '"SUCCESS"'),
                ("2026-01-03T10:00:00", '"SUCCESS"'),
                ("2026-01-03 10:00", '"SUCCESS"'),
            ]
        )
    ]
    got = {r.day.isoformat(): (r.reports, r.succeeded, r.failed, r.other) for r in daily_quality_summary(_scan(spark, rows)).collect()}
    assert got == {"2026-01-01": (3, 1, 1, 1), "2026-01-02": (1, 0, 0, 1)}


def test_latest_and_retried_break_ties_on_path(spark):
    from tallyho.operators import latest_report_per_pipeline, retried_runs

    later = T0 + datetime.timedelta(hours=1)
    rows = [
        ("a.json", T0, '{"run_id": "r", "pipeline": "p", "status": "FAILED"}'),
        ("b.json", later, '{"run_id": "r", "pipeline": "p", "status": "SUCCESS"}'),
        ("c.json", later, '{"run_id": "r", "pipeline": "p"}'),
    ]
    scanned = _scan(spark, rows)
    latest = latest_report_per_pipeline(scanned).first()
    assert (latest.path, latest.status) == ("c.json", None)
    retried = retried_runs(scanned).first()
    assert (retried.files, retried.statuses, retried.last_status) == (3, 2, None)
    assert (retried.first_modified, retried.last_modified) == (T0, later)


def test_reusing_a_run_id_fails_the_gate(spark, scratch):
    sink = _sink(spark, scratch, [("a", 5)])
    store = os.path.join(scratch, "reports")
    assert bronze_quality_job(spark, sink, store, "run-9", snapshot_table="sales_t5").first().status == "SUCCESS"
    with pytest.raises(QualityGateError, match="reports=2"):
        bronze_quality_job(spark, sink, store, "run-9", snapshot_table="sales_t5")


def test_report_files_are_found_in_date_folders(spark, scratch):
    root = os.path.join(scratch, "reports")
    for day, (name, _, body) in zip(["01", "02", "02"], BODIES[:3]):
        folder = os.path.join(root, "2026", "01", day)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    got = sorted((os.path.basename(r.path), r.run_id) for r in scan_report_files(read_report_files(spark, root)).collect())
    assert got == [("a.json", "r1"), ("b1.json", "r2"), ("b2.json", "r2")]


def test_single_quoted_reports_are_unreadable(spark):
    from tallyho.operators.reports import scan_report_files

    files = spark.createDataFrame([("a", "{'run_id':'x','status':'SUCCESS'}"), ("b", '{"run_id":"x"}')], "path STRING, body STRING")
    scanned = scan_report_files(files.selectExpr("path", "current_timestamp() AS modified", "body")).collect()
    assert {r.path: r.readable for r in scanned} == {"a": False, "b": True}


@pytest.mark.parametrize("status, passes", [("SUCCESS", True), ("FAILED", False)])
def test_a_damaged_older_report_has_no_say_in_the_gate(spark, scratch, status, passes):
    from tallyho.operators.gate import QualityGateError, enforce, run_verdict
    from tallyho.sources.reports import read_reports

    # Made-up reports; the first line is cut off on purpose.
    with open(os.path.join(scratch, "part.json"), "w") as f:
        f.write('{"run_id":"old","status":"SUC\n')
        f.write(f'{{"run_id":"new","status":"{status}","exit_code":0,"total_checks":1,"passed":1,"failed":0,"warnings":0}}\n')
    verdict = run_verdict(read_reports(spark, scratch, strict=False), "new")
    if passes:
        enforce(verdict, "new")
    else:
        with pytest.raises(QualityGateError):
            enforce(verdict, "new")
