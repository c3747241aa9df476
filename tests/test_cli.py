import os

from pyspark.sql import functions as F

from tallyho.cli import main
from tallyho.sources import read_bronze, read_reports


def test_produce_ingest_quality_gate(spark, scratch):
    topic = ["--topic-path", os.path.join(scratch, "topic")]
    sink, ck, reports = (os.path.join(scratch, n) for n in ("sink", "ck", "reports"))
    assert main(["produce", *topic, "--count", "100"]) == 0
    assert main(["ingest", *topic, "--path", sink, "--checkpoint", ck, "--once"]) == 0
    assert read_bronze(spark, sink).count() == 100
    assert main(["quality", sink, "--reports", reports, "--run-id", "r1", "--table", "sales_cli"]) == 0
    assert main(["gate", "--reports", reports, "--run-id", "r1"]) == 0
    assert main(["gate", "--reports", reports, "--run-id", "r2"]) == 1
    stored = read_reports(spark, reports).where(F.col("run_id") == "r1").first()
    assert (stored.status, stored.passed, stored.pipeline) == ("SUCCESS", 4, "bronze_quality")


def test_etl_command(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("Customer Name,Quantity\nAcme,2\nAcme,3\n")
    dst = os.path.join(scratch, "dst")
    assert main(["etl", src, dst]) == 0
    assert spark.read.option("header", True).csv(dst).collect()[0].per_customer_sales_quantity == "5.0"
    typed = os.path.join(scratch, "typed")
    assert main(["etl", src, typed, "--schema", "`Customer Name` STRING, Quantity STRING"]) == 0
    assert spark.read.option("header", True).csv(typed).collect()[0].per_customer_sales_quantity == "5.0"


def test_quality_command_runs_a_declared_suite(spark, scratch):
    from tallyho.schemas import CHECK_RULE_SCHEMA

    topic = ["--topic-path", os.path.join(scratch, "topic")]
    sink, ck, reports = (os.path.join(scratch, n) for n in ("sink", "ck", "reports"))
    rules = os.path.join(scratch, "rules")
    # A one-rule suite made up for the test: at most 50 rows, which the 100 demo rows break.
    spark.createDataFrame(
        [("tiny", "bronze_sales", 1, "row_count < 50", "row_count", None, "<", 50.0, "fail")], CHECK_RULE_SCHEMA
    ).write.parquet(rules)
    assert main(["produce", *topic, "--count", "100"]) == 0
    assert main(["ingest", *topic, "--path", sink, "--checkpoint", ck, "--once"]) == 0
    args = ["quality", sink, "--reports", reports, "--run-id", "t1", "--table", "sales_cli2", "--rules", rules]
    assert main([*args, "--suite", "tiny"]) == 1
    stored = read_reports(spark, reports).where(F.col("run_id") == "t1").first()
    assert (stored.status, stored.total_checks, stored.checks[0].actual) == ("FAILED", 1, "100.0")


def test_rules_without_a_suite_are_refused():
    import pytest

    with pytest.raises(SystemExit):
        main(["quality", "/nowhere", "--reports", "/nowhere", "--run-id", "x", "--rules", "/nowhere"])


def test_gate_over_report_files(spark, scratch):
    folder = os.path.join(scratch, "files", "2026", "01", "01")
    os.makedirs(folder)
    # Report files made up for the test, one indented and one on a line.
    with open(os.path.join(folder, "ok.json"), "w") as f:
        f.write('{\n  "run_id": "good",\n  "status": "SUCCESS"\n}\n')
    with open(os.path.join(folder, "bad.json"), "w") as f:
        f.write('{"run_id": "bad", "status": "FAILED"}')
    root = os.path.join(scratch, "files")
    assert main(["gate", "--files", "--reports", root, "--run-id", "good"]) == 0
    assert main(["gate", "--files", "--reports", root, "--run-id", "bad"]) == 1


def test_source_settings_reach_the_topic():
    from tallyho.cli import _topic, build_parser

    args = build_parser().parse_args(
        ["ingest", "--bootstrap-servers", "b:1", "--path", "p", "--checkpoint", "c", "--kafka-option", "minPartitions=64"]
    )
    assert _topic(args).source_options()["minPartitions"] == "64"
    assert build_parser().parse_args(["etl", "a", "b", "--single-line"]).single_line
