import math

import pytest
from pyspark.sql import functions as F

from tallyho.operators import DEFAULT_CHECKS, Check, check_status, run_checks, summarise_suites, threshold_grid
from tallyho.schemas import CHECK_RULE_SCHEMA, EVENT_SCHEMA
from tests.support import plan_text


def results(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    return [(r.name, r.actual, r.status) for r in run_checks(df, DEFAULT_CHECKS).orderBy("ordinal").collect()]


def test_suite_on_the_demo_rows_passes(spark):
    rows = [(f"Customer_{i % 3}", 10 * i) for i in range(1, 101)]
    assert [s for _, _, s in results(spark, rows)] == ["PASSED"] * 4
    assert [a for _, a, _ in results(spark, rows)] == [100.0, 0.0, 0.0, 10.0]


@pytest.mark.parametrize(
    "rows, actuals, statuses",
    [
        ([], [0.0, 0.0, 0.0, None], ["FAILED", "PASSED", "PASSED", "FAILED"]),
        ([("a", 0)], [1.0, 0.0, 0.0, 0.0], ["PASSED", "PASSED", "PASSED", "FAILED"]),
        ([("a", None)], [1.0, 0.0, 1.0, None], ["PASSED", "PASSED", "FAILED", "FAILED"]),
        ([("", 1)], [1.0, 0.0, 0.0, 1.0], ["PASSED"] * 4),
        ([(None, None), (None, None)], [2.0, 2.0, 2.0, None], ["PASSED", "FAILED", "FAILED", "FAILED"]),
    ],
)
def test_suite_edge_cases(spark, rows, actuals, statuses):
    got = results(spark, rows)
    assert [name for name, _, _ in got] == [c.name for c in DEFAULT_CHECKS]
    assert [a for _, a, _ in got] == actuals
    assert [s for _, _, s in got] == statuses


def test_check_status_nan_and_null_semantics(spark):
    cases = [
        (float("nan"), ">", 0.0, "fail", "PASSED"),
        (float("nan"), "=", 0.0, "fail", "FAILED"),
        (float("nan"), "<", 1000.0, "warn", "WARNED"),
        (None, ">", 0.0, "fail", "FAILED"),
        (None, ">", 0.0, "warn", "WARNED"),
        (1000.0, "<", 1000.0, "fail", "FAILED"),
        (999.0, "<", 1000.0, "fail", "PASSED"),
        (0.0, "=", 0.0, "warn", "PASSED"),
    ]
    df = spark.createDataFrame(cases, "v double, op string, t double, sev string, want string")
    got = df.select(check_status(F.col("v"), F.col("op"), F.col("t"), F.col("sev")).alias("s"), "want").collect()
    assert [r.s for r in got] == [r.want for r in got]


def test_threshold_grid_pairs_every_rule_with_every_value(spark):
    rules = spark.createDataFrame(
        [("s", "bronze_sales", 1, "x > 0", "row_count", None, ">", 0.0, "fail"),
         ("s", "bronze_sales", 2, "y = 0", "missing_count", "c", "=", 0.0, "warn")],
        CHECK_RULE_SCHEMA,
    )
    grid = threshold_grid(rules, [None, float("nan"), -1.0, 0.0]).collect()
    assert len(grid) == 8
    by = {(r.ordinal, None if r.actual is None else ("nan" if math.isnan(r.actual) else r.actual)): r.status for r in grid}
    assert by[(1, "nan")] == "PASSED" and by[(2, "nan")] == "WARNED" and by[(2, 0.0)] == "PASSED"
    assert by[(1, None)] == "FAILED" and by[(2, None)] == "WARNED"


def test_a_suite_scans_its_table_once(spark, tables_dir):
    bronze = spark.read.parquet(f"{tables_dir}/bronze_sales.parquet")
    plan = plan_text(run_checks(bronze, DEFAULT_CHECKS))
    assert plan.count("FileScan parquet") == 1


def test_unknown_comparison_is_rejected():
    with pytest.raises(ValueError):
        Check("x", "row_count", None, ">=", 0.0)


def test_rollup_counters_add_up(spark):
    rows = [("s", 1, "a", 1.0, "PASSED"), ("s", 2, "b", 2.0, "FAILED"), ("s", 3, "c", None, "WARNED"),
            ("t", 1, "a", 1.0, "PASSED")]
    df = spark.createDataFrame(rows, "suite string, ordinal int, name string, actual double, status string")
    got = {r.suite: r for r in summarise_suites(df).collect()}
    s = got["s"]
    assert (s.status, s.exit_code, s.total_checks, s.passed, s.failed, s.warnings) == ("FAILED", 1, 3, 1, 1, 1)
    assert [(c.name, c.status, c.actual) for c in s.checks] == [("a", "PASSED", None), ("b", "FAILED", "2.0"), ("c", "WARNED", None)]
    assert (got["t"].status, got["t"].exit_code) == ("SUCCESS", 0)


def test_no_rules_give_no_results(spark):
    from tallyho.operators import evaluate_rules

    rules = spark.createDataFrame([], CHECK_RULE_SCHEMA)
    bronze = spark.createDataFrame([("a", 1)], EVENT_SCHEMA)
    assert evaluate_rules(rules, {"bronze_sales": bronze}).count() == 0


def test_rules_naming_an_unknown_table_are_rejected(spark):
    from tallyho.operators import evaluate_rules

    rules = spark.createDataFrame([("s", "nowhere", 1, "x", "row_count", None, ">", 0.0, "fail")], CHECK_RULE_SCHEMA)
    with pytest.raises(ValueError, match="nowhere"):
        evaluate_rules(rules, {"bronze_sales": spark.createDataFrame([], EVENT_SCHEMA)})


def test_empty_suites_and_column_lists(spark):
    from tallyho.operators import missing_by_column

    bronze = spark.createDataFrame([("a", None)], EVENT_SCHEMA)
    assert run_checks(bronze, []).count() == 0
    assert missing_by_column(bronze, []).count() == 0
    assert {r.column_name: r.missing for r in missing_by_column(bronze).collect()} == {"customer": 0, "quantity": 1}


def test_nan_is_not_missing_and_ranks_above_numbers(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", 2.0), ("c", None)], "customer string, quantity double")
    got = {r.name: (r.actual, r.status) for r in run_checks(df, DEFAULT_CHECKS).collect()}
    assert got["missing_count(quantity) = 0"] == (1.0, "FAILED")
    assert got["min(quantity) > 0"] == (2.0, "PASSED")
    only_nan = spark.createDataFrame([("a", float("nan"))], "customer string, quantity double")
    actual, status = [(r.actual, r.status) for r in run_checks(only_nan, DEFAULT_CHECKS).collect()][3]
    assert math.isnan(actual) and status == "PASSED"


def test_checks_from_rules_follow_the_declared_suite(spark, tables_dir):
    from tallyho.operators import checks_from_rules

    rules = spark.read.parquet(f"{tables_dir}/check_rules.parquet")
    suite = rules.select("suite").where("target_table = 'bronze_sales'").orderBy("suite").first().suite
    checks = checks_from_rules(rules, suite)
    declared = rules.where(F.col("suite") == suite).orderBy("ordinal").collect()
    assert [c.name for c in checks] == [r.name for r in declared]
    bronze = spark.read.parquet(f"{tables_dir}/bronze_sales.parquet")
    by_rules = {r.name: (r.actual, r.status) for r in run_checks(bronze, checks).collect()}
    from tallyho.operators import evaluate_rules

    declared_results = evaluate_rules(rules.where(F.col("suite") == suite), {"bronze_sales": bronze}).collect()
    assert by_rules == {r.name: (r.actual, r.status) for r in declared_results}
    with pytest.raises(ValueError, match="no rules"):
        checks_from_rules(rules, "no-such-suite")
