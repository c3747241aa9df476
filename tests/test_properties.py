from hypothesis import given, settings
from hypothesis import strategies as st
import pytest

from tallyho.operators import summarise_suites
from tallyho.plans import quality, reports, sales, topics
from tallyho.plans.sales import customer_sales_totals
from tests.support import plan_text, spark_bag

names = st.sampled_from(["Acme", "acme", " Acme", "Bolt, Inc", "", None])
texts = st.sampled_from(["1", " 2 ", "2.5", "1e2", "-3", "abc", "1,000", "", None, "NaN", "5d"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(names, texts), min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_totals_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "`Customer Name` string, Quantity string")
    assert spark_bag(customer_sales_totals(df)) == spark_bag(customer_sales_totals(df.repartition(parts)))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s", "t"]), st.sampled_from(["PASSED", "FAILED", "WARNED"])), min_size=1, max_size=12))
def test_report_counters_add_up(spark, checks):
    rows = [(suite, i, f"c{i}", float(i), status) for i, (suite, status) in enumerate(checks, start=1)]
    df = spark.createDataFrame(rows, "suite string, ordinal int, name string, actual double, status string")
    for r in summarise_suites(df).collect():
        assert r.passed + r.failed + r.warnings == r.total_checks == len(r.checks)
        assert (r.status == "SUCCESS") == (r.passed == r.total_checks)
        assert [c.name for c in r.checks] == sorted((c.name for c in r.checks), key=lambda n: int(n[1:]))


BATCH_QUERIES = [
    sales.order_quantities,
    sales.quantity_cast_failures,
    sales.bronze_customer_totals,
    topics.parsed_messages,
    topics.encoded_bronze,
    topics.partition_null_profile,
    topics.partition_log_stats,
    topics.first_messages,
    quality.suite_results,
    quality.suite_reports,
    quality.bronze_missing_counts,
    quality.rule_outcomes,
    reports.scanned_reports,
    reports.run_verdicts,
    reports.failed_report_checks,
    reports.listed_checks,
    reports.inconsistent_reports,
    reports.check_failure_rates,
    reports.daily_quality_summary,
    reports.latest_report_per_job,
    reports.retried_runs,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_query_evaluates_python(spark, small_tables_dir, query):
    plan = plan_text(query(spark, small_tables_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


json_scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.text(max_size=6))
json_values = st.recursive(
    json_scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6,
)
suffixes = st.sampled_from(["", " ", "\n", " x", "{}", ',{"a":1}', "}", "]", '{"b":2}', "\t\r\n", "\u2028", "\u0085"])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.text(max_size=5), json_values, max_size=4), suffixes), min_size=1, max_size=15))
def test_single_json_value_agrees_with_a_strict_parser(spark, cases):
    import json

    from pyspark.sql import functions as F

    from tallyho.functions import single_json_value

    texts = [json.dumps(obj, ensure_ascii=False) + suffix for obj, suffix in cases]

    def strict(text):
        try:
            json.loads(text)
            return True
        except ValueError:
            return False

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [bool(r.ok) for r in df.select(F.coalesce(single_json_value(F.col("t")), F.lit(False)).alias("ok")).collect()]
    assert got == [strict(t) for t in texts]


def test_ordered_preview_is_a_top_k(spark, small_tables_dir):
    plan = plan_text(topics.first_messages(spark, small_tables_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1]


message_rows = st.lists(
    st.tuples(st.sampled_from([0, 1]), st.integers(0, 12), st.integers(0, 20), st.integers(1, 40)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(message_rows, st.sampled_from([1, 3, 1000]))
def test_late_messages_match_a_brute_force(spark, spec, width):
    import datetime

    from tallyho.operators import late_messages

    t0 = datetime.datetime(2026, 1, 1)
    rows = []
    for partition, offset, minute, copies in spec:
        # Made-up deliveries; one offset may carry many replayed copies.
        rows += [("t", partition, offset, t0 + datetime.timedelta(minutes=minute))] * copies
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    want = []
    for topic, partition, offset, ts in rows:
        before = [t for (tp, p, o, t) in rows if (tp, p) == (topic, partition) and o < offset]
        if before and ts < max(before):
            want.append((partition, offset, ts, max(before)))
    got = [(r.partition, r.offset, r.timestamp, r.latest_before) for r in late_messages(df, width).collect()]
    assert sorted(got) == sorted(want)
