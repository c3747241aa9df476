"""Each table query against the SQL statement of its result, on the sf0.01 and odd tables."""

import json
import os

import pytest

from tallyho.plans import deliveries, order_lines, quality, reports, sales, topics
from tests.support import duck_bag, spark_bag

CASES = [
    (sales.order_quantities, sales.ORDER_QUANTITIES_SQL),
    (sales.quantity_cast_failures, sales.QUANTITY_CAST_FAILURES_SQL),
    (sales.bronze_customer_totals, sales.BRONZE_CUSTOMER_TOTALS_SQL),
    (sales.order_line_columns, sales.ORDER_LINE_COLUMNS_SQL),
    (sales.customer_name_variants, sales.CUSTOMER_NAME_VARIANTS_SQL),
    (topics.partition_replays, topics.PARTITION_REPLAYS_SQL),
    (topics.partition_late_messages, topics.PARTITION_LATE_MESSAGES_SQL),
    (topics.parsed_messages, topics.PARSED_MESSAGES_SQL),
    (topics.partition_null_profile, topics.PARTITION_NULL_PROFILE_SQL),
    (topics.partition_log_stats, topics.PARTITION_LOG_STATS_SQL),
    (topics.first_messages, topics.FIRST_MESSAGES_SQL),
    (topics.replay_topic, topics.TOPIC_ROWS_SQL),
    (topics.ingest_topic, topics.INGESTED_SQL),
    (topics.quarantined_messages, topics.QUARANTINED_SQL),
    (topics.streamed_customer_totals, topics.STREAMED_CUSTOMER_TOTALS_SQL),
    (quality.suite_results, quality.SUITE_RESULTS_SQL),
    (quality.suite_reports, quality.SUITE_REPORTS_SQL),
    (quality.bronze_missing_counts, quality.BRONZE_MISSING_COUNTS_SQL),
    (quality.rule_outcomes, quality.RULE_OUTCOMES_SQL),
    (quality.suite_report_store, quality.SUITE_REPORT_STORE_SQL),
    (reports.scanned_reports, reports.SCANNED_REPORTS_SQL),
    (reports.run_verdicts, reports.RUN_VERDICTS_SQL),
    (reports.failed_report_checks, reports.FAILED_REPORT_CHECKS_SQL),
    (reports.listed_checks, reports.LISTED_CHECKS_SQL),
    (reports.inconsistent_reports, reports.INCONSISTENT_REPORTS_SQL),
    (reports.check_failure_rates, reports.CHECK_FAILURE_RATES_SQL),
    (reports.daily_quality_summary, reports.DAILY_QUALITY_SUMMARY_SQL),
    (reports.latest_report_per_job, reports.LATEST_REPORT_PER_JOB_SQL),
    (reports.retried_runs, reports.RETRIED_RUNS_SQL),
    (reports.failure_incidents, reports.FAILURE_INCIDENTS_SQL),
    (order_lines.typed_order_lines, order_lines.TYPED_ORDER_LINES_SQL),
    (order_lines.monthly_product_revenue, order_lines.MONTHLY_PRODUCT_REVENUE_SQL),
    (order_lines.customer_retention, order_lines.CUSTOMER_RETENTION_SQL),
    (order_lines.products_bought_together, order_lines.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (deliveries.deduplicated_sales, deliveries.DEDUPLICATED_SALES_SQL),
    (deliveries.daily_customer_sales, deliveries.DAILY_CUSTOMER_SALES_SQL),
    (deliveries.resent_payloads, deliveries.RESENT_PAYLOADS_SQL),
    (deliveries.ingest_reconciliation, deliveries.INGEST_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_its_sql(spark, data_root, scale, query, sql):
    tables_dir = os.path.join(data_root, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    assert spark_bag(query(spark, tables_dir)) == duck_bag(tables_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_fields_match_a_strict_parser(spark, data_root, scale):
    kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal", list: "array", tuple: "object", type(None): "null"}
    path = os.path.join(data_root, scale, "topic_messages.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    expected = {}
    for row in spark.read.parquet(path).select("topic", "value", "timestamp").collect():
        try:
            value = json.loads((row.value or b"").decode("utf-8", "replace"), object_pairs_hook=tuple)
        except ValueError:
            value = None
        found = {(name, kinds[type(v)]) for name, v in value} if isinstance(value, tuple) else {(None, None)}
        for field in found:
            expected.setdefault((row.topic, *field), []).append(row.timestamp)
    got = sorted(map(tuple, topics.payload_field_profile(spark, os.path.join(data_root, scale)).collect()), key=repr)
    assert got == sorted(((*key, len(t), min(t), max(t)) for key, t in expected.items()), key=repr)


def test_encoded_bronze_round_trips(spark, tables_dir):
    from tallyho.functions import parse_sales

    encoded = topics.encoded_bronze(spark, tables_dir)
    assert spark_bag(parse_sales(encoded.select("value"))) == spark_bag(encoded.select("customer", "quantity"))


def test_published_bronze_round_trips(spark, tables_dir):
    from tallyho.functions import parse_sales

    published = topics.publish_bronze(spark, tables_dir)
    assert published.where("key IS NOT NULL").count() == 0
    assert spark_bag(parse_sales(published)) == duck_bag(tables_dir, quality.BRONZE_ROWS_SQL)


def test_quality_gate_over_stored_reports_raises_for_failed_run(spark, tables_dir):
    failed = reports.run_verdicts(spark, tables_dir).where("NOT passed").first()
    with pytest.raises(reports.QualityGateError, match=failed.run_id):
        reports.gate_run(spark, tables_dir, failed.run_id)
    passed = reports.run_verdicts(spark, tables_dir).where("passed").first()
    assert reports.gate_run(spark, tables_dir, passed.run_id).first().passed is True


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_late_messages_do_not_depend_on_bucket_width(spark, tables_dir, width):
    from tallyho.operators import late_messages

    messages = spark.read.parquet(f"{tables_dir}/topic_messages.parquet")
    assert spark_bag(late_messages(messages, width)) == duck_bag(tables_dir, topics.PARTITION_LATE_MESSAGES_SQL)


def test_stream_totals_equal_batch_totals_of_the_ingest(spark, tables_dir):
    from tallyho.operators import customer_totals

    streamed = topics.streamed_customer_totals(spark, tables_dir)
    landed = customer_totals(topics.ingest_topic(spark, tables_dir), "customer", "messages", "total_quantity")
    assert spark_bag(streamed) == spark_bag(landed)
