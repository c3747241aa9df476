"""Relational operators: aggregates, checks, reports, gate, topic profiles, previews."""

from tallyho.operators.aggregates import (
    Metric,
    customer_totals,
    metric,
    minimum,
    missing_by_column,
    missing_count,
    row_count,
    sum_by,
)
from tallyho.operators.checks import (
    DEFAULT_CHECKS,
    Check,
    check_status,
    checks_from_rules,
    evaluate_rules,
    measure_targets,
    run_checks,
    threshold_grid,
)
from tallyho.operators.gate import QualityGateError, enforce, run_verdict, verdicts
from tallyho.operators.preview import preview
from tallyho.operators.reports import (
    build_report,
    check_failure_rates,
    daily_quality_summary,
    failed_checks,
    latest_report_per_pipeline,
    report_checks,
    report_consistency,
    retried_runs,
    scan_report_files,
    summarise_suites,
)
from tallyho.operators.topics import late_messages, message_null_profile, replayed_messages, topic_partition_stats

__all__ = [
    "DEFAULT_CHECKS",
    "Check",
    "Metric",
    "QualityGateError",
    "build_report",
    "check_failure_rates",
    "check_status",
    "checks_from_rules",
    "customer_totals",
    "daily_quality_summary",
    "enforce",
    "evaluate_rules",
    "failed_checks",
    "latest_report_per_pipeline",
    "late_messages",
    "measure_targets",
    "message_null_profile",
    "metric",
    "minimum",
    "missing_by_column",
    "missing_count",
    "preview",
    "report_checks",
    "replayed_messages",
    "report_consistency",
    "retried_runs",
    "row_count",
    "run_checks",
    "run_verdict",
    "scan_report_files",
    "sum_by",
    "summarise_suites",
    "threshold_grid",
    "topic_partition_stats",
    "verdicts",
]
