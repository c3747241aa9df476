"""Declarative data-quality checks.

A check compares one metric of a table with a constant: ``metric op threshold``
with ``op`` one of ``>``, ``=``, ``<``. When the comparison holds the check is
``PASSED``; otherwise, or when the metric is NULL, it is ``FAILED`` for
severity ``fail`` and ``WARNED`` for severity ``warn``. Comparisons follow
Spark's double semantics: NaN equals NaN and is greater than every number.

All metrics of one table are computed by a single aggregate, then unpivoted
into one row per check, so a suite costs one scan of its table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.operators.aggregates import measures, metric, validate_metric

OPS = (">", "=", "<")
STATUSES = ("PASSED", "FAILED", "WARNED")


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def check_status(actual, op, threshold, severity) -> Column:
    """``PASSED``, ``FAILED`` or ``WARNED`` for ``actual op threshold``."""
    actual, op, threshold, severity = map(_as_col, (actual, op, threshold, severity))
    threshold = threshold.cast("double")
    holds = (
        F.when(op == ">", actual > threshold)
        .when(op == "=", actual == threshold)
        .when(op == "<", actual < threshold)
    )
    missed = F.when(severity == "warn", F.lit("WARNED")).otherwise(F.lit("FAILED"))
    return F.when(F.coalesce(holds, F.lit(False)), F.lit("PASSED")).otherwise(missed)


@dataclass(frozen=True)
class Check:
    """One declared check, such as ``min(quantity) > 0``."""

    name: str
    metric: str
    column: str | None
    op: str
    threshold: float
    severity: str = "fail"

    def __post_init__(self):
        if self.op not in OPS:
            raise ValueError(f"check {self.name!r}: unknown comparison {self.op!r}")
        if self.severity not in ("fail", "warn"):
            raise ValueError(f"check {self.name!r}: unknown severity {self.severity!r}")
        validate_metric(self.metric, self.column)

    def metric_column(self) -> Column:
        return metric(self.metric, self.column).column

    def status(self, actual: Column) -> Column:
        return check_status(actual, self.op, float(self.threshold), self.severity)


# The default suite for the bronze table, in order, with its display names.
DEFAULT_CHECKS = (
    Check("row_count > 0", "row_count", None, ">", 0.0),
    Check("missing_count(customer) = 0", "missing_count", "customer", "=", 0.0),
    Check("missing_count(quantity) = 0", "missing_count", "quantity", "=", 0.0),
    Check("min(quantity) > 0", "min", "quantity", ">", 0.0),
)


def checks_from_rules(rules: DataFrame, suite: str) -> tuple[Check, ...]:
    """The checks of ``suite`` in a rule table, in ordinal order.

    A rule table is configuration: the suite's rows reach the driver to become
    :class:`Check` objects, and invalid rules raise there.
    """
    rows = (
        rules.where(F.col("suite") == F.lit(suite))
        .select("ordinal", "name", "metric", "column_name", "op", "threshold", "severity")
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no rules for suite {suite!r}")
    return tuple(
        Check(r.name, r.metric, r.column_name, r.op, float(r.threshold), r.severity) for r in rows
    )


def run_checks(df: DataFrame, checks: Sequence[Check] = DEFAULT_CHECKS) -> DataFrame:
    """Evaluate ``checks`` on ``df``: one row per check, one scan of ``df``.

    Columns: ordinal INT (1-based order in ``checks``), name, actual DOUBLE, status.
    """
    if not checks:
        return df.sparkSession.createDataFrame([], "ordinal INT, name STRING, actual DOUBLE, status STRING")
    return check_results(df.agg(*check_measures(checks)), checks)


def _specs(checks: Sequence[Check]) -> list[tuple[str, str | None]]:
    return list(dict.fromkeys((check.metric, check.column) for check in checks))


def check_measures(checks: Sequence[Check]) -> list[Column]:
    """The aggregates that ``checks`` need, each once; they can also be observed while a table is written."""
    return measures(_specs(checks))


def check_results(measured: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The outcome of ``checks`` from the one row of their :func:`check_measures`."""
    names = {spec: f"m{i}" for i, spec in enumerate(_specs(checks))}
    rows = []
    for ordinal, check in enumerate(checks, start=1):
        actual = F.col(names[(check.metric, check.column)])
        rows.append(
            F.struct(
                F.lit(ordinal).cast("int").alias("ordinal"),
                F.lit(check.name).alias("name"),
                actual.alias("actual"),
                check.status(actual).alias("status"),
            )
        )
    return measured.select(F.inline(F.array(*rows)))


# The most metric rows broadcast to the rule rows; larger rule tables join normally.
BROADCAST_SPECS = 10_000


def _rule_specs(rules: DataFrame) -> list[tuple[str, str, str | None]]:
    # The rule table is configuration: only its distinct metric specs reach the driver.
    rows = rules.select("target_table", "metric", "column_name").distinct().collect()
    return [(r.target_table, r.metric, r.column_name) for r in rows]


def _measure(spark, specs: list[tuple[str, str, str | None]], targets: Mapping[str, DataFrame]) -> DataFrame:
    by_table: dict[str, set[tuple[str, str | None]]] = {}
    for table, kind, column in specs:
        by_table.setdefault(table, set()).add((kind, column))
    unknown = sorted(set(by_table) - set(targets))
    if unknown:
        raise ValueError(f"check rules name unknown target tables: {unknown}")
    parts = []
    for table, wanted in sorted(by_table.items()):
        wanted = sorted(wanted, key=lambda s: (s[0], s[1] or ""))
        measured = targets[table].agg(*measures(wanted))
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("target_table"),
                    F.lit(kind).alias("metric"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.col(f"m{i}").alias("actual"),
                )
                for i, (kind, column) in enumerate(wanted)
            ]
        )
        parts.append(measured.select(F.inline(rows)))
    if not parts:
        return spark.createDataFrame([], "target_table STRING, metric STRING, column_name STRING, actual DOUBLE")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def measure_targets(rules: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Every metric the rules ask for, one scan per target table.

    Returns (target_table, metric, column_name, actual), one row per distinct
    metric spec of the rules.
    """
    return _measure(rules.sparkSession, _rule_specs(rules), targets)


def evaluate_rules(rules: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every declared check suite on its target table.

    ``rules`` has the check-rule schema; ``targets`` maps each target table name
    to its DataFrame. One row per rule: suite, ordinal, name, actual, status.
    """
    specs = _rule_specs(rules)
    metric_rows = _measure(rules.sparkSession, specs, targets).alias("m")
    # The metric table has exactly one row per spec, a count known here:
    # broadcast it to the rule rows only below the limit.
    if len(specs) <= BROADCAST_SPECS:
        metric_rows = F.broadcast(metric_rows)
    joined = rules.alias("r").join(
        metric_rows,
        (F.col("r.target_table") == F.col("m.target_table"))
        & (F.col("r.metric") == F.col("m.metric"))
        & F.col("r.column_name").eqNullSafe(F.col("m.column_name")),
        "left",
    )
    return joined.select(
        F.col("r.suite").alias("suite"),
        F.col("r.ordinal").alias("ordinal"),
        F.col("r.name").alias("name"),
        F.col("m.actual").alias("actual"),
        check_status(F.col("m.actual"), F.col("r.op"), F.col("r.threshold"), F.col("r.severity")).alias("status"),
    )


def threshold_grid(rules: DataFrame, values: Sequence[float | None]) -> DataFrame:
    """Each rule paired with each measured value: suite, ordinal, actual, status."""
    grid = F.array(*[F.lit(v).cast("double") for v in values])
    paired = rules.select("suite", "ordinal", "op", "threshold", "severity", F.explode(grid).alias("actual"))
    return paired.select(
        "suite",
        "ordinal",
        "actual",
        check_status(F.col("actual"), F.col("op"), F.col("threshold"), F.col("severity")).alias("status"),
    )
