"""Structured Streaming jobs: the sales ingests, repairs of their tables, and running customer totals."""

from tallyho.streaming.ingest import (
    CheckpointMismatch,
    append_stream,
    deduplicated_ingest,
    guard_checkpoint,
    quarantining_ingest,
    run_until_idle,
    sales_ingest,
)
from tallyho.streaming.totals import (
    compact_customer_totals,
    read_customer_totals,
    running_totals,
    stream_customer_totals,
)
from tallyho.streaming.upkeep import backfill_sales, recover_quarantined

__all__ = [
    "CheckpointMismatch",
    "append_stream",
    "backfill_sales",
    "compact_customer_totals",
    "deduplicated_ingest",
    "guard_checkpoint",
    "quarantining_ingest",
    "read_customer_totals",
    "recover_quarantined",
    "run_until_idle",
    "running_totals",
    "sales_ingest",
    "stream_customer_totals",
]
