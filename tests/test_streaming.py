import os

import pytest
from pyspark.sql import functions as F
from tallyho.schemas import NUMBERED_ENVELOPE_SCHEMA
from tallyho.sources import read_bronze
from tallyho.sources.files import read_parquet_stream
from tallyho.streaming import (
    CheckpointMismatch,
    compact_customer_totals,
    deduplicated_ingest,
    read_customer_totals,
    run_until_idle,
    sales_ingest,
)


def ingest(spark, topic, run, checkpoint="ck"):
    run_until_idle(sales_ingest(spark, topic, f"{run}/sink", f"{run}/{checkpoint}", available_now=True))
    return read_bronze(spark, f"{run}/sink")


def test_guard_allows_an_empty_sink_and_refuses_one_with_data(spark, scratch):
    from tallyho.streaming import guard_checkpoint

    sink = os.path.join(scratch, "sink")
    os.makedirs(os.path.join(sink, "_spark_metadata"))
    guard_checkpoint(spark, sink, os.path.join(scratch, "fresh"))
    with open(os.path.join(sink, "part-0.parquet"), "wb") as f:
        f.write(b"")
    with pytest.raises(CheckpointMismatch):
        guard_checkpoint(spark, sink, os.path.join(scratch, "fresh"))


def test_resuming_never_lists_the_sink(spark, scratch, monkeypatch):
    from tallyho.streaming import ingest

    checkpoint = os.path.join(scratch, "checkpoint")
    os.makedirs(os.path.join(checkpoint, "offsets"))
    open(os.path.join(checkpoint, "offsets", "0"), "w").close()
    monkeypatch.setattr(ingest, "_sink_has_data", lambda *_: pytest.fail("the sink was listed"))
    ingest.guard_checkpoint(spark, os.path.join(scratch, "sink"), checkpoint)


def test_waiting_has_no_limit_unless_given():
    from tallyho.streaming import run_until_idle

    class Query:
        id, waits = "q", []

        def awaitTermination(self, *limit):
            self.waits.append(limit)
            return not limit

        def exception(self):
            return None

        def stop(self):
            pass

    run_until_idle(Query())
    assert Query.waits == [()]
    with pytest.raises(TimeoutError):
        run_until_idle(Query(), timeout_seconds=1)


def test_reading_from_a_snapshot_skips_earlier_segments(spark, scratch, monkeypatch):
    from tallyho.streaming import totals

    monkeypatch.setattr(totals, "SEGMENT_BATCHES", 2)
    changelog, snapshot = os.path.join(scratch, "changes"), os.path.join(scratch, "snapshot")
    for batch in range(6):
        change = spark.createDataFrame([("a", batch + 1, batch * 10, batch)], totals.CHANGELOG_SCHEMA)
        change.write.mode("append").partitionBy("batch_id").parquet(totals._segment(changelog, batch))
        if batch == 3:
            totals.compact_customer_totals(spark, changelog, snapshot)
    read = totals._changes_since(spark, changelog, snapshot)
    assert {f.split("segment=")[1][0] for f in read.inputFiles() if "segment=" in f} <= {"1", "2"}
    for start in (None, snapshot):
        assert [tuple(r) for r in totals.read_customer_totals(spark, changelog, start).collect()] == [("a", 6, 50)]


def test_messages_land_once_across_restarts(spark, scratch):
    sale, other = bytearray(b'{"customer": "A", "quantity": 1}'), bytearray(b'{"customer": "A", "quantity": 2}')
    first = [(1, 0, sale), (None, 1, sale), (2, 2, sale), (3, 3, None)]
    # Retries of messages 1 and 3, a replay of offset 1, the id 1 with another payload, and a new message without an id.
    second = [(1, 4, sale), (3, 5, None), (None, 1, sale), (1, 6, other), (None, 7, sale)]
    folder = f"{scratch}/deliveries"
    for rows in (first, second):
        sent = spark.createDataFrame(rows, "message_id long, offset long, value binary")
        sent.withColumns({"topic": F.lit("t"), "partition": F.lit(0)}).write.mode("append").parquet(folder)
        stream = read_parquet_stream(spark, folder, NUMBERED_ENVELOPE_SCHEMA)
        run_until_idle(deduplicated_ingest(stream, f"{scratch}/sink", f"{scratch}/ck", available_now=True))
    got = spark.read.parquet(f"{scratch}/sink").select("message_id", "customer", "quantity").collect()
    expected = [(1, "A", 1), (None, "A", 1), (2, "A", 1), (3, None, None), (1, "A", 2), (None, "A", 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
