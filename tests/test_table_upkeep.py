"""How quality runs and table loads read and write. All rows are made up for the tests."""

import os
import threading

from pyspark.sql import functions as F

from tallyho.operators import DEFAULT_CHECKS, run_checks
from tallyho.operators.aggregates import missing_by_column
from tallyho.plans.quality import bronze_quality_job
from tallyho.schemas import EVENT_SCHEMA, NUMBERED_ENVELOPE_SCHEMA
from tallyho.session import stateful_session
from tallyho.sources import read_reports, replace_table, write_report
from tallyho.sources.files import footer_session, read_parquet_stream
from tallyho.streaming import deduplicated_ingest, run_until_idle
from tests.support import plan_text, spark_bag


def test_a_gate_reads_one_folder_of_the_report_store(spark, scratch):
    store = os.path.join(scratch, "reports")
    runs = spark.range(300).select(F.concat(F.lit("run-"), "id").alias("run_id"), F.lit("SUCCESS").alias("status"))
    write_report(runs, store)
    write_report(runs.where("run_id = 'run-7'"), store)
    own = read_reports(spark, store, run_id="run-7")
    assert own.count() == 2 and read_reports(spark, store).count() == 301
    assert "PartitionFilters: [((bucket" in plan_text(own)


def test_counts_are_answered_from_footers(spark, scratch):
    path = os.path.join(scratch, "sales")
    rows = [("a", 5), (None, -2), ("b", None), (None, None)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(path)
    table = footer_session(spark).read.schema(EVENT_SCHEMA).parquet(path)
    counts = lambda rows: run_checks(rows, DEFAULT_CHECKS[:3])
    for query, pushed in ((counts, True), (missing_by_column, True), (run_checks, False)):
        assert ("PushedAggregation: [COUNT(" in plan_text(query(table))) == pushed
        assert spark_bag(query(table)) == spark_bag(query(spark.read.parquet(path)))


def test_the_snapshot_is_not_read_again_for_its_checks(spark, scratch, monkeypatch):
    from tallyho.plans import quality

    sink = os.path.join(scratch, "sink")
    spark.createDataFrame([("a", 5), ("b", 1)], EVENT_SCHEMA).write.parquet(sink)
    monkeypatch.setattr(quality, "replace_table", lambda df, *_: df.write.format("noop").mode("overwrite").save())
    report = bronze_quality_job(spark, sink, os.path.join(scratch, "reports"), "run-1").first()
    assert (report.status, report.passed) == ("SUCCESS", 4)


def test_readers_always_find_a_full_table(spark, scratch):
    name, path, seen, stop = "replaced_sales", os.path.join(scratch, "loads"), [], threading.Event()
    load = lambda value: replace_table(spark.range(1000).select(F.lit(value).alias("load")), name, path)
    load(0)

    def read():
        while not stop.is_set():
            seen.append(tuple(spark.table(name).agg(F.count("*"), F.min("load"), F.max("load")).first()))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for value in range(1, 6):
            load(value)
    finally:
        stop.set()
        reader.join()
    assert seen and all(count == 1000 and low == high for count, low, high in seen)
    assert spark.table(name).first()[0] == 5
    assert replace_table(spark.range(3), name).count() == 3  # a managed table takes the view's place
    assert load(6).count() == 1000


def test_messages_land_once_with_state_on_disk(spark, scratch):
    sale = bytearray(b'{"customer": "A", "quantity": 1}')
    folder, session = f"{scratch}/deliveries", stateful_session(spark)
    for rows in ([(1, 0, sale), (2, 1, sale)], [(1, 2, sale), (3, 3, sale)], []):
        sent = spark.createDataFrame(rows, "message_id long, offset long, value binary")
        sent.withColumns({"topic": F.lit("t"), "partition": F.lit(0)}).write.mode("append").parquet(folder)
        stream = read_parquet_stream(session, folder, NUMBERED_ENVELOPE_SCHEMA)
        run_until_idle(deduplicated_ingest(stream, f"{scratch}/sink", f"{scratch}/ck", available_now=True))
    assert sorted(r.message_id for r in spark.read.parquet(f"{scratch}/sink").collect()) == [1, 2, 3]
    kept = [name for _, _, names in os.walk(f"{scratch}/ck/state") for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in kept)
