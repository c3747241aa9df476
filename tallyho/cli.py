"""Command line: one subcommand per pipeline step, for ``spark-submit`` or ``python -m tallyho``.

    etl       total quantity per customer of a CSV export, written as CSV
    ingest    run the topic ingest (until stopped, or once over what is available)
    inspect   count the bronze rows and show the schema and a few rows
    snapshot  replace a named table with the committed bronze rows
    quality   check the bronze rows, store the report, exit 1 if the run failed
    gate      exit 1 unless the run's stored report passed
    produce   publish demo sales events (customer Customer_<i mod 3>, quantity 10 i)

Exit status is 0 on success and 1 when a quality run or gate fails.
"""

from __future__ import annotations

import argparse
import sys

from tallyho.session import build_session


def _topic(args):
    from tallyho.sources.topics import FileTopic, KafkaTopic

    if args.bootstrap_servers:
        return KafkaTopic(
            args.bootstrap_servers,
            args.topic,
            starting_offsets=args.starting_offsets,
            fail_on_data_loss=args.fail_on_data_loss,
            options=dict(option.split("=", 1) for option in args.kafka_option),
        )
    return FileTopic(args.topic_path, name=args.topic)


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", default="sales_topic", help="topic name")
    parser.add_argument("--bootstrap-servers", help="Kafka servers; without it the topic is a Parquet folder")
    parser.add_argument("--topic-path", help="folder of a file topic")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--fail-on-data-loss", action="store_true")
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="KEY=VALUE", help="source option, such as minPartitions=64"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyho", description="Sales-data pipelines on Spark")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="customer totals from a CSV export")
    etl.add_argument("src")
    etl.add_argument("dst")
    etl.add_argument("--schema", help="DDL schema of the export, such as '`Customer Name` STRING, Quantity STRING'")
    etl.add_argument("--single-line", action="store_true", help="no field holds a line break, so files can be split")

    ingest = sub.add_parser("ingest", help="land topic messages as bronze rows")
    _add_topic_args(ingest)
    ingest.add_argument("--path", required=True, help="bronze sink folder")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--once", action="store_true", help="process what is available, then stop")
    ingest.add_argument("--trigger", help="processing-time trigger, such as '10 seconds'")

    inspect = sub.add_parser("inspect", help="count and show bronze rows")
    inspect.add_argument("path")

    snapshot = sub.add_parser("snapshot", help="replace a table with the bronze rows")
    snapshot.add_argument("path")
    snapshot.add_argument("--table", default="sales")
    snapshot.add_argument("--table-path")

    quality = sub.add_parser("quality", help="check bronze, store the report, gate")
    quality.add_argument("path")
    quality.add_argument("--reports", required=True, help="report store folder")
    quality.add_argument("--run-id", required=True)
    quality.add_argument("--pipeline", default="bronze_quality")
    quality.add_argument("--table", default="sales")
    quality.add_argument("--table-path")
    quality.add_argument("--rules", help="Parquet rule table; without it the default four checks run")
    quality.add_argument("--suite", help="suite of the rule table to run")

    gate = sub.add_parser("gate", help="pass or fail a run from its stored report")
    gate.add_argument("--reports", required=True, help="report store, or a folder of report files with --files")
    gate.add_argument("--run-id", required=True)
    gate.add_argument("--files", action="store_true", help="reports are one JSON file each, possibly indented")

    produce = sub.add_parser("produce", help="publish demo sales events")
    _add_topic_args(produce)
    produce.add_argument("--count", type=int, default=100)
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "rules", None) and not args.suite:
        parser.error("--rules needs --suite")
    spark = build_session(f"tallyho-{args.command}", master=args.master)
    from tallyho.operators.gate import QualityGateError

    try:
        if args.command == "etl":
            from tallyho.plans.sales import customer_sales_etl

            customer_sales_etl(spark, args.src, args.dst, schema=args.schema, multiline=not args.single_line)
        elif args.command == "ingest":
            from tallyho.streaming.ingest import run_until_idle, sales_ingest

            query = sales_ingest(
                spark, _topic(args), args.path, args.checkpoint, available_now=args.once, processing_time=args.trigger
            )
            if args.once:
                run_until_idle(query)
            else:
                query.awaitTermination()
        elif args.command == "inspect":
            from tallyho.plans.quality import inspect_bronze

            inspect_bronze(spark, args.path).show()
        elif args.command == "snapshot":
            from tallyho.plans.quality import snapshot_load

            snapshot_load(spark, args.path, args.table, args.table_path).show()
        elif args.command == "quality":
            from tallyho.operators.checks import DEFAULT_CHECKS, checks_from_rules
            from tallyho.plans.quality import bronze_quality_job

            checks = DEFAULT_CHECKS
            if args.rules:
                checks = checks_from_rules(spark.read.parquet(args.rules), args.suite)
            bronze_quality_job(
                spark, args.path, args.reports, args.run_id, args.pipeline, checks=checks,
                snapshot_table=args.table, snapshot_path=args.table_path,
            ).show(truncate=False)
        elif args.command == "gate":
            from tallyho.operators.gate import enforce, run_verdict
            from tallyho.operators.reports import scan_report_files
            from tallyho.sources.reports import read_report_files, read_reports

            if args.files:
                reports = scan_report_files(read_report_files(spark, args.reports)).where("readable")
            else:
                reports = read_reports(spark, args.reports, strict=False, run_id=args.run_id)
            enforce(run_verdict(reports, args.run_id), args.run_id).show()
        elif args.command == "produce":
            from tallyho.functions import derive_sales, encode_json
            from tallyho.sources import id_range, write_topic

            events = derive_sales(id_range(spark, 1, args.count + 1))
            write_topic(encode_json(events, ["customer", "quantity"]).select("value"), _topic(args))
    except QualityGateError as failed:
        print(str(failed), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
