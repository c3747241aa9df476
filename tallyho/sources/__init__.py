"""Sources and sinks: CSV exports, Parquet tables and sinks, topics, report stores."""

from tallyho.sources.files import id_range, read_bronze, read_csv, read_files, replace_table, write_csv
from tallyho.sources.reports import read_report_files, read_reports, write_report

__all__ = [
    "id_range",
    "read_bronze",
    "read_csv",
    "read_files",
    "read_report_files",
    "read_reports",
    "replace_table",
    "write_csv",
    "write_report",
]
