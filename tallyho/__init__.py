"""Sales-data pipelines on Spark.

The package turns raw sales inputs into trusted tables and verdicts:

* a batch job that totals quantities per customer from a CSV export,
* a Structured Streaming ingest that lands topic messages as typed Parquet rows,
* a data-quality scan that evaluates declared checks in one pass, stores a report
  per run and gates the run on it, plus analytics over the stored reports.

Every step is a plain function from DataFrame to DataFrame (or Column) built on
Spark's public API, so the same transforms serve batch and streaming plans.
"""

__version__ = "0.1.0"
