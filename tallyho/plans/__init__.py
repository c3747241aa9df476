"""End-to-end jobs and the queries that run them over a folder of tables.

Each query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one Parquet table per name (``topic_messages.parquet``, ``order_lines.parquet``,
``bronze_sales.parquet``, ``report_files.parquet``, ``check_rules.parquet``),
and returns a DataFrame. Where a query's result can be stated in SQL, the SQL
sits beside it as a constant and the tests compare both.
"""
