"""Schemas shared by the jobs.

Quantity is a 32-bit integer in the stream's event schema but a double in the
batch CSV job, where a lenient cast turns raw text into numbers. The two
schemas are kept apart on purpose.
"""

from pyspark.sql import types as T

# A sales event as carried by one topic message and landed in the bronze table.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("customer", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
    ]
)

# The envelope a topic source delivers for every message.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The same with the id that a numbering producer gives each message and keeps when it sends it again.
NUMBERED_ENVELOPE_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("message_id", T.LongType(), True)])

# A faulty message set aside by the ingest: its log position, payload, parsed fields and faults.
QUARANTINE_SCHEMA = T.StructType(
    [
        *(ENVELOPE_SCHEMA[name] for name in ("topic", "partition", "offset", "timestamp", "value")),
        *EVENT_SCHEMA.fields,
        T.StructField("missing_customer", T.BooleanType(), True),
        T.StructField("missing_quantity", T.BooleanType(), True),
        T.StructField("non_positive_quantity", T.BooleanType(), True),
    ]
)

# One entry of a quality report's check list.
CHECK_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("actual", T.StringType(), True),
    ]
)

# A stored quality report. log_file is optional and only present in reports
# written by external scanners.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("pipeline", T.StringType(), True),
        T.StructField("execution_time", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("duration_seconds", T.DoubleType(), True),
        T.StructField("exit_code", T.IntegerType(), True),
        T.StructField("total_checks", T.LongType(), True),
        T.StructField("passed", T.LongType(), True),
        T.StructField("failed", T.LongType(), True),
        T.StructField("warnings", T.LongType(), True),
        T.StructField("checks", T.ArrayType(CHECK_ENTRY_SCHEMA, True), True),
        T.StructField("log_file", T.StringType(), True),
    ]
)

# A declared check: one row of a check-rule table.
CHECK_RULE_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType(), True),
        T.StructField("target_table", T.StringType(), True),
        T.StructField("ordinal", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("severity", T.StringType(), True),
    ]
)

# The raw files of a report store: one row per file.
REPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
