"""Fixed schemas of the raw events and of the control tables.

Raw events are read with an explicit schema (never inferred) so that a
malformed line becomes an all-null row instead of changing the column set.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a raw event line, in file order.
EVENT_FIELDS = [
    "event_id",
    "ts",
    "dt",
    "user_id",
    "session_id",
    "event_type",
    "subreddit",
    "device",
    "country",
    "ingested_at",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("ts", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("ingested_at", T.StringType(), True),
    ]
)

# Raw rows carry the name of the file they came from.
RAW_COLUMNS = EVENT_FIELDS + ["raw_file"]

# Curated rows: the raw columns with dt typed as event_dt and two parsed timestamps.
CURATED_COLUMNS = [
    "event_id",
    "ts",
    "event_dt",
    "user_id",
    "session_id",
    "event_type",
    "subreddit",
    "device",
    "country",
    "ingested_at",
    "event_ts",
    "ingested_ts",
    "raw_file",
]

# The event types the default suite allows, in the order its message prints them.
ALLOWED_EVENT_TYPES = ["view", "click", "vote", "comment", "signup"]

RUN_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("dag_id", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("raw_path", T.StringType(), True),
        T.StructField("curated_path", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("dag_id", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("logged_at", T.TimestampType(), False),
        T.StructField("raw_path", T.StringType(), True),
        T.StructField("curated_path", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("cnt", T.LongType(), False),
    ]
)

QUALITY_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("details", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)

PROCESSED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("raw_file", T.StringType(), False),
        T.StructField("dt", T.DateType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("processed_at", T.TimestampType(), False),
    ]
)

RUN_STATS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("dt", T.DateType(), False),
        T.StructField("raw_file", T.StringType(), False),
        T.StructField("input_rows", T.LongType(), False),
        T.StructField("curated_rows", T.LongType(), False),
        T.StructField("metrics_rows", T.LongType(), False),
        T.StructField("curated_bytes", T.LongType(), False),
        T.StructField("metrics_bytes", T.LongType(), False),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)


# The curated dataset as stored: curated columns, partitioned by batch date and file.
CURATED_DATASET_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("ts", T.StringType(), True),
        T.StructField("event_dt", T.DateType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("ingested_at", T.StringType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("ingested_ts", T.TimestampType(), True),
        T.StructField("batch_dt", T.DateType(), True),
        T.StructField("raw_file", T.StringType(), True),
    ]
)

# Per-file daily counts as stored, partitioned by batch date and file.
METRICS_DATASET_SCHEMA = T.StructType(
    [
        T.StructField("event_dt", T.DateType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("cnt", T.LongType(), True),
        T.StructField("batch_dt", T.DateType(), True),
        T.StructField("raw_file", T.StringType(), True),
    ]
)
