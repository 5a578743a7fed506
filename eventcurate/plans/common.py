"""Shared pieces of the table-level jobs: inputs, defaults, workspace, SQL fragments.

Every job in :mod:`eventcurate.plans` is a function ``(spark, root)`` that
reads the tables under ``root`` and returns a lazy ``DataFrame``.  Jobs that
write (curated data, metrics, control tables, quarantine) write under the
session's shared workspace, a fresh folder per run below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventcurate.sources.tables import load

# Run id and clock used when a job is called without its own.
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000001"
DEFAULT_CLOCK = _dt.datetime(2025, 5, 1, 0, 0, 0)
DEFAULT_DAG_ID = "raw_events_daily"


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "raw_events")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is ``spark.checkpoint.dir`` as set on the session.  Only a local-mode
    session without one gets a fresh folder of its own, which is then set as
    its checkpoint directory; a cluster session without one is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or current
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="eventcurate-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` inside the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base.removeprefix("file:"), "runs", name, uuid.uuid4().hex)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back: a lineage cut in shared storage
    that later actions reuse instead of recomputing ``df``.

    The shuffle files behind it are removed at once, not when the driver next collects garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)



# --- SQL oracle fragments (DuckDB) ----------------------------------------
# ISO-8601 date-time with Z or an offset, read as a UTC timestamp; anything else null.
ISO_INSTANT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})') "
    "THEN timezone('UTC', try_cast(regexp_replace({c}, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ)) END"
)
# YYYY-MM-DD text read as a date; anything else null.
YMD_DATE_SQL = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({c} AS DATE) END"
# Batch date in a name events_<YYYY-MM-DD>_<id>.jsonl.
BATCH_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, 'events_\\d{{4}}-\\d{{2}}-\\d{{2}}_.*\\.jsonl') "
    "THEN try_cast(substr({c}, 8, 10) AS DATE) END"
)


def iso_sql(c: str) -> str:
    return ISO_INSTANT_SQL.format(c=c)


def ymd_sql(c: str) -> str:
    return YMD_DATE_SQL.format(c=c)


def batch_sql(c: str) -> str:
    return BATCH_DATE_SQL.format(c=c)


# Survivor order of the per-file deduplication.
SURVIVOR_ORDER_SQL = (
    "ingested_ts NULLS LAST, event_type NULLS LAST, ts NULLS LAST, dt NULLS LAST, user_id NULLS LAST, "
    "session_id NULLS LAST, subreddit NULLS LAST, device NULLS LAST, country NULLS LAST, ingested_at NULLS LAST"
)

# Curated rows: one row per (raw_file, event_id) with a non-null id, earliest ingestion first.
CURATED_ROWS_SQL = f"""
curated AS (
  SELECT event_id, ts, {ymd_sql('dt')} AS event_dt, user_id, session_id, event_type, subreddit,
         device, country, ingested_at, {iso_sql('ts')} AS event_ts, ingested_ts, raw_file
  FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_file, event_id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
    FROM (SELECT *, {iso_sql('ingested_at')} AS ingested_ts FROM raw_events WHERE event_id IS NOT NULL) AS k
  ) AS r
  WHERE rn = 1
)"""
