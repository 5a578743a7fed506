"""Table-level jobs over the control tables and the raw folder listing:
audit fold and reports, manifest gate and updates, backlog and sizes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcurate.operators import files as FI
from eventcurate.operators import lines as LI
from eventcurate.operators import runs as RU
from eventcurate.plans import daily as D
from eventcurate.plans.common import DEFAULT_CLOCK, DEFAULT_DAG_ID, DEFAULT_RUN_ID, batch_sql, run_folder
from eventcurate.sinks.control import append_absent
from eventcurate.sources.events import parse_lines
from eventcurate.sources.tables import load

# --- Audit ------------------------------------------------------------------

# Audit records folded into one row per started run.
FOLDED_RUNS_SQL = """
runs AS (
  SELECT s.run_id, s.dag_id, s.started_at, e.logged_at AS finished_at, coalesce(e.status, 'RUNNING') AS status,
         s.raw_path, s.curated_path, CASE WHEN e.status IS NULL THEN 'started' ELSE lower(e.status) END AS notes
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at, raw_path NULLS LAST,
               dag_id NULLS LAST, curated_path NULLS LAST) AS rn, logged_at AS started_at
        FROM audit_log WHERE status = 'RUNNING') AS s
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC,
                    CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END) AS rn
             FROM audit_log WHERE status IN ('SUCCESS', 'FAILED')) AS e ON e.run_id = s.run_id AND e.rn = 1
  WHERE s.rn = 1
)"""


def audit_state(spark: SparkSession, root: str) -> DataFrame:
    """The run_audit table folded from the append-only audit log."""
    return RU.fold_audit(load(spark, root, "audit_log"))


AUDIT_STATE_SQL = f"WITH {FOLDED_RUNS_SQL} SELECT * FROM runs"


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently started runs, rank 1 for the latest."""
    runs = RU.fold_audit(load(spark, root, "audit_log"))
    return RU.top_rows(runs, [F.desc("started_at"), F.asc("run_id")], 5)


RECENT_RUNS_SQL = f"""
WITH {FOLDED_RUNS_SQL}
SELECT *, CAST(row_number() OVER (ORDER BY started_at DESC, run_id) AS INTEGER) AS rank
FROM runs ORDER BY started_at DESC, run_id LIMIT 5
"""


def recent_quality_results(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent check results."""
    results = load(spark, root, "check_history")
    return RU.top_rows(results, [F.desc("created_at"), F.asc("run_id"), F.asc("check_name")], 20)


RECENT_QUALITY_RESULTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, run_id, check_name) AS INTEGER) AS rank
FROM check_history ORDER BY created_at DESC, run_id, check_name LIMIT 20
"""


def recent_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent run statistics rows."""
    return RU.top_rows(load(spark, root, "stats_history"), [F.desc("created_at"), F.asc("run_id")], 5)


RECENT_RUN_STATS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, run_id) AS INTEGER) AS rank
FROM stats_history ORDER BY created_at DESC, run_id LIMIT 5
"""


def recent_processed_files(spark: SparkSession, root: str) -> DataFrame:
    """The five files most recently added to the manifest."""
    return RU.top_rows(load(spark, root, "processed_files"), [F.desc("processed_at"), F.asc("raw_file")], 5)


RECENT_PROCESSED_FILES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY processed_at DESC, raw_file) AS INTEGER) AS rank
FROM processed_files ORDER BY processed_at DESC, raw_file LIMIT 5
"""


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: status, duration, row statistics and failed checks."""
    runs = RU.fold_audit(load(spark, root, "audit_log"))
    return RU.run_report(runs, load(spark, root, "stats_history"), load(spark, root, "check_history"))


RUN_REPORT_SQL = f"""
WITH {FOLDED_RUNS_SQL},
c AS (SELECT run_id, count(DISTINCT check_name) AS checks,
             count(DISTINCT check_name) FILTER (WHERE NOT passed) AS failed_checks
      FROM check_history GROUP BY run_id)
SELECT r.run_id, status, started_at, epoch_us(finished_at) / 1e6 - epoch_us(started_at) / 1e6 AS duration_s,
       s.input_rows, s.curated_rows, coalesce(c.checks, 0) AS checks, coalesce(c.failed_checks, 0) AS failed_checks
FROM runs r LEFT JOIN stats_history s ON s.run_id = r.run_id LEFT JOIN c ON c.run_id = r.run_id
"""


def stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that started and never finished, their age and whether the file is in the manifest."""
    return RU.stuck_runs(load(spark, root, "audit_log"), load(spark, root, "processed_files"))


STUCK_RUNS_SQL = f"""
WITH {FOLDED_RUNS_SQL}
SELECT run_id, CASE WHEN starts_with(raw_path, 'data/raw/') THEN substr(raw_path, 10) ELSE raw_path END AS raw_file,
       started_at, epoch_us((SELECT max(logged_at) FROM audit_log)) / 1e6 - epoch_us(started_at) / 1e6 AS age_s,
       EXISTS (SELECT 1 FROM processed_files p WHERE p.raw_file =
               CASE WHEN starts_with(raw_path, 'data/raw/') THEN substr(raw_path, 10) ELSE raw_path END) AS in_manifest
FROM runs WHERE finished_at IS NULL
"""


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Daily run counts by outcome and run durations."""
    return RU.run_durations(RU.fold_audit(load(spark, root, "audit_log")))


RUN_DURATIONS_SQL = f"""
WITH {FOLDED_RUNS_SQL}
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS unfinished,
       avg(epoch_us(finished_at) / 1e6 - epoch_us(started_at) / 1e6) AS mean_duration_s,
       max(epoch_us(finished_at) / 1e6 - epoch_us(started_at) / 1e6) AS max_duration_s
FROM runs GROUP BY 1
"""


def check_failure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily pass and fail counts per check over the results history."""
    return RU.check_failure_trend(load(spark, root, "check_history"))


CHECK_FAILURE_TREND_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, check_name, count(DISTINCT run_id) AS results,
       count(DISTINCT run_id) FILTER (WHERE NOT passed) AS failed,
       (count(DISTINCT run_id) FILTER (WHERE NOT passed)) / count(DISTINCT run_id) AS fail_rate
FROM check_history GROUP BY 1, 2
"""


def drop_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Per earlier run: drop percentage from its statistics and a breach flag."""
    return RU.drop_rate_history(load(spark, root, "stats_history"))


DROP_RATE_HISTORY_SQL = """
SELECT run_id, dt, raw_file,
       CASE WHEN input_rows > 0 THEN greatest(input_rows - curated_rows, 0)::DOUBLE / input_rows * 100 END AS drop_pct,
       CASE WHEN input_rows > 0 THEN greatest(input_rows - curated_rows, 0)::DOUBLE / input_rows * 100 > 5.0
            ELSE true END AS breached,
       CASE WHEN curated_rows <> 0 THEN curated_bytes / curated_rows END AS bytes_per_row
FROM stats_history
"""


def audit_start(
    spark: SparkSession,
    root: str,
    run_prefix: str = DEFAULT_RUN_ID,
    dag_id: str = DEFAULT_DAG_ID,
    started_at: _dt.datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """One RUNNING audit record per pending file; run ids are ``<prefix>-<raw_file>``."""
    pending = FI.pending_files(load(spark, root, "raw_listing"), load(spark, root, "processed_files"))
    return RU.audit_start_rows(pending, F.concat(F.lit(run_prefix + "-"), F.col("raw_file")), dag_id, started_at)


# Pending event files: listed .jsonl files outside '_' folders whose name the manifest lacks.
PENDING_FILES_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS raw_file, {batch_sql("regexp_extract(path, '[^/]*$')")} AS batch_dt,
       length, modified_at
FROM raw_listing
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.jsonl') AND NOT regexp_matches(path, '(^|/)_[^/]*/')
  AND regexp_extract(path, '[^/]*$') NOT IN (SELECT raw_file FROM processed_files)
"""

AUDIT_START_SQL = f"""
SELECT '{DEFAULT_RUN_ID}-' || raw_file AS run_id, '{DEFAULT_DAG_ID}' AS dag_id,
       TIMESTAMP '{DEFAULT_CLOCK.isoformat(sep=' ')}' AS started_at, CAST(NULL AS TIMESTAMP) AS finished_at,
       'RUNNING' AS status, 'data/raw/' || raw_file AS raw_path, 'warehouse/curated/dt=' || CAST(batch_dt AS VARCHAR) AS curated_path,
       'started' AS notes
FROM ({PENDING_FILES_SQL}) AS p
"""


def record_processed(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    processed_at: _dt.datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """The manifest after curating and recording every pending file; applying it twice changes nothing.

    Pending files are the listed ones that the manifest, copied into the run's
    workspace, does not name.  Their events, counts and records are written
    first; only then are the names appended where absent.
    """
    table = run_folder(spark, "manifest")
    load(spark, root, "processed_files").write.parquet(table)
    pending = FI.pending_files(load(spark, root, "raw_listing"), spark.read.parquet(table)).checkpoint(eager=True)
    entries = RU.manifest_entries(pending, run_id, processed_at)
    layout = D.Layout(run_folder(spark, "recorded"))
    if not pending.isEmpty():
        D.run_pipeline(spark, load(spark, root, "raw_events"), pending, layout, run_id, DEFAULT_DAG_ID, D.StepClock(processed_at))
    for _ in range(2):
        append_absent(spark, table, entries, ["raw_file"])
    return spark.read.parquet(table).select("raw_file", "dt", "run_id", "processed_at")


RECORD_PROCESSED_SQL = f"""
SELECT raw_file, dt, run_id, processed_at FROM processed_files
UNION ALL
SELECT raw_file, batch_dt, '{DEFAULT_RUN_ID}', TIMESTAMP '{DEFAULT_CLOCK.isoformat(sep=' ')}' FROM ({PENDING_FILES_SQL}) AS p
"""

# --- Raw folder --------------------------------------------------------------


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw folder's event files with sizes and modification times."""
    return FI.event_files(load(spark, root, "raw_listing")).select("path", "name", "batch_dt", "length", "modified_at")


LIST_RAW_FILES_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS name, {batch_sql("regexp_extract(path, '[^/]*$')")} AS batch_dt,
       length, modified_at
FROM raw_listing
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.jsonl') AND NOT regexp_matches(path, '(^|/)_[^/]*/')
"""


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Event files the manifest does not name yet, the gate before each run."""
    return FI.pending_files(load(spark, root, "raw_listing"), load(spark, root, "processed_files"))


def manifest_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries whose raw file is gone from the raw folder."""
    return FI.manifest_orphans(load(spark, root, "processed_files"), load(spark, root, "raw_listing"))


MANIFEST_ORPHANS_SQL = """
SELECT * FROM processed_files WHERE raw_file NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM raw_listing)
"""


def pending_backlog_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Pending event files per batch date: count, bytes, empty files, oldest modification."""
    pending = FI.pending_files(load(spark, root, "raw_listing"), load(spark, root, "processed_files"))
    return FI.pending_backlog(pending)


PENDING_BACKLOG_BY_DATE_SQL = f"""
SELECT batch_dt, count(*) AS files, sum(length)::BIGINT AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files,
       min(modified_at) AS oldest_modified
FROM ({PENDING_FILES_SQL}) AS p GROUP BY batch_dt
"""


def file_processing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a raw file's last modification to its manifest entry."""
    return FI.processing_lag(load(spark, root, "processed_files"), load(spark, root, "raw_listing"))


FILE_PROCESSING_LAG_SQL = """
SELECT p.raw_file, l.path, p.dt, l.modified_at, p.processed_at,
       epoch_us(p.processed_at) / 1e6 - epoch_us(l.modified_at) / 1e6 AS lag_s
FROM processed_files p JOIN raw_listing l ON p.raw_file = regexp_extract(l.path, '[^/]*$')
"""


def storage_bytes(
    spark: SparkSession,
    root: str,
    start: _dt.date = _dt.date(2025, 3, 1),
    end: _dt.date = _dt.date(2025, 4, 30),
) -> DataFrame:
    """Files and bytes per batch date in the raw folder (zero when none), plus a total row."""
    return FI.storage_bytes(load(spark, root, "raw_listing"), FI.date_range(spark, start, end))


STORAGE_BYTES_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS batch_dt FROM range(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 DAY))
SELECT d.batch_dt, count(l.path) AS files, coalesce(sum(l.length), 0)::BIGINT AS bytes
FROM d LEFT JOIN raw_listing l ON contains(regexp_extract(l.path, '[^/]*$'), 'events_' || CAST(d.batch_dt AS VARCHAR) || '_')
GROUP BY d.batch_dt
UNION ALL
SELECT NULL, count(*), coalesce(sum(length), 0)::BIGINT FROM raw_listing
"""


def newest_file(spark: SparkSession, root: str) -> DataFrame:
    """The most recently modified raw event file."""
    return FI.newest_file(load(spark, root, "raw_listing"))


NEWEST_FILE_SQL = """
SELECT path, length, modified_at FROM raw_listing
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.jsonl') AND NOT regexp_matches(path, '(^|/)_[^/]*/')
ORDER BY modified_at DESC, path LIMIT 1
"""

# --- Raw text lines ----------------------------------------------------------


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON lines parsed with the fixed ten-field schema, permissively."""
    return parse_lines(load(spark, root, "event_lines"))


def corrupt_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw text file: blank, malformed and mistyped-user lines."""
    return LI.corrupt_line_report(load(spark, root, "event_lines"))


def unknown_json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Keys in raw JSON lines that the fixed schema drops, per file."""
    return LI.unknown_fields(load(spark, root, "event_lines"))


# A line is a JSON object; DuckDB's JSON type names integers BIGINT or UBIGINT.
_OBJECT_SQL = "coalesce(length(line) > 0 AND json_valid(line) AND try(json_type(line)) = 'OBJECT', false)"


def _text_field_sql(f: str) -> str:
    return f"CASE WHEN {_OBJECT_SQL} THEN try(json_extract_string(line, '$.\"{f}\"')) END AS {f}"


PARSE_EVENT_LINES_SQL = f"""
SELECT raw_file, line_no, {_text_field_sql('event_id')}, {_text_field_sql('ts')}, {_text_field_sql('dt')},
       CASE WHEN {_OBJECT_SQL} AND try(json_type(line, '$.user_id')) IN ('BIGINT', 'UBIGINT')
            THEN try(CAST(json_extract_string(line, '$.user_id') AS BIGINT)) END AS user_id,
       {_text_field_sql('session_id')}, {_text_field_sql('event_type')}, {_text_field_sql('subreddit')},
       {_text_field_sql('device')}, {_text_field_sql('country')}, {_text_field_sql('ingested_at')}
FROM event_lines WHERE length(line) > 0
"""

CORRUPT_LINE_REPORT_SQL = f"""
SELECT raw_file, count(*) AS lines, count(*) FILTER (WHERE length(line) = 0) AS blank,
       count(*) FILTER (WHERE length(line) > 0 AND NOT {_OBJECT_SQL}) AS malformed,
       count(*) FILTER (WHERE {_OBJECT_SQL} AND try(json_type(line, '$.user_id')) IS NOT NULL
                        AND try(json_type(line, '$.user_id')) NOT IN ('BIGINT', 'UBIGINT', 'NULL')) AS bad_user_id,
       min(line_no) FILTER (WHERE length(line) > 0 AND NOT {_OBJECT_SQL}) AS first_bad_line,
       count(*) FILTER (WHERE length(line) > 0) AS parsed
FROM event_lines GROUP BY raw_file
"""

UNKNOWN_JSON_FIELDS_SQL = f"""
SELECT raw_file, field, count(*) AS lines, min(line_no) AS first_line
FROM (SELECT DISTINCT raw_file, line_no, unnest(try(json_keys(line))) AS field FROM event_lines WHERE {_OBJECT_SQL})
WHERE field NOT IN ('event_id', 'ts', 'dt', 'user_id', 'session_id', 'event_type', 'subreddit', 'device',
                    'country', 'ingested_at')
GROUP BY raw_file, field
"""


def file_health_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed raw event file: listing entry, manifest state and row statistics.

    Row statistics come from the raw events of that name (zero when it has
    none, as for an empty file): rows, curated rows and the drop percentage
    the daily job would report.
    """
    from eventcurate.operators import quality as Q

    files = FI.event_files(load(spark, root, "raw_listing")).withColumnRenamed("name", "raw_file")
    known = load(spark, root, "processed_files").select("raw_file", "processed_at").dropDuplicates(["raw_file"])
    totals = Q.profile(load(spark, root, "raw_events"), [], ["event_id"], ["raw_file"])
    joined = files.join(known, "raw_file", "left").join(totals, "raw_file", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    cur = F.coalesce(F.col("curated_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "path", "raw_file", "batch_dt", "length", "modified_at",
        F.col("processed_at").isNotNull().alias("in_manifest"), "processed_at",
        rows.alias("rows"), cur.alias("curated_rows"), Q.drop_pct(rows, cur).alias("drop_pct"),
    )


FILE_HEALTH_REPORT_SQL = f"""
WITH f AS ({LIST_RAW_FILES_SQL}),
t AS (SELECT raw_file, count(*) AS rows, count(DISTINCT event_id) AS curated_rows FROM raw_events GROUP BY raw_file)
SELECT f.path, f.name AS raw_file, f.batch_dt, f.length, f.modified_at, p.processed_at IS NOT NULL AS in_manifest,
       p.processed_at, coalesce(t.rows, 0) AS rows, coalesce(t.curated_rows, 0) AS curated_rows,
       CASE WHEN coalesce(t.rows, 0) > 0 THEN greatest(t.rows - t.curated_rows, 0)::DOUBLE / t.rows * 100 END AS drop_pct
FROM f LEFT JOIN processed_files p ON p.raw_file = f.name LEFT JOIN t ON t.raw_file = f.name
"""


def manifest_audit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries and audited runs that do not match each other.

    ``manifest_without_audit``: a manifest row whose run_id has no RUNNING
    record in the audit log (the file was recorded outside the audited job).
    ``success_without_manifest``: a run folded to SUCCESS whose raw file is
    not in the manifest (its data was published but the file stays pending).
    Both sides are reduced to distinct keys before the anti-joins.
    """
    manifest = load(spark, root, "processed_files")
    runs = RU.fold_audit(load(spark, root, "audit_log"))
    started = runs.select("run_id").distinct()
    orphans = manifest.join(started, "run_id", "left_anti").select(
        F.lit("manifest_without_audit").alias("kind"), "run_id", "raw_file", F.col("processed_at").alias("at")
    )
    succeeded = runs.where(F.col("status") == "SUCCESS").select(
        "run_id",
        F.when(F.col("raw_path").startswith("data/raw/"), F.expr("substring(raw_path, 10)"))
        .otherwise(F.col("raw_path"))
        .alias("raw_file"),
        F.col("finished_at").alias("at"),
    )
    pending = succeeded.join(manifest.select("raw_file").distinct(), "raw_file", "left_anti").select(
        F.lit("success_without_manifest").alias("kind"), "run_id", "raw_file", "at"
    )
    return orphans.unionByName(pending)


MANIFEST_AUDIT_GAPS_SQL = f"""
WITH {FOLDED_RUNS_SQL}
SELECT 'manifest_without_audit' AS kind, run_id, raw_file, processed_at AS at FROM processed_files
WHERE run_id NOT IN (SELECT run_id FROM runs)
UNION ALL
SELECT 'success_without_manifest', run_id,
       CASE WHEN starts_with(raw_path, 'data/raw/') THEN substr(raw_path, 10) ELSE raw_path END, finished_at
FROM runs
WHERE status = 'SUCCESS'
  AND coalesce(CASE WHEN starts_with(raw_path, 'data/raw/') THEN substr(raw_path, 10) ELSE raw_path END, '')
      NOT IN (SELECT raw_file FROM processed_files)
"""
