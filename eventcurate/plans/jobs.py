"""Table-level runs of the daily job and of its sinks.

Each function runs the job (or one of its writers) over the tables under
``root`` into a fresh workspace below the session's shared folder and
returns what was written, read back.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcurate.functions.time import batch_date
from eventcurate.operators import runs as RU
from eventcurate.operators.curate import by_whole_files, curate
from eventcurate.operators.files import pending_files
from eventcurate.plans import daily as D
from eventcurate.plans.common import (
    CURATED_ROWS_SQL,
    DEFAULT_CLOCK,
    DEFAULT_DAG_ID,
    DEFAULT_RUN_ID,
    batch_sql,
    raw_events,
    run_folder,
)
from eventcurate.schemas import (
    AUDIT_LOG_SCHEMA,
    CURATED_COLUMNS,
    CURATED_DATASET_SCHEMA,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    METRICS_DATASET_SCHEMA,
    PROCESSED_FILES_SCHEMA,
    QUALITY_RESULTS_SCHEMA,
    RUN_AUDIT_SCHEMA,
    RUN_STATS_SCHEMA,
)
from eventcurate.sinks.jsonl import write_jsonl as write_jsonl_files
from eventcurate.sinks.parquet import replace_files, write_partitioned
from eventcurate.sources.tables import load


log = logging.getLogger(__name__)


def _all_files(raw: DataFrame) -> DataFrame:
    return D.pending_from_names(raw, None)


def curate_pending_files(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    batch_dt: _dt.date = DEFAULT_CLOCK.date(),
) -> DataFrame:
    """The daily job: curate every raw file not yet in the manifest, with all its records.

    The manifest is copied into the workspace first, so the job gates on
    the current manifest and appends to its own copy.
    """
    layout = D.Layout(run_folder(spark, "daily"))
    manifest = load(spark, root, "processed_files")
    manifest.write.mode("overwrite").parquet(layout.manifest)
    raw = raw_events(spark, root)
    pending = D.pending_from_names(raw, spark.read.parquet(layout.manifest))
    return D.run_pipeline(
        spark, raw, pending, layout, run_id, DEFAULT_DAG_ID, D.StepClock(DEFAULT_CLOCK), batch_dt
    )


CURATE_PENDING_FILES_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT * FROM curated WHERE raw_file NOT IN (SELECT raw_file FROM processed_files)
"""


def transform_events_file(
    spark: SparkSession,
    root: str,
    raw_file: str | None = None,
    batch_dt: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """The single-file job: curate one named raw file for a batch date and publish its records.

    Without arguments it takes the first raw file by name and the date in
    that name.  The batch date is validated before anything is written, and
    only the named file's rows are read (the filter reaches the scan).
    """
    raw = raw_events(spark, root)
    if raw_file is None:
        raw_file = raw.agg(F.min("raw_file")).first()[0]
    if batch_dt is None:
        batch_dt = raw_file.split("_")[1]
    day = D.parse_batch_date(batch_dt)
    layout = D.Layout(run_folder(spark, "transform"))
    rows = raw.where(F.col("raw_file") == F.lit(raw_file))
    files = spark.createDataFrame([(raw_file, day)], "raw_file string, batch_dt date")
    return D.run_pipeline(
        spark, rows, files, layout, run_id, DEFAULT_DAG_ID, D.StepClock(DEFAULT_CLOCK), day, per_file_run_ids=False
    )


TRANSFORM_EVENTS_FILE_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT * FROM curated WHERE raw_file = (SELECT min(raw_file) FROM raw_events)
"""


def daily_scheduled_run(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    dag_id: str = DEFAULT_DAG_ID,
    run_date: _dt.date = DEFAULT_CLOCK.date(),
    retries: int = 2,
    retry_delay_s: float = 0.0,
) -> DataFrame:
    """The scheduler's flow for one run: newest file, manifest gate, audit, transform, close.

    If the newest event file is already in the manifest nothing is written
    and no row is returned.  Otherwise the transform runs with up to
    ``retries`` retries and the run's final audit record is returned:
    SUCCESS when it finished (even with failed checks), FAILED when it
    raised every time.
    """
    layout = D.Layout(run_folder(spark, "scheduled"))
    clock = D.StepClock(DEFAULT_CLOCK)
    manifest = load(spark, root, "processed_files")
    manifest.write.mode("overwrite").parquet(layout.manifest)
    chosen = D.newest_pending(load(spark, root, "raw_listing"), spark.read.parquet(layout.manifest)).first()
    if chosen is None:
        return spark.createDataFrame([], RUN_AUDIT_SCHEMA)
    name = chosen["raw_file"]
    run = spark.createDataFrame(
        [(run_id, dag_id, f"data/raw/{name}", f"warehouse/curated/dt={run_date.isoformat()}")],
        "run_id string, dag_id string, raw_path string, curated_path string",
    )
    from eventcurate.sinks import control

    control.append_absent(spark, layout.audit_log, RU.audit_records(run, "RUNNING", clock()), ["run_id", "status"])
    status = "FAILED"
    for attempt in range(retries + 1):
        try:
            rows = raw_events(spark, root).where(F.col("raw_file") == F.lit(name))
            files = spark.createDataFrame([(name, run_date)], "raw_file string, batch_dt date")
            D.run_pipeline(spark, rows, files, layout, run_id, dag_id, clock, run_date, audit=False,
                           per_file_run_ids=False)
            status = "SUCCESS"
            break
        except Exception:
            log.exception("attempt %d of run %s failed", attempt + 1, run_id)
            if attempt < retries:
                time.sleep(retry_delay_s)
    control.append_absent(spark, layout.audit_log, RU.audit_records(run, status, clock()), D.audit_keys(status))
    return RU.fold_audit(spark.read.parquet(layout.audit_log))


def rerun_after_failure(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Crash the daily job between its data writes and its manifest write, then rerun it.

    The job takes the listed files that the manifest does not name and adds to
    copies of the manifest and the audit log.  Returns one row per output with
    its row count after the failed attempt and after the rerun, and the number
    of rows that repeat a key after the rerun (0 everywhere when the rerun is
    clean).  Audit records of other runs are not counted.  The manifest gains
    the files only on the rerun.
    """
    layout = D.Layout(run_folder(spark, "rerun"))
    load(spark, root, "processed_files").write.parquet(layout.manifest)
    load(spark, root, "audit_log").select(*AUDIT_LOG_SCHEMA.names).write.parquet(layout.audit_log)
    listing, raw = load(spark, root, "raw_listing"), raw_events(spark, root)

    def attempt(fail: bool) -> None:
        pending = pending_files(listing, spark.read.parquet(layout.manifest)).checkpoint(eager=True)
        D.run_pipeline(spark, raw, pending, layout, run_id, DEFAULT_DAG_ID, D.StepClock(DEFAULT_CLOCK),
                       DEFAULT_CLOCK.date(), fail_before_manifest=fail)

    outputs = {
        "curated": (layout.curated, ["raw_file", "event_id"]),
        "metrics": (layout.metrics, ["batch_dt", "raw_file", "event_dt", "event_type"]),
        "quality_results": (layout.quality_results, ["run_id", "check_name"]),
        "run_stats": (layout.run_stats, ["run_id"]),
        "processed_files": (layout.manifest, ["raw_file"]),
        "audit_log": (layout.audit_log, ["run_id", "status"]),
    }

    schemas = {
        "curated": CURATED_DATASET_SCHEMA, "metrics": METRICS_DATASET_SCHEMA, "quality_results": QUALITY_RESULTS_SCHEMA,
        "run_stats": RUN_STATS_SCHEMA, "processed_files": PROCESSED_FILES_SCHEMA, "audit_log": AUDIT_LOG_SCHEMA,
    }

    def counts(distinct: bool) -> dict[str, Row]:
        out = {}
        for name, (path, keys) in outputs.items():
            df = spark.read.schema(schemas[name]).parquet(path)
            if name == "audit_log":
                df = df.where(F.col("run_id").startswith(run_id + "/"))
            out[name] = df.agg(F.count(F.lit(1)), *[F.count_distinct(F.struct(*keys))] * distinct).first()
        return out

    try:
        attempt(True)
    except D.InjectedFailure:
        pass
    first = counts(distinct=False)
    attempt(False)
    second = counts(distinct=True)
    rows = [(name, first[name][0], second[name][0], second[name][0] - second[name][1]) for name in outputs]
    return spark.createDataFrame(rows, "output string, rows_after_failure bigint, rows_after_rerun bigint, repeated_rows bigint")


def write_curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated events written as Parquet partitioned by (batch_dt, raw_file), read back.

    Every file is written, then the first file is written again to show that
    a rewrite replaces only its own partition.
    """
    target = run_folder(spark, "curated")
    raw = raw_events(spark, root)
    curated = lambda rows: by_whole_files(rows, curate).withColumn("batch_dt", batch_date("raw_file"))
    write_partitioned(curated(raw), target, ["batch_dt", "raw_file"], spread=False)
    first = spark.read.parquet(target).select("raw_file").orderBy("raw_file").limit(1).checkpoint()
    again = curated(raw.where(F.col("raw_file").isin([r["raw_file"] for r in first.collect()])))
    replace_files(again, first, target, ["batch_dt", "raw_file"], spread=False)
    return spark.read.parquet(target).select(*CURATED_COLUMNS, "batch_dt")


WRITE_CURATED_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT *, {batch_sql('raw_file')} AS batch_dt FROM curated
"""


def write_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-file daily counts written as Parquet partitioned by (batch_dt, raw_file), read back."""
    target = run_folder(spark, "metrics")
    cur = curate(raw_events(spark, root), ["raw_file", "event_dt", "event_type"]).withColumn("batch_dt", batch_date("raw_file"))
    metrics = cur.groupBy("batch_dt", "raw_file", "event_dt", "event_type").agg(F.count(F.lit(1)).alias("cnt"))
    write_partitioned(metrics, target, ["batch_dt", "raw_file"])
    return spark.read.parquet(target).select("batch_dt", "raw_file", "event_dt", "event_type", "cnt")


WRITE_METRICS_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT {batch_sql('raw_file')} AS batch_dt, raw_file, event_dt, event_type, count(*) AS cnt
FROM curated GROUP BY ALL
"""


def run_stats_per_file(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The daily job over every raw file; one statistics row per file, with stored bytes."""
    layout = D.Layout(run_folder(spark, "stats"))
    raw = raw_events(spark, root)
    D.run_pipeline(spark, raw, _all_files(raw), layout, run_id, DEFAULT_DAG_ID, D.StepClock(DEFAULT_CLOCK))
    stats = spark.read.schema(RUN_STATS_SCHEMA).parquet(layout.run_stats)
    return stats.select(
        "raw_file", F.col("dt").alias("batch_dt"), "input_rows", "curated_rows", "metrics_rows",
        "curated_bytes", "metrics_bytes",
    )


def publish_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The serving daily_metrics table after the job republishes it from all batches.

    The table is first filled with the currently published counts, then
    truncated and refilled: keys that are not recomputed disappear.
    """
    layout = D.Layout(run_folder(spark, "publish"))
    load(spark, root, "metrics_published").write.mode("overwrite").parquet(layout.serving_metrics)
    cur = curate(raw_events(spark, root), ["raw_file", "event_dt", "event_type"]).withColumn("batch_dt", batch_date("raw_file"))
    metrics = cur.groupBy("batch_dt", "raw_file", "event_dt", "event_type").agg(F.count(F.lit(1)).alias("cnt"))
    write_partitioned(metrics, layout.metrics, ["batch_dt", "raw_file"])
    D.publish_metrics(spark, layout)
    return spark.read.parquet(layout.serving_metrics).select("dt", "event_type", "cnt")


PUBLISH_DAILY_METRICS_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT event_dt AS dt, event_type, count(*) AS cnt FROM curated
WHERE event_dt IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2
"""


def upsert_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The published daily counts after merging a fresh computation into them (twice)."""
    layout = D.Layout(run_folder(spark, "upsert"))
    load(spark, root, "metrics_published").write.mode("overwrite").parquet(layout.serving_metrics)
    fresh = (
        curate(raw_events(spark, root), ["event_dt", "event_type"])
        .groupBy(F.col("event_dt").alias("dt"), "event_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .checkpoint(eager=True)
    )
    for _ in range(2):
        published = spark.read.parquet(layout.serving_metrics)
        merged = D.upsert_counts(published, fresh).checkpoint(eager=True)
        merged.write.mode("overwrite").parquet(layout.serving_metrics)
    return spark.read.parquet(layout.serving_metrics).select("dt", "event_type", "cnt")


UPSERT_DAILY_METRICS_SQL = f"""
WITH {CURATED_ROWS_SQL},
fresh AS (SELECT event_dt AS dt, event_type, count(*) AS cnt FROM curated
          WHERE event_dt IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(f.dt, p.dt) AS dt, coalesce(f.event_type, p.event_type) AS event_type, coalesce(f.cnt, p.cnt) AS cnt
FROM metrics_published p FULL OUTER JOIN fresh f ON p.dt = f.dt AND p.event_type = f.event_type
"""


def write_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """raw_events written as JSON lines (one folder per raw file) and read back with the fixed schema."""
    target = run_folder(spark, "jsonl")
    write_jsonl_files(raw_events(spark, root), target)
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("raw_file", T.StringType())])
    back = spark.read.schema(schema).json(target)
    return back.select("raw_file", *EVENT_FIELDS)


WRITE_JSONL_SQL = f"""
SELECT raw_file, {', '.join(EVENT_FIELDS)} FROM raw_events
WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in EVENT_FIELDS)})
"""
