"""The daily curation job over any number of raw files, safe to rerun.

For the files to process it:

1. opens an audit record per file (status RUNNING);
2. groups the raw rows once on (raw_file, event_id), which picks each event's
   survivor; this is the only shuffle of the raw data;
3. writes the curated rows as Parquet partitioned by (batch_dt, raw_file),
   replacing everything that the dataset holds of those files, also what an
   earlier attempt wrote under another batch date;
4. writes per-file daily counts derived from the curated data as written;
5. appends five check results and one statistics row per file;
6. republishes the serving daily-metrics table from all batches;
7. closes each audit record and adds the files to the manifest -- last, so a
   crash anywhere before leaves them pending.

Every append is idempotent on its key and every data write replaces its own
partitions, so a rerun with the same run id after a crash produces the same
data and no repeated records.  Checks only report: a failed check never
fails the job.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import logging
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcurate.functions.time import batch_date
from eventcurate.operators import files as FI
from eventcurate.operators import profiles as PR
from eventcurate.operators import quality as Q
from eventcurate.operators import runs as RU
from eventcurate.operators.curate import by_whole_files, parse_timestamps
from eventcurate.plans.common import shared_dir, stage
from eventcurate.schemas import (
    AUDIT_LOG_SCHEMA,
    CURATED_COLUMNS,
    CURATED_DATASET_SCHEMA,
    METRICS_DATASET_SCHEMA,
    EVENT_FIELDS,
    PROCESSED_FILES_SCHEMA,
    QUALITY_RESULTS_SCHEMA,
    RUN_STATS_SCHEMA,
)
from eventcurate.sinks import control
from eventcurate.sinks.parquet import replace_files, write_table
from eventcurate.sinks.records import RECORD_TABLES, Database, Folder, publish_records
from eventcurate.sources.events import is_json_object, parse_lines


log = logging.getLogger(__name__)


@contextlib.contextmanager
def _step(name: str):
    """Log how long one step of the job took."""
    start = time.perf_counter()
    yield
    log.info("%s took %.2fs", name, time.perf_counter() - start)


@dataclass(frozen=True)
class Layout:
    """Where the job keeps its datasets and control tables."""

    root: str

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def curated(self) -> str:
        return self._p("warehouse", "curated")

    @property
    def metrics(self) -> str:
        return self._p("warehouse", "metrics")

    @property
    def serving_metrics(self) -> str:
        return self._p("serving", "daily_metrics")

    @property
    def quality_results(self) -> str:
        return self._p("control", "quality_results")

    @property
    def run_stats(self) -> str:
        return self._p("control", "run_stats")

    @property
    def manifest(self) -> str:
        return self._p("control", "processed_files")

    @property
    def quarantine(self) -> str:
        """Lines that could not be read, partitioned by raw_file."""
        return self._p("warehouse", "quarantine")

    @property
    def audit_log(self) -> str:
        return self._p("control", "audit_log")

    def staging(self, name: str) -> str:
        """A new folder for an intermediate table of one run."""
        return self._p("staging", name, uuid.uuid4().hex)


class StepClock:
    """A clock for repeatable runs: each reading is ``step`` after the previous one."""

    def __init__(self, start: _dt.datetime, step: _dt.timedelta = _dt.timedelta(seconds=1)):
        self._next = start
        self._step = step

    def __call__(self) -> _dt.datetime:
        now = self._next
        self._next = now + self._step
        return now


def system_clock() -> _dt.datetime:
    """Wall-clock UTC time without a zone, as the control tables store it."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class InjectedFailure(RuntimeError):
    """Raised on request between the data writes and the manifest write."""


def parse_batch_date(text: str) -> _dt.date:
    """The batch date argument as a date; bad text raises before anything is written."""
    return _dt.datetime.strptime(text, "%Y-%m-%d").date()


def run_id_column(run_id: str, per_file: bool = True) -> Column:
    """Run id of one file's run: ``<run_id>/<raw_file>``, or ``run_id`` itself."""
    return F.concat(F.lit(run_id + "/"), F.col("raw_file")) if per_file else F.lit(run_id)


def pending_from_names(names: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Distinct file names (column ``raw_file``) not yet in the manifest, with batch dates."""
    files = names.select("raw_file").distinct()
    if manifest is not None:
        files = files.join(manifest.select("raw_file").distinct(), "raw_file", "left_anti")
    return files.withColumn("batch_dt", batch_date("raw_file"))


def _event_checks(threshold: float) -> list:
    return Q.default_event_checks(threshold)


def run_pipeline(
    spark: SparkSession,
    raw: DataFrame,
    files: DataFrame,
    layout: Layout,
    run_id: str,
    dag_id: str,
    clock: Callable[[], _dt.datetime] = system_clock,
    batch_dt: _dt.date | None = None,
    threshold: float = 5.0,
    fail_before_manifest: bool = False,
    audit: bool = True,
    per_file_run_ids: bool = True,
) -> DataFrame:
    """Curate ``files`` (columns raw_file, batch_dt) from ``raw`` rows; see the module docstring.

    Returns the curated rows of those files as read back from the curated
    dataset.  ``batch_dt`` is used for files whose name carries no date.
    Records are keyed by ``<run_id>/<raw_file>``, or by ``run_id`` alone
    when ``per_file_run_ids`` is off (one file per run).  With ``audit`` off
    the caller owns the audit records, as a scheduler does.  On
    an error the files' audit records are closed as FAILED and the error is
    raised again; the manifest is then untouched, so the files stay pending.
    """
    shared_dir(spark)
    fallback = F.lit(batch_dt).cast("date") if batch_dt is not None else F.lit(None).cast("date")
    with _step("pending files"):
        files = files.select("raw_file", F.coalesce(F.col("batch_dt"), fallback).alias("batch_dt"))
        if not files.isLocal():
            # Fix the file list before the manifest changes under a lazy anti-join.
            files = files.checkpoint(eager=True)
        dates = batch_dates(files)
    rid = run_id_column(run_id, per_file_run_ids)
    runs = files.select(
        rid.alias("run_id"),
        F.lit(dag_id).alias("dag_id"),
        "raw_file",
        F.concat(F.lit("data/raw/"), F.col("raw_file")).alias("raw_path"),
        F.concat(F.lit("warehouse/curated/dt="), F.col("batch_dt").cast("string")).alias("curated_path"),
    )
    if audit:
        with _step("audit start"):
            _audit(spark, layout, runs, "RUNNING", clock(), per_file_run_ids)
    checks = _event_checks(threshold)
    try:
        rows = rows_of(raw, files)

        with _step("write events and counts"):
            written = write_events(spark, rows, files, dates, layout)

        with _step("check results"):
            totals = stage(spark, file_totals(rows, written, files, checks), layout.staging("totals"))
            results = Q.results(totals, checks, ["event_id"], ["raw_file"])
            stamped = results.select(
                rid.alias("run_id"), "check_name", "passed", "details",
                F.lit(clock()).cast("timestamp").alias("created_at"),
            )
            control.append_absent(
                spark, layout.quality_results, stamped.select(*QUALITY_RESULTS_SCHEMA.names), ["run_id", "check_name"],
                unique=per_file_run_ids,
            )

        with _step("run statistics"):
            stats = _run_stats(spark, layout, files, dates, totals, rid, clock())
            control.append_absent(
                spark, layout.run_stats, stats.select(*RUN_STATS_SCHEMA.names), ["run_id"], unique=per_file_run_ids
            )

        with _step("publish metrics"):
            publish_metrics(spark, layout)

        if fail_before_manifest:
            raise InjectedFailure("stopped between the data writes and the manifest write")
        entries = RU.manifest_entries(files, rid, clock())
        if audit:
            with _step("audit finish"):
                _audit(spark, layout, runs, "SUCCESS", clock(), per_file_run_ids)
        with _step("manifest"):
            control.append_absent(
                spark, layout.manifest, entries.select(*PROCESSED_FILES_SCHEMA.names), ["raw_file"], unique=True
            )
    except BaseException:
        if audit:
            try:
                _audit(spark, layout, runs, "FAILED", clock(), per_file_run_ids)
            except Exception:
                # The original error matters more than the record of it.
                log.exception("could not record the failed run in the audit log")
        raise
    return written.select(*CURATED_COLUMNS)


def batch_dates(files: DataFrame) -> list[_dt.date | None]:
    """The different batch dates of ``files``."""
    return [r["batch_dt"] for r in files.select("batch_dt").distinct().collect()]


def write_events(spark: SparkSession, rows: DataFrame, files: DataFrame, dates: list[_dt.date | None], layout: Layout) -> DataFrame:
    """Curate the raw ``rows`` of ``files`` and replace their stored events and daily counts.

    Returns the stored events of those files, all of which lie under ``dates``.
    """
    curated = by_whole_files(rows, lambda some: _curated_from_keyed(PR.keyed_events(some))).join(F.broadcast(files), "raw_file")
    replace_files(curated, files, layout.curated, ["batch_dt", "raw_file"], spread=False)
    written = of_files(read_curated(spark, layout), files, dates)
    metrics = written.groupBy("batch_dt", "raw_file", "event_dt", "event_type").agg(F.count(F.lit(1)).alias("cnt"))
    replace_files(metrics, files, layout.metrics, ["batch_dt", "raw_file"])
    return written


def rows_of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows that belong to ``files``.  Their names go to every task, so that no row is shuffled to find its file."""
    return rows.join(F.broadcast(files.select("raw_file")), "raw_file", "left_semi")


def read_curated(spark: SparkSession, layout: Layout) -> DataFrame:
    """The curated dataset's rows."""
    return read_control(spark, layout.curated, CURATED_DATASET_SCHEMA)


def read_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    """The per-file daily counts."""
    return read_control(spark, layout.metrics, METRICS_DATASET_SCHEMA)


def of_dates(dataset: DataFrame, dates: list[_dt.date | None]) -> DataFrame:
    """Rows of a partitioned dataset under ``dates``; no other partition is scanned."""
    dated = F.col("batch_dt").isin([d for d in dates if d is not None])
    return dataset.where(dated | F.col("batch_dt").isNull() if None in dates else dated)


def of_files(dataset: DataFrame, files: DataFrame, dates: list[_dt.date | None]) -> DataFrame:
    """Rows of a partitioned dataset that belong to ``files``, all of which lie under ``dates``."""
    return rows_of(of_dates(dataset, dates), files)


def fold_per_file(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Outer-combine per-file values: each part has ``raw_file`` and some of ``columns``.

    The parts are unioned with zeros for the columns they lack and summed
    per file in one aggregate, which costs one small shuffle instead of a
    join per part; a file missing from a part gets 0 for its columns.
    """
    aligned = [
        p.select("raw_file", *[(F.col(c) if c in p.columns else F.lit(0)).cast("bigint").alias(c) for c in columns])
        for p in parts
    ]
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    return union.groupBy("raw_file").agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


def file_totals(rows: DataFrame, written: DataFrame, files: DataFrame, checks: list) -> DataFrame:
    """Per file the counted totals the checks need, without another shuffle of the rows.

    Row and flag counts are one hash aggregate on ``raw_file`` over the raw
    rows (fixed-width buffers, combined map-side); the distinct non-null ids
    are the curated rows already written, and a null id adds one distinct
    key.  Files without rows get zeros, so their drop-rate check fails.
    """
    flags: dict[str, Column] = {}
    for c in checks:
        flags.update(c.flags())
    counted = rows.groupBy("raw_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(f).alias(n) for n, f in flags.items()]
    )
    curated = written.groupBy("raw_file").agg(F.count(F.lit(1)).alias("curated_rows"))
    columns = ["rows", "curated_rows", *flags]
    folded = fold_per_file([files.select("raw_file"), counted, curated], columns)
    has_null_id = F.when(F.col("null_event_id") > 0, F.lit(1)).otherwise(F.lit(0))
    return folded.join(files, "raw_file").withColumn("distinct_keys", F.col("curated_rows") + has_null_id)


def audit_keys(status: str) -> list[str]:
    """What makes an audit record one of its own: a run starts and succeeds once, but can fail repeatedly."""
    return ["run_id", "status", "logged_at"] if status == "FAILED" else ["run_id", "status"]


def _audit(
    spark: SparkSession, layout: Layout, runs: DataFrame, status: str, at: _dt.datetime, per_file: bool = True
) -> None:
    records = RU.audit_records(runs, status, at).select(*AUDIT_LOG_SCHEMA.names)
    control.append_absent(spark, layout.audit_log, records, audit_keys(status), unique=per_file)


def _curated_from_keyed(keyed: DataFrame) -> DataFrame:
    """Curated rows (with typed times) from the keyed table of :func:`keyed_events`."""
    survivors = keyed.where(F.col("event_id").isNotNull()).select(
        "event_id", *[PR.survivor_field(f).alias(f) for f in EVENT_FIELDS if f != "event_id"], "raw_file"
    )
    return parse_timestamps(survivors).select(*CURATED_COLUMNS)


def _run_stats(
    spark: SparkSession,
    layout: Layout,
    files: DataFrame,
    dates: list[_dt.date | None],
    totals: DataFrame,
    run_id: Column,
    created_at: _dt.datetime,
) -> DataFrame:
    """One statistics row per file: row counts and the bytes its partitions hold."""
    metric_rows = (
        of_files(read_metrics(spark, layout), files, dates)
        .groupBy("raw_file")
        .agg(F.count(F.lit(1)).alias("metrics_rows"))
    )
    cur_bytes = stored_bytes(spark, layout.curated, CURATED_DATASET_SCHEMA, files, dates).withColumnRenamed(
        "bytes", "curated_bytes"
    )
    met_bytes = stored_bytes(spark, layout.metrics, METRICS_DATASET_SCHEMA, files, dates).withColumnRenamed(
        "bytes", "metrics_bytes"
    )
    sizes = fold_per_file([metric_rows, cur_bytes, met_bytes], ["metrics_rows", "curated_bytes", "metrics_bytes"])
    joined = totals.join(sizes, "raw_file", "left")
    return joined.select(
        run_id.alias("run_id"),
        F.col("batch_dt").alias("dt"),
        "raw_file",
        F.col("rows").cast("bigint").alias("input_rows"),
        F.col("curated_rows").cast("bigint").alias("curated_rows"),
        F.coalesce(F.col("metrics_rows"), F.lit(0)).cast("bigint").alias("metrics_rows"),
        F.coalesce(F.col("curated_bytes"), F.lit(0)).cast("bigint").alias("curated_bytes"),
        F.coalesce(F.col("metrics_bytes"), F.lit(0)).cast("bigint").alias("metrics_bytes"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def stored_bytes(
    spark: SparkSession, path: str, schema, files: DataFrame, dates: list[_dt.date | None]
) -> DataFrame:
    """Bytes stored per raw file in a dataset partitioned by (batch_dt, raw_file).

    Only the partitions of ``dates`` are scanned, and only for the file
    metadata, so the cost grows with this run's output, not with the history.
    """
    stored = of_dates(read_control(spark, path, schema), dates).select(
        "raw_file", F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("n")
    )
    of_run = rows_of(stored, files)
    return (
        of_run.groupBy("raw_file", "p").agg(F.max("n").alias("n"))
        .groupBy("raw_file").agg(F.sum("n").cast("bigint").alias("bytes"))
    )


def published_counts(metrics: DataFrame) -> DataFrame:
    """Daily counts summed over all batches, in the serving table's layout.

    The serving table requires non-null keys, so groups with a null date or
    type stay only in the Parquet metrics.
    """
    return (
        metrics.where(F.col("event_dt").isNotNull() & F.col("event_type").isNotNull())
        .groupBy(F.col("event_dt").alias("dt"), "event_type")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def publish_metrics(spark: SparkSession, layout: Layout, jdbc: dict | None = None) -> DataFrame:
    """Truncate and refill the serving daily-metrics table from every batch's metrics.

    With ``jdbc`` (keys ``url``, ``table``, ``properties``) the target is a
    database table emptied with ``truncate`` so its definition and primary
    key survive; otherwise it is the Parquet table at
    ``layout.serving_metrics``.
    """
    counts = published_counts(read_metrics(spark, layout))
    if jdbc:
        from eventcurate.sinks.jdbc import jdbc_replace

        jdbc_replace(counts, jdbc["url"], jdbc["table"], jdbc.get("properties", {}))
    else:
        write_table(counts.checkpoint(eager=True), layout.serving_metrics)
    return counts


def publish_run_records(spark: SparkSession, layout: Layout, target: Database | Folder, runs: Column | None = None) -> None:
    """Append check results, statistics and manifest entries of ``runs`` (default: all) to the serving tables.

    ``runs`` is a condition on ``run_id``.  The manifest comes last, and no
    record is repeated; see :func:`eventcurate.sinks.records.publish_records`.
    """
    paths = {"quality_results": layout.quality_results, "run_stats": layout.run_stats, "processed_files": layout.manifest}
    wanted = runs if runs is not None else F.lit(True)
    records = {t: read_control(spark, paths[t], schema).where(wanted) for t, (schema, _) in RECORD_TABLES.items()}
    publish_records(spark, records, target)


def reprocess(
    spark: SparkSession,
    raw: DataFrame,
    layout: Layout,
    run_id: str,
    dag_id: str,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
    clock: Callable[[], _dt.datetime] = system_clock,
) -> DataFrame:
    """Curate the files of the batch dates ``first`` to ``last`` again, whether in the manifest or not.

    A file's batch date is the one in its name.  Whatever earlier runs stored
    of these files, under any date, is replaced, and the published counts are
    refreshed.  Without ``first`` or ``last`` the range is open on that side; an
    open range on both sides also takes files without a date in their name.
    Returns the curated rows of those files.
    """
    files = pending_from_names(raw, None)
    if first is not None:
        files = files.where(F.col("batch_dt") >= F.lit(first))
    if last is not None:
        files = files.where(F.col("batch_dt") <= F.lit(last))
    return run_pipeline(spark, raw, files, layout, run_id, dag_id, clock)


def publish_passing(
    spark: SparkSession,
    raw: DataFrame,
    layout: Layout,
    run_id: str,
    dag_id: str,
    highest_drop_pct: float = 5.0,
    clock: Callable[[], _dt.datetime] = system_clock,
) -> DataFrame:
    """The daily job for files that lose few rows; others are held back and stay pending.

    The decision falls before anything is published.  A held file gets its check
    results and an audit record with status FAILED, but no events, counts,
    statistics or manifest entry.  Returns one row for each pending file:
    raw_file, input_rows, curated_rows, drop_pct and published.
    """
    files = pending_from_names(raw, read_control(spark, layout.manifest, PROCESSED_FILES_SCHEMA)).checkpoint(eager=True)
    checks = _event_checks(highest_drop_pct)
    rows = rows_of(raw, files)
    drop = Q.drop_pct(F.col("rows"), F.col("curated_rows"))
    totals = Q.profile(rows, checks, ["event_id"], ["raw_file"]).withColumn("drop_pct", drop)
    totals = stage(spark, totals.withColumn("published", F.col("drop_pct") <= highest_drop_pct), layout.staging("decisions"))
    run_pipeline(spark, raw, files.join(totals.where("published"), "raw_file", "left_semi"), layout, run_id, dag_id, clock, threshold=highest_drop_pct)
    held = files.join(totals.where("not published"), "raw_file", "left_semi").select(
        run_id_column(run_id).alias("run_id"), F.lit(dag_id).alias("dag_id"), F.concat(F.lit("data/raw/"), "raw_file").alias("raw_path"),
        F.lit(None).cast("string").alias("curated_path"),
    )
    _audit(spark, layout, held, "RUNNING", clock())
    results = Q.results(totals.where("not published"), checks, ["event_id"], ["raw_file"]).select(
        run_id_column(run_id).alias("run_id"), "check_name", "passed", "details", F.lit(clock()).cast("timestamp").alias("created_at")
    )
    control.append_absent(spark, layout.quality_results, results, ["run_id", "check_name"], unique=True)
    _audit(spark, layout, held, "FAILED", clock())
    return totals.select("raw_file", F.col("rows").alias("input_rows"), "curated_rows", "drop_pct", "published")


def curate_text(
    spark: SparkSession,
    lines: DataFrame,
    layout: Layout,
    run_id: str,
    dag_id: str,
    clock: Callable[[], _dt.datetime] = system_clock,
) -> DataFrame:
    """The daily job over text lines (raw_file, line_no, line) of files that the manifest does not name.

    A line that is not one JSON object goes to the quarantine with its file and
    number.  It counts as an input row of its file, so a file with many such
    lines fails its drop-rate check.  Empty lines are skipped.
    """
    files = pending_from_names(lines, read_control(spark, layout.manifest, PROCESSED_FILES_SCHEMA)).checkpoint(eager=True)
    pending = rows_of(lines, files)
    unreadable = pending.where((F.length("line") > 0) & ~is_json_object("line")).select("line_no", "line", "raw_file")
    replace_files(unreadable, files, layout.quarantine, ["raw_file"])
    return run_pipeline(spark, parse_lines(pending, carry=["raw_file"]), files, layout, run_id, dag_id, clock)


def upsert_counts(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge: recomputed keys take the fresh count, other published keys stay, new keys are added."""
    fresh = fresh.where(F.col("dt").isNotNull() & F.col("event_type").isNotNull()).withColumnRenamed("cnt", "_new")
    merged = published.join(fresh, ["dt", "event_type"], "full_outer")
    return merged.select("dt", "event_type", F.coalesce(F.col("_new"), F.col("cnt")).cast("bigint").alias("cnt"))


def newest_pending(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """The newest event file if its name is not in the manifest: zero or one row."""
    newest = FI.newest_file(listing).select("path", F.substring_index("path", "/", -1).alias("raw_file"))
    return newest.join(manifest.select("raw_file").distinct(), "raw_file", "left_anti")


def read_control(spark: SparkSession, path: str, schema) -> DataFrame:
    """A control table, empty with its schema when nothing was written yet."""
    existing = control.read_if_exists(spark, path, schema)
    return existing if existing is not None else spark.createDataFrame([], schema)
