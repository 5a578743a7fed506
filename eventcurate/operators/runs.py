"""Run records: folding the append-only audit log, opening and closing runs,
the file manifest, run statistics and the operator-facing reports over them.

The audit log is append-only: a run writes a RUNNING record when it starts
and a SUCCESS or FAILED record when it ends.  :func:`fold_audit` turns it
into the ``run_audit`` table (one row per started run) with one aggregate
on run_id; nothing is updated in place.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.functions.ordering import nulls_last_fields
from eventcurate.functions.time import seconds_between, utc_date

def fold_audit(log: DataFrame) -> DataFrame:
    """One row per run with a RUNNING record, carrying its final status.

    The start fields come from the earliest RUNNING record (ties: smallest
    raw_path); the latest SUCCESS or FAILED record (ties: FAILED) sets
    status, finished_at and notes = lower-case status.  Runs without a
    finish stay RUNNING with notes 'started'; finish records of runs that
    never started are ignored, and repeated records change nothing.
    """
    running = F.col("status") == "RUNNING"
    finished = F.col("status").isin("SUCCESS", "FAILED")
    start_key = F.struct(*nulls_last_fields(["logged_at", "raw_path", "dag_id", "curated_path"]))
    end_key = F.struct(F.col("logged_at").alias("at"), (F.col("status") == "FAILED").alias("failed"),
                       F.col("status").alias("status"))
    runs = log.groupBy("run_id").agg(
        F.min(F.when(running, start_key)).alias("s"),
        F.max(F.when(finished, end_key)).alias("e"),
    )
    runs = runs.where(F.col("s").isNotNull())
    status = F.coalesce(F.col("e.status"), F.lit("RUNNING"))
    return runs.select(
        "run_id",
        F.col("s._k2v").alias("dag_id"),
        F.col("s._k0v").alias("started_at"),
        F.col("e.at").alias("finished_at"),
        status.alias("status"),
        F.col("s._k1v").alias("raw_path"),
        F.col("s._k3v").alias("curated_path"),
        F.when(F.col("e").isNotNull(), F.lower(F.col("e.status"))).otherwise(F.lit("started")).alias("notes"),
    )


def top_rows(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column.

    The limit runs first (Spark plans ``TakeOrderedAndProject``: a per-task
    top-k, then a merge of k rows per task), and the rank is numbered over
    those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def audit_start_rows(
    pending: DataFrame,
    run_id: Column,
    dag_id: str,
    started_at: _dt.datetime,
) -> DataFrame:
    """One RUNNING run_audit row per pending file (columns of ``run_audit``)."""
    return pending.select(
        run_id.alias("run_id"),
        F.lit(dag_id).alias("dag_id"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit("RUNNING").alias("status"),
        F.concat(F.lit("data/raw/"), F.col("raw_file")).alias("raw_path"),
        F.concat(F.lit("warehouse/curated/dt="), F.col("batch_dt").cast("string")).alias("curated_path"),
        F.lit("started").alias("notes"),
    )


def audit_records(runs: DataFrame, status: str | Column, logged_at: _dt.datetime) -> DataFrame:
    """Audit-log records for ``runs`` (which need run_id and dag_id).

    A RUNNING record carries the raw and curated paths and notes 'started';
    a SUCCESS or FAILED record carries only notes = lower-case status.
    """
    st = F.lit(status) if isinstance(status, str) else status
    is_start = st == "RUNNING"
    return runs.select(
        "run_id",
        "dag_id",
        st.alias("status"),
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
        F.when(is_start, F.col("raw_path")).alias("raw_path"),
        F.when(is_start, F.col("curated_path")).alias("curated_path"),
        F.when(is_start, F.lit("started")).otherwise(F.lower(st)).alias("notes"),
    )


def audit_finish(runs: DataFrame, succeeded: bool, finished_at: _dt.datetime) -> DataFrame:
    """The closing audit records of ``runs``: SUCCESS or FAILED, notes the lower-cased status.

    Appended to the log, they set the runs' final state when the log is
    folded; a record for a run that never started changes nothing.
    """
    return audit_records(runs, "SUCCESS" if succeeded else "FAILED", finished_at)


def manifest_entries(files: DataFrame, run_id: Column | str, processed_at: _dt.datetime) -> DataFrame:
    """Manifest rows (raw_file, dt, run_id, processed_at) for processed files."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    return files.select(
        "raw_file",
        F.col("batch_dt").alias("dt"),
        rid.alias("run_id"),
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )


def add_to_manifest(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """The whole new manifest: existing rows unchanged plus entries for new names.

    The first entry for a name wins, so applying the same entries twice
    gives the same table.
    """
    fresh = entries.dropDuplicates(["raw_file"]).join(manifest.select("raw_file"), "raw_file", "left_anti")
    return manifest.unionByName(fresh.select(*manifest.columns))


def run_report(runs: DataFrame, stats: DataFrame, checks: DataFrame) -> DataFrame:
    """Per run: status, start, duration, row statistics and distinct (failed) checks."""
    per_check = checks.groupBy("run_id", "check_name").agg(F.max(~F.col("passed")).alias("failed"))
    per_run = per_check.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("failed")).alias("failed_checks")
    )
    out = runs.join(stats.select("run_id", "input_rows", "curated_rows"), "run_id", "left").join(
        per_run, "run_id", "left"
    )
    return out.select(
        "run_id",
        "status",
        "started_at",
        seconds_between("started_at", "finished_at").alias("duration_s"),
        "input_rows",
        "curated_rows",
        F.coalesce(F.col("checks"), F.lit(0)).cast("bigint").alias("checks"),
        F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint").alias("failed_checks"),
    )


def stuck_runs(log: DataFrame, manifest: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Runs with a RUNNING record and no finish record, their age and manifest state.

    ``as_of`` defaults to the latest ``logged_at`` in the log, evaluated as a
    scalar subquery.
    """
    at = as_of if as_of is not None else log.select(F.max("logged_at")).scalar()
    runs = fold_audit(log).where(F.col("finished_at").isNull())
    names = runs.select(
        "run_id",
        F.when(F.col("raw_path").startswith("data/raw/"), F.expr("substring(raw_path, 10)"))
        .otherwise(F.col("raw_path"))
        .alias("raw_file"),
        "started_at",
    )
    known = manifest.select("raw_file").distinct().withColumn("in_manifest", F.lit(True))
    return names.join(known, "raw_file", "left").select(
        "run_id",
        "raw_file",
        "started_at",
        seconds_between(F.col("started_at"), at).alias("age_s"),
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
    )


def run_durations(runs: DataFrame) -> DataFrame:
    """Per UTC start date: runs by outcome and mean/max duration of finished runs."""
    dur = seconds_between("started_at", "finished_at")
    return (
        runs.withColumn("day", utc_date("started_at"))
        .withColumn("d", dur)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "RUNNING").alias("unfinished"),
            F.avg("d").alias("mean_duration_s"),
            F.max("d").alias("max_duration_s"),
        )
    )


def check_failure_trend(results: DataFrame) -> DataFrame:
    """Per (UTC day, check): runs with a result and runs with a failed result."""
    per_run = results.groupBy(utc_date("created_at").alias("day"), "check_name", "run_id").agg(
        F.max(~F.col("passed")).alias("failed")
    )
    out = per_run.groupBy("day", "check_name").agg(
        F.count(F.lit(1)).alias("results"), F.count_if(F.col("failed")).alias("failed")
    )
    return out.withColumn("fail_rate", F.col("failed") / F.col("results"))


def drop_rate_history(stats: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per statistics row: drop percentage, breach flag and bytes per curated row."""
    from eventcurate.operators.quality import drop_pct

    pct = drop_pct(F.col("input_rows"), F.col("curated_rows"))
    return stats.select(
        "run_id",
        "dt",
        "raw_file",
        pct.alias("drop_pct"),
        F.when(F.col("input_rows") > 0, pct > F.lit(float(threshold))).otherwise(F.lit(True)).alias("breached"),
        F.when(F.col("curated_rows") != 0, F.col("curated_bytes") / F.col("curated_rows")).alias("bytes_per_row"),
    )
