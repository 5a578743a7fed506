"""The scheduler's single-file flow over small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from eventcurate.plans import jobs
from eventcurate.schemas import RAW_COLUMNS

T0 = dt.datetime(2025, 3, 9, 1, 0, 0)
NEW = "events_2025-03-09_new.jsonl"
OLD = "events_2025-03-08_old.jsonl"


def _tables(spark, manifest_names, with_events=True):
    root = tempfile.mkdtemp(prefix="sched-")
    listing = [
        (f"/lake/raw/{OLD}", 10, T0),
        (f"/lake/raw/{NEW}", 10, T0 + dt.timedelta(hours=1)),
        ("/lake/raw/_tmp/events_2025-03-10_x.jsonl", 10, T0 + dt.timedelta(hours=2)),
        ("/lake/raw/events_2025-03-10_y.jsonl.gz", 10, T0 + dt.timedelta(hours=3)),
    ]
    spark.createDataFrame(listing, "path string, length bigint, modified_at timestamp").write.parquet(
        os.path.join(root, "raw_listing.parquet")
    )
    spark.createDataFrame(
        [(n, dt.date(2025, 3, 8), "r0", T0) for n in manifest_names],
        "raw_file string, dt date, run_id string, processed_at timestamp",
    ).write.parquet(os.path.join(root, "processed_files.parquet"))
    if with_events:
        rows = [("e1", "2025-03-09T00:00:00Z", "2025-03-09", 1, "1-1", "view", "python", "web", "US",
                 "2025-03-09T00:10:00Z", NEW)]
        schema = ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS)
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, "raw_events.parquet"))
    return root


def test_a_processed_newest_file_writes_nothing(spark):
    root = _tables(spark, [NEW])
    assert jobs.daily_scheduled_run(spark, root).count() == 0


def test_a_new_newest_file_is_transformed_and_audited(spark):
    root = _tables(spark, [OLD])
    rows = jobs.daily_scheduled_run(spark, root, run_id="r1", dag_id="dag", run_date=dt.date(2025, 3, 9)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["run_id"], r["dag_id"], r["status"], r["notes"]) == ("r1", "dag", "SUCCESS", "success")
    assert (r["raw_path"], r["curated_path"]) == (f"data/raw/{NEW}", "warehouse/curated/dt=2025-03-09")
    assert r["started_at"] < r["finished_at"]


def test_a_transform_that_keeps_failing_is_audited_failed(spark):
    root = _tables(spark, [OLD], with_events=False)
    rows = jobs.daily_scheduled_run(spark, root, run_id="r2", retries=2).collect()
    assert [(r["status"], r["notes"]) for r in rows] == [("FAILED", "failed")]


def test_manifest_audit_gaps_reports_both_kinds(spark):
    from eventcurate.plans import control

    root = tempfile.mkdtemp(prefix="gaps-")
    spark.createDataFrame(
        [(OLD, dt.date(2025, 3, 8), "r-audited", T0), ("events_2025-03-07_z.jsonl", dt.date(2025, 3, 7), "r-ghost", T0)],
        "raw_file string, dt date, run_id string, processed_at timestamp",
    ).write.parquet(os.path.join(root, "processed_files.parquet"))
    log = [
        ("r-audited", "d", "RUNNING", T0, f"data/raw/{OLD}", "warehouse/curated/dt=2025-03-08", "started"),
        ("r-audited", "d", "SUCCESS", T0 + dt.timedelta(minutes=5), None, None, "success"),
        ("r-lost", "d", "RUNNING", T0, f"data/raw/{NEW}", "warehouse/curated/dt=2025-03-09", "started"),
        ("r-lost", "d", "SUCCESS", T0 + dt.timedelta(minutes=9), None, None, "success"),
        ("r-failed", "d", "RUNNING", T0, "data/raw/events_2025-03-10_f.jsonl", "warehouse/curated/dt=2025-03-10", "started"),
        ("r-failed", "d", "FAILED", T0 + dt.timedelta(minutes=2), None, None, "failed"),
    ]
    spark.createDataFrame(
        log, "run_id string, dag_id string, status string, logged_at timestamp, raw_path string, curated_path string, notes string"
    ).write.parquet(os.path.join(root, "audit_log.parquet"))
    got = {(r["kind"], r["run_id"], r["raw_file"]) for r in control.manifest_audit_gaps(spark, root).collect()}
    assert got == {
        ("manifest_without_audit", "r-ghost", "events_2025-03-07_z.jsonl"),
        ("success_without_manifest", "r-lost", NEW),
    }
