"""Incremental runs of the daily job on small made-up raw files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from eventcurate.operators.runs import fold_audit
from eventcurate.plans import daily as D
from eventcurate.schemas import RAW_COLUMNS

FILE_A = "events_2025-03-08_aaaa.jsonl"
FILE_B = "events_2025-03-08_bbbb.jsonl"
FILE_C = "events_2025-03-09_cccc.jsonl"
CLOCK = dt.datetime(2025, 3, 10, 1, 0, 0)


def _row(file, eid, user=1, etype="view", ingested="2025-03-08T10:00:00Z", day="2025-03-08"):
    return (eid, f"{day}T09:00:00Z", day, user, f"{user}-1", etype, "python", "web", "US", ingested, file)


@pytest.fixture()
def raw(spark):
    rows = [
        _row(FILE_A, "a1"), _row(FILE_A, "a2", etype="click"), _row(FILE_A, "a2", etype="vote", ingested="2025-03-08T11:00:00Z"),
        _row(FILE_A, None, user=None, etype=None),
        _row(FILE_B, "b1", etype="UNKNOWN"), _row(FILE_B, "a1"),
        _row(FILE_C, "c1", day="2025-03-09"),
    ]
    return spark.createDataFrame(rows, ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS))


@pytest.fixture()
def layout():
    return D.Layout(tempfile.mkdtemp(prefix="daily-"))


def _run(spark, raw, layout, run_id="run-1", **kw):
    manifest = D.read_control(spark, layout.manifest, D.PROCESSED_FILES_SCHEMA)
    pending = D.pending_from_names(raw, manifest)
    return D.run_pipeline(spark, raw, pending, layout, run_id, "daily", D.StepClock(CLOCK), **kw)


def _names(df, col="raw_file"):
    return sorted(r[0] for r in df.select(col).distinct().collect())


def test_empty_manifest_processes_every_file(spark, raw, layout):
    cur = _run(spark, raw, layout)
    assert _names(cur) == [FILE_A, FILE_B, FILE_C]
    assert cur.count() == 5
    assert _names(spark.read.parquet(layout.manifest)) == [FILE_A, FILE_B, FILE_C]
    audit = fold_audit(spark.read.parquet(layout.audit_log))
    assert {r["status"] for r in audit.collect()} == {"SUCCESS"}
    assert {r["notes"] for r in audit.collect()} == {"success"}


def test_known_names_are_skipped_with_no_audit_row(spark, raw, layout):
    spark.createDataFrame([(FILE_A, dt.date(2025, 3, 8), "old", CLOCK)], D.PROCESSED_FILES_SCHEMA).write.parquet(
        layout.manifest
    )
    cur = _run(spark, raw, layout)
    assert _names(cur) == [FILE_B, FILE_C]
    audit = spark.read.parquet(layout.audit_log)
    assert audit.where(F.col("raw_path").endswith(FILE_A)).count() == 0
    manifest = spark.read.parquet(layout.manifest)
    assert manifest.where(F.col("raw_file") == FILE_A).select("run_id").first()[0] == "old"


def test_a_name_recorded_twice_keeps_its_first_entry(spark, raw, layout):
    _run(spark, raw, layout, run_id="run-1")
    files = D.pending_from_names(raw, None)
    D.run_pipeline(spark, raw, files, layout, "run-2", "daily", D.StepClock(CLOCK))
    manifest = spark.read.parquet(layout.manifest)
    assert manifest.count() == 3
    assert {r["run_id"] for r in manifest.collect()} == {f"run-1/{f}" for f in (FILE_A, FILE_B, FILE_C)}


def test_failed_checks_do_not_fail_the_run(spark, raw, layout):
    _run(spark, raw, layout)
    results = spark.read.parquet(layout.quality_results)
    failed = {(r["run_id"], r["check_name"]) for r in results.where(~F.col("passed")).collect()}
    assert ("run-1/" + FILE_A, "non_null_event_id") in failed
    assert ("run-1/" + FILE_B, "allowed_event_type") in failed
    assert results.count() == 15
    stats = {r["raw_file"]: r for r in spark.read.parquet(layout.run_stats).collect()}
    assert (stats[FILE_A]["input_rows"], stats[FILE_A]["curated_rows"]) == (4, 2)
    assert stats[FILE_A]["curated_bytes"] > 0 and stats[FILE_A]["metrics_bytes"] > 0
    assert stats[FILE_A]["dt"] == dt.date(2025, 3, 8)


def test_a_raising_job_is_audited_failed_and_leaves_files_pending(spark, raw, layout):
    with pytest.raises(D.InjectedFailure):
        _run(spark, raw, layout, fail_before_manifest=True)
    audit = fold_audit(spark.read.parquet(layout.audit_log))
    assert {r["status"] for r in audit.collect()} == {"FAILED"}
    assert D.read_control(spark, layout.manifest, D.PROCESSED_FILES_SCHEMA).count() == 0


def test_every_failure_of_a_run_is_recorded(spark, raw, layout):
    runs = spark.createDataFrame([("r", "daily", "p", "c")], "run_id string, dag_id string, raw_path string, curated_path string")
    for status, minute in [("RUNNING", 0), ("FAILED", 1), ("FAILED", 1), ("RUNNING", 2), ("FAILED", 3)]:
        D._audit(spark, layout, runs, status, CLOCK + dt.timedelta(minutes=minute))
    log = spark.read.parquet(layout.audit_log)
    assert sorted(r["status"] for r in log.collect()) == ["FAILED", "FAILED", "RUNNING"]
    assert fold_audit(log).first()["status"] == "FAILED"


def test_retry_after_failure_repeats_no_record(spark, raw, layout):
    with pytest.raises(D.InjectedFailure):
        _run(spark, raw, layout, fail_before_manifest=True)
    first = sorted(D.read_curated(spark, layout).collect())
    _run(spark, raw, layout)
    assert sorted(D.read_curated(spark, layout).collect()) == first
    for path, keys in [
        (layout.quality_results, ["run_id", "check_name"]),
        (layout.run_stats, ["run_id"]),
        (layout.manifest, ["raw_file"]),
        (layout.audit_log, ["run_id", "status"]),
    ]:
        df = spark.read.parquet(path)
        assert df.count() == df.select(*keys).distinct().count(), path
    audit = fold_audit(spark.read.parquet(layout.audit_log))
    assert {r["status"] for r in audit.collect()} == {"SUCCESS"}


def test_two_files_for_one_date_are_both_kept(spark, raw, layout):
    _run(spark, raw, layout)
    cur = D.read_curated(spark, layout).where(F.col("batch_dt") == dt.date(2025, 3, 8))
    assert _names(cur) == [FILE_A, FILE_B]
    # An id replayed in two files is kept in each file.
    assert cur.where(F.col("event_id") == "a1").count() == 2


def test_rewriting_a_file_replaces_only_its_partition(spark, raw, layout):
    _run(spark, raw, layout)
    before = D.read_curated(spark, layout).where(F.col("raw_file") != FILE_A).collect()
    files = spark.createDataFrame([(FILE_A, dt.date(2025, 3, 8))], "raw_file string, batch_dt date")
    D.run_pipeline(spark, raw.where(F.col("event_id") == "a1"), files, layout, "run-3", "daily", D.StepClock(CLOCK))
    after = D.read_curated(spark, layout)
    assert sorted(after.where(F.col("raw_file") != FILE_A).collect()) == sorted(before)
    assert after.where(F.col("raw_file") == FILE_A).count() == 1


def test_an_empty_file_fails_its_drop_rate_check(spark, raw, layout):
    files = spark.createDataFrame([("events_2025-03-11_empty.jsonl", None)], "raw_file string, batch_dt date")
    cur = D.run_pipeline(spark, raw, files, layout, "run-4", "daily", D.StepClock(CLOCK))
    assert cur.count() == 0
    row = spark.read.parquet(layout.quality_results).where(F.col("check_name") == "drop_rate_guardrail").first()
    assert (row["passed"], row["details"]) == (False, "input_rows=0 (unexpected)")


def test_start_without_finish_stays_running(spark):
    log = spark.createDataFrame(
        [("r1", "daily", "RUNNING", CLOCK, "data/raw/x.jsonl", "warehouse/curated/dt=2025-03-10", "started"),
         ("r2", "daily", "SUCCESS", CLOCK, None, None, "success")],
        D.AUDIT_LOG_SCHEMA,
    )
    rows = fold_audit(log).collect()
    assert len(rows) == 1
    assert (rows[0]["status"], rows[0]["notes"], rows[0]["finished_at"]) == ("RUNNING", "started", None)


def test_bad_batch_date_is_rejected_before_any_write():
    with pytest.raises(ValueError):
        D.parse_batch_date("2025-02-30")


def test_add_to_manifest_keeps_first_entries_and_is_idempotent(spark):
    from eventcurate.operators.runs import add_to_manifest

    manifest = spark.createDataFrame([(FILE_A, dt.date(2025, 3, 8), "old", CLOCK)], D.PROCESSED_FILES_SCHEMA)
    entries = spark.createDataFrame(
        [(FILE_A, dt.date(2025, 3, 8), "new", CLOCK), (FILE_B, dt.date(2025, 3, 8), "new", CLOCK),
         (FILE_B, dt.date(2025, 3, 8), "newer", CLOCK)],
        D.PROCESSED_FILES_SCHEMA,
    )
    once = add_to_manifest(manifest, entries)
    twice = add_to_manifest(once, entries)
    rows = {r["raw_file"]: r["run_id"] for r in twice.collect()}
    assert twice.count() == 2 and rows[FILE_A] == "old" and rows[FILE_B] in ("new", "newer")


def test_audit_finish_closes_only_started_runs(spark):
    from eventcurate.operators.runs import audit_finish, audit_records

    runs = spark.createDataFrame([("r1", "daily", "data/raw/a.jsonl", "warehouse/curated/dt=2025-03-08")],
                                 "run_id string, dag_id string, raw_path string, curated_path string")
    ghost = spark.createDataFrame([("r9", "daily", None, None)],
                                  "run_id string, dag_id string, raw_path string, curated_path string")
    log = (audit_records(runs, "RUNNING", CLOCK)
           .unionByName(audit_finish(runs, False, CLOCK + dt.timedelta(minutes=1)))
           .unionByName(audit_finish(ghost, True, CLOCK)))
    rows = fold_audit(log).collect()
    assert [(r["run_id"], r["status"], r["notes"]) for r in rows] == [("r1", "FAILED", "failed")]
    assert rows[0]["finished_at"] == CLOCK + dt.timedelta(minutes=1)


def test_parse_date_reads_the_field_not_the_time(spark):
    from eventcurate.operators.curate import parse_date

    df = spark.createDataFrame([("2025-03-08", "2025-03-09T01:00:00Z"), ("2025-02-30", None)], "dt string, ts string")
    got = [r["event_dt"] for r in parse_date(df).collect()]
    assert got == [dt.date(2025, 3, 8), None]
    assert "dt" not in parse_date(df).columns


def test_a_retry_under_the_next_date_counts_a_file_once(spark, raw, layout):
    def attempt(day, fail):
        files = spark.createDataFrame([(FILE_A, day)], "raw_file string, batch_dt date")
        rows = raw.where(F.col("raw_file") == FILE_A)
        return D.run_pipeline(spark, rows, files, layout, "run-9", "daily", D.StepClock(CLOCK), fail_before_manifest=fail)

    with pytest.raises(D.InjectedFailure):
        attempt(dt.date(2025, 3, 8), True)
    once = D.read_curated(spark, layout).count()
    assert once > 0
    assert attempt(dt.date(2025, 3, 9), False).count() == once
    kept = D.read_curated(spark, layout)
    assert kept.count() == once and {r["batch_dt"] for r in kept.collect()} == {dt.date(2025, 3, 9)}
    assert D.read_metrics(spark, layout).agg(F.sum("cnt")).first()[0] == once
    published = spark.read.parquet(layout.serving_metrics).agg(F.sum("cnt")).first()[0]
    assert published == kept.where("event_dt is not null and event_type is not null").count()


def test_a_rewrite_without_keyed_rows_leaves_none_behind(spark, raw, layout):
    files = spark.createDataFrame([(FILE_A, dt.date(2025, 3, 8))], "raw_file string, batch_dt date")
    rows = raw.where(F.col("raw_file") == FILE_A)
    run = lambda df, name: D.run_pipeline(spark, df, files, layout, name, "daily", D.StepClock(CLOCK))
    assert run(rows, "run-1").count() > 0
    assert run(rows.withColumn("event_id", F.lit(None).cast("string")), "run-2").count() == 0
    assert D.read_curated(spark, layout).count() == 0 and D.read_metrics(spark, layout).count() == 0


def test_reading_back_scans_only_the_dates_of_the_run(spark, raw, layout):
    _run(spark, raw, layout)
    files = spark.createDataFrame([(FILE_A, dt.date(2025, 3, 8))], "raw_file string, batch_dt date")
    plan = D.of_files(D.read_curated(spark, layout), files, [dt.date(2025, 3, 8)])._jdf.queryExecution().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "batch_dt" in filters.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_finding_rows_of_files_shuffles_none_of_them(spark, raw):
    files = spark.createDataFrame([(FILE_A,)], "raw_file string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = D.of_files(raw.withColumn("batch_dt", F.lit(dt.date(2025, 3, 8))), files, [dt.date(2025, 3, 8)])
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_events_are_shuffled_once_to_be_curated_and_written(spark, raw, layout, monkeypatch):
    written, replace = {}, D.replace_files

    def note(df, files, path, *args, **options):
        written[path] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") + options.get("spread", True)
        replace(df, files, path, *args, **options)

    monkeypatch.setattr(D, "replace_files", note)
    _run(spark, raw, layout)
    assert written[layout.curated] == 1
