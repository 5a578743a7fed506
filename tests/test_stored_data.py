"""What the jobs leave in storage: partitions, run records, quarantined lines and erased accounts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventcurate.operators.curate import curate
from eventcurate.operators.repair import repair_events
from eventcurate.plans import daily as D
from eventcurate.plans import jobs
from eventcurate.schemas import RAW_COLUMNS
from eventcurate.sinks import parquet, records
from eventcurate.sinks.parquet import replace_files, write_partitioned

SCHEMA = ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS)
FILES = [f"events_2025-03-0{d}_x.jsonl" for d in (1, 2, 3)]
CLOCK = dt.datetime(2025, 5, 1)


def _event(event_id, file, user=1, kind="view", session=None):
    """A made-up event of the first of March."""
    at = "2025-03-01T10:00:00Z"
    return (event_id, at, "2025-03-01", user, session or f"{user}-1", kind, "python", "web", "US", at, file)


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs if f[0] not in "._"}


def test_replacing_a_file_leaves_nothing_of_it_elsewhere(spark, tmp_path):
    target = str(tmp_path / "data")
    rows = lambda *r: spark.createDataFrame(r, "v int, day string, raw_file string")
    write_partitioned(rows((1, "a", "x: 1%"), (2, "a", "y"), (3, "b", "x: 1%"), (4, "a", "z")), target, ["day", "raw_file"])
    before = _files(target)
    replace_files(rows((5, "c", "x: 1%")), spark.createDataFrame([("x: 1%",), ("z",)], "raw_file string"), target, ["day", "raw_file"])
    # A plain read, as any other program would do it.
    assert sorted(tuple(r) for r in spark.read.parquet(target).select("v", "day", "raw_file").collect()) == [(2, "a", "y"), (5, "c", "x: 1%")]
    after = _files(target)
    assert {p for p, t in before.items() if after.get(p) == t} == {p for p in before if "raw_file=y" in p}


def test_a_partition_is_emptied_by_a_single_task(spark, tmp_path):
    folder = str(tmp_path / "part")
    spark.range(3).write.parquet(folder)
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    parquet._clear(spark, set(_files(folder)), spark.range(0).schema, "parquet")
    jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup(None)) - before]
    assert sum(tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds) == 1
    assert spark.read.parquet(folder).count() == 0


def test_a_file_without_events_keeps_no_older_ones(spark, tmp_path):
    layout = D.Layout(str(tmp_path / "w"))
    run = lambda raw, run_id: D.reprocess(spark, raw, layout, run_id, "test")
    run(spark.createDataFrame([_event("a", FILES[0]), _event("b", FILES[1])], SCHEMA), "r1")
    run(spark.createDataFrame([_event(None, FILES[0])], SCHEMA), "r2")
    assert [r["event_id"] for r in spark.read.parquet(layout.curated).collect()] == ["b"]
    assert spark.read.parquet(layout.metrics).agg(F.sum("cnt")).first()[0] == 1
    assert spark.read.parquet(layout.serving_metrics).agg(F.sum("cnt")).first()[0] == 1


def test_a_backfill_takes_only_its_dates(spark, tmp_path):
    layout = D.Layout(str(tmp_path / "w"))
    raw = spark.createDataFrame([_event("a", f) for f in FILES], SCHEMA)
    assert D.reprocess(spark, raw, layout, "r1", "test", dt.date(2025, 3, 2), dt.date(2025, 3, 2)).count() == 1
    assert [r["raw_file"] for r in spark.read.parquet(layout.manifest).collect()] == [FILES[1]]


class _StandIn:
    """Tables of a database that loses the connection before the table named in ``fails``."""

    def __init__(self, root, fails=None):
        self.folder, self.fails = records.Folder(str(root)), fails

    def read(self, spark, table):
        return self.folder.read(spark, table)

    def append(self, rows, table):
        if table == self.fails:
            raise ConnectionError(table)
        self.folder.append(rows, table)


def test_run_records_are_published_once_and_the_manifest_last(spark, tmp_path):
    layout = D.Layout(str(tmp_path / "w"))
    D.reprocess(spark, spark.createDataFrame([_event("a", f) for f in FILES], SCHEMA), layout, "r1", "test")
    with pytest.raises(ConnectionError):
        D.publish_run_records(spark, layout, _StandIn(tmp_path / "db", fails="run_stats"))
    target = _StandIn(tmp_path / "db")
    assert target.read(spark, "processed_files") is None
    for _ in range(2):
        D.publish_run_records(spark, layout, target)
    assert [target.read(spark, t).count() for t in records.RECORD_TABLES] == [15, 3, 3]


def test_unreadable_lines_are_quarantined_and_count_as_input(spark, tmp_path):
    layout = D.Layout(str(tmp_path / "w"))
    good, name = '{"event_id": "a", "user_id": 5}', FILES[0]
    # Deliberately broken lines, made up for the test.
    bad = [good + " x", good + "} x", good + "] x", good + good, "[" + good + "]", "{'event_id': 'a'}", "5", " ", good[:-1]]
    lines = [(name, n, line) for n, line in enumerate([good, "", f" {good}\t", *bad])]
    curated = D.curate_text(spark, spark.createDataFrame(lines, "raw_file string, line_no long, line string"), layout, "r1", "test")
    assert [(r["event_id"], r["user_id"]) for r in curated.collect()] == [("a", 5)]
    held = spark.read.parquet(layout.quarantine).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"], r["raw_file"]) for r in held] == [(n + 3, line, name) for n, line in enumerate(bad)]
    assert spark.read.parquet(layout.run_stats).first()["input_rows"] == 2 + len(bad)


def test_repairing_twice_changes_nothing(spark):
    rows = [_event("a", FILES[0], None, "​ View ", "12-3"), _event("b", FILES[0], None, "likes", "12-x"), _event("c", FILES[0])]
    once = repair_events(curate(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r["event_id"], r["user_id"], r["event_type"], r["valid"]) for r in once.collect()) == [
        ("a", 12, "view", True), ("b", None, "likes", False), ("c", 1, "view", True)]
    assert sorted(map(str, repair_events(once).collect())) == sorted(map(str, once.collect()))


def test_writing_one_file_again_reads_only_its_rows(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([_event("a", FILES[0]), _event("b", FILES[1]), _event("c", FILES[2])], SCHEMA)
    raw.select(*RAW_COLUMNS).write.parquet(str(tmp_path / "raw_events.parquet"))
    read = []
    monkeypatch.setattr(jobs, "curate", lambda rows: (read.append(rows.count()), curate(rows))[1])
    assert jobs.write_curated(spark, str(tmp_path)).count() == 3
    assert read == [3, 1]
