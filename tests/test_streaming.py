"""Streaming jobs over small made-up raw files, restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from eventcurate.operators import curate as C
from eventcurate.plans.daily import StepClock
from eventcurate.schemas import RAW_COLUMNS

SCHEMA = ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS)


def _row(file, eid, etype="view", ingested="2025-03-08T10:00:00Z", day="2025-03-08", user=1):
    return (eid, f"{day}T09:00:00Z", day, user, f"{user}-1", etype, "python", "web", "US", ingested, file)


WAVE_1 = [
    _row("events_2025-03-08_a.jsonl", "x"),
    _row("events_2025-03-08_a.jsonl", "x", etype="click", ingested="2025-03-08T09:59:00Z"),
    _row("events_2025-03-08_a.jsonl", None, etype=None, user=None),
    _row("events_2025-03-08_b.jsonl", "y", etype="UNKNOWN"),
]
WAVE_2 = [
    _row("events_2025-03-09_c.jsonl", "x", etype="vote", ingested="2025-03-01T00:00:00Z", day="2025-03-01"),
    _row("events_2025-03-09_c.jsonl", "z"),
    _row("events_2025-03-09_c.jsonl", "z"),
]


def _all(spark):
    return spark.createDataFrame(WAVE_1 + WAVE_2, SCHEMA)


def test_large_files_are_curated_like_small_ones(spark, monkeypatch):
    whole = C.by_whole_files(_all(spark), C.curate)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = sorted(map(str, C.curate(_all(spark)).collect()))
    assert sorted(map(str, whole.collect())) == expected
    for rows in (2, 1, 0.5):
        monkeypatch.setattr(C, "ROWS_PER_TASK", rows)
        assert sorted(map(str, C.by_whole_files(_all(spark), C.curate).collect())) == expected


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_TASK", 10)
    assert C.gather_files(_all(spark), 1000).rdd.getNumPartitions() == 100
