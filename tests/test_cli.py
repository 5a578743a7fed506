"""The single-file command line."""

from __future__ import annotations

import json
import os

import pytest

from eventcurate.plans import cli
from eventcurate.plans import daily as D
from eventcurate.sinks.records import Database, Folder

NAME = "events_2025-03-08_r1.jsonl"


def _project(root, n):
    """A project folder with one raw file; its events are made up for the test."""
    folder = os.path.join(root, "data", "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, NAME), "w") as out:
        for i in range(n):
            out.write(json.dumps({
                "event_id": f"e{i}", "ts": "2025-03-08T10:00:00.1234567Z", "dt": "2025-03-08", "user_id": i, "session_id": f"{i}-1",
                "event_type": "view", "subreddit": "python", "device": "web", "country": "US", "ingested_at": "2025-03-08T10:05:00Z",
            }) + "\n")


def _args(root, url="", day="2025-03-08"):
    return cli.parse_args(["--project_root", str(root), "--run_id", "r1", "--raw_file", NAME, "--dt", day,
                           "--pg_url", url, "--pg_user", "u", "--pg_password", "made-up"])


def test_the_single_file_job_writes_below_the_project_folder(spark, tmp_path):
    _project(tmp_path, 30)
    curated = cli.run(spark, _args(tmp_path)).collect()
    assert len(curated) == 30 and curated[0]["event_ts"].microsecond == 123456
    assert (tmp_path / "warehouse" / "curated").is_dir()
    layout = D.Layout(str(tmp_path))
    assert spark.read.parquet(layout.manifest).first()["run_id"] == "r1"
    assert spark.read.parquet(layout.quality_results).count() == 5


def test_a_database_url_gets_the_run_records_once(spark, tmp_path, monkeypatch):
    _project(tmp_path, 3)
    # Parquet folders stand in for the tables of the database.
    tables = Folder(str(tmp_path / "db"))
    monkeypatch.setattr(Database, "read", lambda self, spark, table: tables.read(spark, table))
    monkeypatch.setattr(Database, "append", lambda self, rows, table: tables.append(rows, table))
    monkeypatch.setattr("eventcurate.sinks.jdbc.jdbc_replace", lambda df, url, table, props: None)
    for _ in range(2):
        cli.run(spark, _args(tmp_path, "jdbc:postgresql://db/x"))
    assert [tables.read(spark, t).count() for t in ("quality_results", "run_stats", "processed_files")] == [5, 1, 1]


def test_a_bad_date_is_rejected_before_anything_is_read(spark):
    with pytest.raises(ValueError):
        cli.run(spark, _args("/nonexistent", day="2025-13-01"))
