"""Command line for the single-file job, with the seven run arguments.

    python -m eventcurate.plans.cli --project_root /opt/project --run_id R \
        --raw_file events_2025-03-08_x.jsonl --dt 2025-03-08 \
        --pg_url jdbc:postgresql://db:5432/dp --pg_user dp --pg_password ...

The raw file is read from ``<project_root>/data/raw``; datasets and control
tables go under ``<project_root>``, curated data to ``warehouse/curated``.  With a
JDBC URL the daily metrics are also republished to the ``daily_metrics`` table of
that database (truncated, not dropped), and the run's check results, statistics
and manifest entry are appended to its control tables, each once however often
the run is repeated; an empty URL skips both.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventcurate.plans import daily as D
from eventcurate.sinks.records import Database
from eventcurate.sources.events import read_events


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="eventcurate.plans.cli", description="Curate one raw event file.")
    p.add_argument("--project_root", required=True)
    p.add_argument("--run_id", required=True)
    p.add_argument("--raw_file", required=True)
    p.add_argument("--dt", required=True, help="batch date, YYYY-MM-DD")
    p.add_argument("--pg_url", "--jdbc_url", dest="jdbc_url", required=True)
    p.add_argument("--pg_user", "--jdbc_user", dest="jdbc_user", required=True)
    p.add_argument("--pg_password", "--jdbc_password", dest="jdbc_password", required=True)
    p.add_argument("--dag_id", default="raw_events_daily")
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    """Run the single-file job; the batch date is validated before anything is read or written."""
    day = D.parse_batch_date(args.dt)
    raw_path = os.path.join(args.project_root, "data", "raw", args.raw_file)
    layout = D.Layout(args.project_root)
    raw = read_events(spark, raw_path)
    files = spark.createDataFrame([(args.raw_file, day)], "raw_file string, batch_dt date")
    curated = D.run_pipeline(
        spark, raw.where(F.col("raw_file") == args.raw_file), files, layout, args.run_id, args.dag_id,
        batch_dt=day, per_file_run_ids=False, audit=False,
    )
    if args.jdbc_url:
        props = {"user": args.jdbc_user, "password": args.jdbc_password}
        D.publish_metrics(spark, layout, {"url": args.jdbc_url, "table": "daily_metrics", "properties": props})
        D.publish_run_records(spark, layout, Database(args.jdbc_url, props), F.col("run_id") == args.run_id)
    return curated


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"eventcurate-transform-{args.run_id}").getOrCreate()
    try:
        run(spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
