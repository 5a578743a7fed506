"""Jobs beside the daily one: raw text files, run records for the serving database, erasure and repair.

Each runs over the tables under ``root`` into a fresh workspace below the
session's shared folder and returns what was written, read back.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcurate.operators.curate import curate
from eventcurate.operators.pseudonyms import pseudonymous_events
from eventcurate.operators.repair import repair_events
from eventcurate.plans import daily as D
from eventcurate.plans.common import (
    CURATED_ROWS_SQL,
    DEFAULT_CLOCK,
    DEFAULT_DAG_ID,
    DEFAULT_RUN_ID,
    batch_sql,
    iso_sql,
    raw_events,
    run_folder,
    ymd_sql,
)
from eventcurate.plans.control import PARSE_EVENT_LINES_SQL
from eventcurate.schemas import ALLOWED_EVENT_TYPES, EVENT_SCHEMA
from eventcurate.sinks.jsonl import write_jsonl
from eventcurate.sinks.parquet import replace_files
from eventcurate.sinks.records import Database, Folder
from eventcurate.sources.tables import load

_RAW_FILES_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("raw_file", T.StringType())])
_TYPES_SQL = ", ".join(f"'{t}'" for t in ALLOWED_EVENT_TYPES)


def _workspace(spark: SparkSession, root: str, name: str) -> D.Layout:
    """A layout of its own that starts with the current manifest."""
    layout = D.Layout(run_folder(spark, name))
    load(spark, root, "processed_files").write.parquet(layout.manifest)
    return layout


def publish_run_records(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, database: Database | None = None) -> DataFrame:
    """The serving tables' records of each newly processed file, after publishing them twice.

    The daily job runs over the files that the manifest does not name; then its
    check results, statistics and manifest entries go to ``database``, or to
    Parquet tables without one, which already hold the manifest.
    """
    layout = _workspace(spark, root, "publish_records")
    raw = raw_events(spark, root)
    pending = D.pending_from_names(raw, spark.read.parquet(layout.manifest))
    D.run_pipeline(spark, raw, pending, layout, run_id, DEFAULT_DAG_ID, D.StepClock(DEFAULT_CLOCK), DEFAULT_CLOCK.date())
    target = database
    if target is None:
        target = Folder(run_folder(spark, "serving"))
        target.append(load(spark, root, "processed_files"), "processed_files")
    own = F.col("run_id").startswith(run_id + "/")
    for _ in range(2):
        D.publish_run_records(spark, layout, target, own)
    tables = {name: target.read(spark, name) for name in ("quality_results", "run_stats", "processed_files")}
    if tables["run_stats"] is None:
        tables = {name: D.read_control(spark, "", schema) for name, (schema, _) in D.RECORD_TABLES.items()}
    checks = tables["quality_results"].where(own).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("passed")).alias("failed_checks")
    )
    entries = tables["processed_files"].where(own).groupBy("run_id").agg(F.count(F.lit(1)).alias("manifest_entries"))
    return tables["run_stats"].where(own).join(checks, "run_id").join(entries, "run_id").select(
        "run_id", "raw_file", "dt", "input_rows", "curated_rows", "checks", "failed_checks", "manifest_entries"
    )


PUBLISH_RUN_RECORDS_SQL = f"""
SELECT '{DEFAULT_RUN_ID}/' || raw_file AS run_id, raw_file, {batch_sql('raw_file')} AS dt, n AS input_rows, k AS curated_rows, 5 AS checks,
       CAST(u > 0 AS INT) + CAST(i > 0 AS INT) + CAST(b > 0 AS INT) + CAST(n > k + CAST(i > 0 AS INT) AS INT)
       + CAST((n - k) / n * 100 > 5 AS INT) AS failed_checks, 1 AS manifest_entries
FROM (SELECT raw_file, count(*) AS n, count(DISTINCT event_id) AS k, count(*) - count(user_id) AS u, count(*) - count(event_id) AS i,
             count(*) FILTER (WHERE event_type NOT IN ({_TYPES_SQL})) AS b
      FROM raw_events WHERE raw_file NOT IN (SELECT raw_file FROM processed_files) GROUP BY raw_file)
"""


def curate_text_files(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The curated events of every text file that the manifest does not name, with all records of the daily job."""
    layout = _workspace(spark, root, "text_files")
    return D.curate_text(spark, load(spark, root, "event_lines"), layout, run_id, DEFAULT_DAG_ID, D.StepClock(DEFAULT_CLOCK))


CURATE_TEXT_FILES_SQL = f"""
WITH raw_events AS MATERIALIZED (
  SELECT * FROM ({PARSE_EVENT_LINES_SQL}) WHERE raw_file NOT IN (SELECT raw_file FROM processed_files)
), {CURATED_ROWS_SQL}
SELECT * FROM curated
"""


def publish_passing_files(spark: SparkSession, root: str, highest_drop_pct: float = 5.0, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Which new files were published and which held back for losing too many rows, and what is stored of each after two runs."""
    layout = _workspace(spark, root, "guarded")
    raw, clock = raw_events(spark, root), D.StepClock(DEFAULT_CLOCK)
    decided = D.publish_passing(spark, raw, layout, run_id, DEFAULT_DAG_ID, highest_drop_pct, clock)
    D.publish_passing(spark, raw, layout, f"{run_id}-2", DEFAULT_DAG_ID, highest_drop_pct, clock)
    stored = D.read_curated(spark, layout).groupBy("raw_file").agg(F.count(F.lit(1)).alias("published_events"))
    counted = D.read_metrics(spark, layout).groupBy("raw_file").agg(F.sum("cnt").alias("counted_events"))
    return decided.join(stored, "raw_file", "left").join(counted, "raw_file", "left").na.fill(0, ["published_events", "counted_events"])


PUBLISH_PASSING_FILES_SQL = """
SELECT *, CASE WHEN published THEN curated_rows ELSE 0 END AS published_events, CASE WHEN published THEN curated_rows ELSE 0 END AS counted_events
FROM (SELECT raw_file, count(*) AS input_rows, count(DISTINCT event_id) AS curated_rows,
             (count(*) - count(DISTINCT event_id)) / count(*) * 100 AS drop_pct, drop_pct <= 5 AS published
      FROM raw_events WHERE raw_file NOT IN (SELECT raw_file FROM processed_files) GROUP BY raw_file)
"""


def _account():
    """The account of a row as text: its user, or the one that starts its session id."""
    return F.coalesce(F.col("user_id").cast("string"), F.regexp_extract("session_id", r"^(-?[0-9]+)-", 1))


# So many accounts are sent to every task; with more, rows are shuffled to them.
FEW_ACCOUNTS = 1_000_000


def erase_from_files(spark: SparkSession, raw_path: str, layout: D.Layout, accounts: DataFrame, compression: str = "none") -> DataFrame:
    """Erase ``accounts`` (user_id) from raw JSON lines, curated events, daily counts and published counts.

    ``raw_path`` holds one folder ``raw_file=<name>`` for each file, as
    :func:`eventcurate.sinks.jsonl.write_jsonl` writes them.  A row also belongs
    to an account if its user is null and its session id begins with the
    account's number.  Only files with such rows, raw or curated, are written
    again, each under the batch date it had.  A call after a crash completes the
    work, and one more changes nothing.

    ``compression`` is that of the raw files.

    Returns one row for each file with rows to erase: raw_file, erased_rows,
    rows_left and the curated_rows among these.
    """
    named = accounts.where("user_id is not null").select(F.col("user_id").cast("string").alias("account")).distinct()
    few = named.limit(FEW_ACCOUNTS + 1).count() <= FEW_ACCOUNTS
    if few:
        named = F.broadcast(named)
    read_raw = lambda: spark.read.schema(_RAW_FILES_SCHEMA).json(raw_path)
    theirs = lambda rows: rows.select("raw_file", _account().alias("account")).join(named, "account", "left_semi")
    found = theirs(read_raw()).select("raw_file", F.lit(1).alias("raw")).unionByName(
        theirs(D.read_curated(spark, layout)).select("raw_file", F.lit(0).alias("raw"))
    )
    affected = found.groupBy("raw_file").agg(F.sum("raw").alias("erased_rows")).checkpoint(eager=True)
    # As a literal list the names keep all other files from being read.
    names = F.col("raw_file").isin([r["raw_file"] for r in affected.select("raw_file").collect()])
    left = read_raw().where(names).withColumn("account", _account()).join(named, "account", "left_anti").drop("account")
    replace_files(left, affected.where("erased_rows > 0"), raw_path, ["raw_file"], source="json", spread=not few, compression=compression)
    rows = read_raw().where(names)
    stored = D.read_curated(spark, layout).where(names).select("raw_file", "batch_dt").distinct().checkpoint(eager=True)
    D.write_events(spark, D.rows_of(rows, stored), stored, D.batch_dates(stored), layout)
    D.publish_metrics(spark, layout)
    counts = rows.groupBy("raw_file").agg(F.count(F.lit(1)).alias("rows_left"), F.count_distinct("event_id").alias("curated_rows"))
    return affected.where("erased_rows > 0").join(counts, "raw_file", "left").select(
        "raw_file", "erased_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_left", "curated_rows")]
    )


def erase_accounts(spark: SparkSession, root: str, accounts: DataFrame | None = None) -> DataFrame:
    """Erase ``accounts`` (user_id; by default the ten with most events) from copies of all stored events."""
    raw = raw_events(spark, root)
    if accounts is None:
        counted = raw.where("user_id is not null").groupBy("user_id").count()
        accounts = counted.orderBy(F.desc("count"), "user_id").limit(10).select("user_id").checkpoint(eager=True)
    layout, raw_path = D.Layout(run_folder(spark, "erasure")), os.path.join(run_folder(spark, "erasure"), "raw")
    write_jsonl(raw, raw_path, keep_all_null=True, compression="gzip")
    files = D.pending_from_names(raw, None).checkpoint(eager=True)
    D.write_events(spark, raw, files, D.batch_dates(files), layout)
    return erase_from_files(spark, raw_path, layout, accounts, compression="gzip")


ERASE_ACCOUNTS_SQL = """
WITH a AS (SELECT user_id FROM raw_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 10),
m AS (SELECT *, coalesce(coalesce(CAST(user_id AS VARCHAR), regexp_extract(session_id, '^(-?[0-9]+)-', 1))
                         IN (SELECT CAST(user_id AS VARCHAR) FROM a), false) AS gone FROM raw_events)
SELECT raw_file, count(*) FILTER (WHERE gone) AS erased_rows, count(*) FILTER (WHERE NOT gone) AS rows_left,
       count(DISTINCT event_id) FILTER (WHERE NOT gone) AS curated_rows
FROM m GROUP BY raw_file HAVING erased_rows > 0
"""


def write_repaired(events: DataFrame, path: str) -> None:
    """Write :func:`repair_events` of ``events`` in one pass: ``dataset=repaired`` has the valid ones, ``dataset=quarantine`` the rest."""
    part = F.when(F.col("valid"), "repaired").otherwise("quarantine")
    repair_events(events).withColumn("dataset", part).write.partitionBy("dataset").parquet(path)


def repair_curated_events(spark: SparkSession, root: str) -> DataFrame:
    """Curated events with lost users, types, countries and dates restored; invalid ones are set aside."""
    path = run_folder(spark, "repaired")
    write_repaired(curate(raw_events(spark, root)), path)
    return spark.read.parquet(path).select("raw_file", "event_id", "user_id", "event_type", "country", "event_dt", "valid")


REPAIR_CURATED_EVENTS_SQL = rf"""
WITH {CURATED_ROWS_SQL},
r AS (
  SELECT raw_file, event_id,
         coalesce(user_id, try_cast(nullif(regexp_extract(session_id, '^([0-9]+)-[0-9]+$', 1), '') AS BIGINT)) AS user_id,
         CASE WHEN plain IN ({_TYPES_SQL}) THEN plain ELSE event_type END AS event_type,
         CASE WHEN regexp_full_match(country, '[A-Za-z]{{2}}') THEN upper(country) ELSE country END AS country,
         coalesce(CAST(event_ts AS DATE), event_dt) AS event_dt
  FROM (SELECT *, lower(regexp_replace(event_type, '^[\s\p{{Z}}\x{{200B}}]+|[\s\p{{Z}}\x{{200B}}]+$', '', 'g')) AS plain FROM curated)
)
SELECT *, coalesce(user_id IS NOT NULL AND event_dt IS NOT NULL AND event_type IN ({_TYPES_SQL}), false) AS valid FROM r
"""


@cache
def _process_secret() -> bytes:
    return secrets.token_bytes(32)


def export_pseudonymous_events(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Curated events for analysts, written as a dataset of their own with keys in place of accounts and sessions.

    Keep ``secret`` outside the data and pass the same one to every export whose
    keys shall match.  Without one a random secret is used that ends with this
    process, so that nobody can compute the keys afterwards.
    """
    columns = ["raw_file", "event_id", "user_id", "session_id", "event_dt", "event_type", "subreddit", "device", "country"]
    shared = pseudonymous_events(curate(raw_events(spark, root), columns), secret or _process_secret())
    path = run_folder(spark, "pseudonymous_events")
    shared.write.parquet(path)
    return spark.read.schema(shared.schema).parquet(path)
