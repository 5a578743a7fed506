"""Table-level quality jobs: the default suite, single checks, profiles and
row selections behind failed checks.

All per-file checks of a job come from one two-level aggregate over
``raw_events`` (see :mod:`eventcurate.operators.quality`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcurate.operators import profiles as PR
from eventcurate.operators import quality as Q
from eventcurate.operators.curate import parse_date
from eventcurate.plans.common import (
    CURATED_ROWS_SQL,
    DEFAULT_CLOCK,
    DEFAULT_RUN_ID,
    iso_sql,
    raw_events,
    run_folder,
    ymd_sql,
)
from eventcurate.schemas import ALLOWED_EVENT_TYPES, RAW_COLUMNS
from eventcurate.sinks.control import append_absent
from eventcurate.sources.tables import load

_ALLOWED_LIST_SQL = ", ".join(f"'{v}'" for v in ALLOWED_EVENT_TYPES)
_ALLOWED_TEXT = repr(ALLOWED_EVENT_TYPES).replace("'", "''")


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The five default checks per raw file, on all its rows before filtering."""
    return Q.event_suite(raw_events(spark, root)).select("raw_file", "check_name", "passed", "details")


# Per-file counts shared by the check oracles.
_FILE_COUNTS_SQL = f"""
counts AS (
  SELECT raw_file, count(*) AS n,
         count(*) FILTER (WHERE user_id IS NULL) AS null_users,
         count(*) FILTER (WHERE event_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE event_type NOT IN ({_ALLOWED_LIST_SQL})) AS bad_types,
         count(DISTINCT event_id) AS ids,
         count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS keys
  FROM raw_events GROUP BY raw_file
)"""

_DROP_PCT_SQL = "greatest(n - ids, 0)::DOUBLE / n * 100"

QUALITY_SUITE_SQL = f"""
WITH {_FILE_COUNTS_SQL}
SELECT raw_file, 'non_null_user_id' AS check_name, null_users = 0 AS passed,
       'user_id: null_count=' || null_users AS details FROM counts
UNION ALL
SELECT raw_file, 'non_null_event_id', null_ids = 0, 'event_id: null_count=' || null_ids FROM counts
UNION ALL
SELECT raw_file, 'allowed_event_type', bad_types = 0,
       'event_type: bad_values_count=' || bad_types || ', allowed={_ALLOWED_TEXT}' FROM counts
UNION ALL
SELECT raw_file, 'no_duplicate_event_id', n - keys = 0, 'event_id: duplicate_count=' || (n - keys) FROM counts
UNION ALL
SELECT raw_file, 'drop_rate_guardrail', {_DROP_PCT_SQL} <= 5.0,
       'drop_pct=' || printf('%.2f', {_DROP_PCT_SQL}) || ' (threshold=5.00)' FROM counts
"""


def quality_suite_known_counts(spark: SparkSession, root: str) -> DataFrame:
    """The suite per event date, with the published daily counts as the number of curated rows.

    It finds dates that lost too many events on the way to the published table.
    """
    published = load(spark, root, "metrics_published").groupBy(F.col("dt").alias("event_dt")).agg(F.sum("cnt").alias("curated_rows"))
    found = Q.event_suite_known_counts(parse_date(raw_events(spark, root)), published, "event_dt")
    return found.select("event_dt", "check_name", "passed", "details")


QUALITY_SUITE_KNOWN_COUNTS_SQL = f"""
WITH p AS (SELECT dt AS event_dt, sum(cnt) AS c FROM metrics_published GROUP BY 1),
r AS (SELECT {ymd_sql('dt')} AS event_dt, count(*) AS n, count(*) - count(user_id) AS null_users, count(*) - count(event_id) AS null_ids,
             count(*) FILTER (WHERE event_type NOT IN ('view', 'click', 'vote', 'comment', 'signup')) AS bad_types,
             count(DISTINCT event_id) + CAST(count(*) > count(event_id) AS INT) AS keys
      FROM raw_events GROUP BY 1),
g AS (SELECT coalesce(r.event_dt, p.event_dt) AS event_dt, coalesce(n, 0) AS n, coalesce(null_users, 0) AS null_users,
             coalesce(null_ids, 0) AS null_ids, coalesce(bad_types, 0) AS bad_types, coalesce(keys, 0) AS keys, c,
             greatest(0, n - c) / n * 100 AS pct
      FROM r FULL OUTER JOIN p ON r.event_dt IS NOT DISTINCT FROM p.event_dt)
SELECT event_dt, 'non_null_user_id' AS check_name, null_users = 0 AS passed, 'user_id: null_count=' || null_users AS details FROM g
UNION ALL SELECT event_dt, 'non_null_event_id', null_ids = 0, 'event_id: null_count=' || null_ids FROM g
UNION ALL SELECT event_dt, 'allowed_event_type', bad_types = 0,
                 'event_type: bad_values_count=' || bad_types || ', allowed={_ALLOWED_TEXT}' FROM g
UNION ALL SELECT event_dt, 'no_duplicate_event_id', n = keys, 'event_id: duplicate_count=' || (n - keys) FROM g
UNION ALL SELECT event_dt, 'drop_rate_guardrail', n > 0 AND pct <= 5,
                 CASE WHEN n > 0 THEN 'drop_pct=' || printf('%.2f', pct) || ' (threshold=5.00)' ELSE 'input_rows=0 (unexpected)' END
          FROM g WHERE c IS NOT NULL
"""


def _single(raw: DataFrame, check, keys=("event_id",)) -> DataFrame:
    """One check per raw file with its totals; a check without key counts groups by file alone."""
    by = ["raw_file"]
    keyed = isinstance(check, (Q.NoDuplicates, Q.DropRate))
    totals = Q.profile(raw, [check], list(keys), by) if keyed else Q.flag_totals(raw, [check], by)
    return Q.results(totals, [check], list(keys), by, [c for c in totals.columns if c not in by])


def check_non_null(spark: SparkSession, root: str, column: str = "user_id") -> DataFrame:
    """Non-null check on one column per raw file, with its null count."""
    check = Q.NonNull(column)
    out = _single(raw_events(spark, root), check)
    return out.select("raw_file", F.col(check.metric).alias("null_count"), "passed", "details")


CHECK_NON_NULL_SQL = f"""
WITH {_FILE_COUNTS_SQL}
SELECT raw_file, null_users AS null_count, null_users = 0 AS passed, 'user_id: null_count=' || null_users AS details
FROM counts
"""


def check_allowed_values(spark: SparkSession, root: str, column: str = "event_type", allowed=None) -> DataFrame:
    """Allowed-values check per raw file: exact comparison, nulls pass."""
    check = Q.AllowedValues(column, tuple(allowed or ALLOWED_EVENT_TYPES))
    out = _single(raw_events(spark, root), check)
    return out.select("raw_file", F.col(check.metric).alias("bad_values_count"), "passed", "details")


CHECK_ALLOWED_VALUES_SQL = f"""
WITH {_FILE_COUNTS_SQL}
SELECT raw_file, bad_types AS bad_values_count, bad_types = 0 AS passed,
       'event_type: bad_values_count=' || bad_types || ', allowed={_ALLOWED_TEXT}' AS details
FROM counts
"""


def check_no_duplicates(spark: SparkSession, root: str, key: str = "event_id") -> DataFrame:
    """Duplicate-key check per raw file: rows minus distinct keys, null one value."""
    check = Q.NoDuplicates()
    out = _single(raw_events(spark, root), check, (key,))
    return out.select(
        "raw_file", (F.col("rows") - F.col("distinct_keys")).alias("duplicate_count"), "passed", "details"
    )


CHECK_NO_DUPLICATES_SQL = f"""
WITH {_FILE_COUNTS_SQL}
SELECT raw_file, n - keys AS duplicate_count, n - keys = 0 AS passed, 'event_id: duplicate_count=' || (n - keys) AS details
FROM counts
"""


def check_drop_rate(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Drop-rate check per raw file against ``threshold`` percent."""
    check = Q.DropRate(threshold)
    out = _single(raw_events(spark, root), check)
    return out.select(
        "raw_file",
        F.col("rows").alias("input_rows"),
        "curated_rows",
        Q.drop_pct(F.col("rows"), F.col("curated_rows")).alias("drop_pct"),
        "passed",
        "details",
    )


CHECK_DROP_RATE_SQL = f"""
WITH {_FILE_COUNTS_SQL}
SELECT raw_file, n AS input_rows, ids AS curated_rows, {_DROP_PCT_SQL} AS drop_pct, {_DROP_PCT_SQL} <= 5.0 AS passed,
       'drop_pct=' || printf('%.2f', {_DROP_PCT_SQL}) || ' (threshold=5.00)' AS details
FROM counts
"""


def distinct_keys(spark: SparkSession, root: str, key: str = "event_id") -> DataFrame:
    """Exact distinct key values per raw file, null counting as one value."""
    totals = Q.profile(raw_events(spark, root), [], [key], ["raw_file"])
    return totals.select(
        "raw_file", "rows", F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
    )


DISTINCT_KEYS_SQL = f"""
WITH {_FILE_COUNTS_SQL}
SELECT raw_file, n AS rows, keys AS distinct_keys, n - keys AS duplicates FROM counts
"""


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Input, curated and metric row counts per raw file from one aggregate."""
    stats = PR.file_row_stats(PR.keyed_events(raw_events(spark, root), keep=["dt", "event_type"]))
    return stats.select("raw_file", "input_rows", F.col("curated_rows").cast("bigint").alias("curated_rows"),
                        "metrics_rows")


ROW_COUNTS_SQL = f"""
WITH {CURATED_ROWS_SQL},
{_FILE_COUNTS_SQL},
m AS (SELECT raw_file, count(*) AS metrics_rows FROM (SELECT DISTINCT raw_file, event_dt, event_type FROM curated) GROUP BY 1)
SELECT c.raw_file, n AS input_rows, ids AS curated_rows, coalesce(metrics_rows, 0) AS metrics_rows
FROM counts c LEFT JOIN m ON c.raw_file = m.raw_file
"""


def null_rows(spark: SparkSession, root: str, column: str = "user_id") -> DataFrame:
    """Raw rows where ``column`` is null, the rows behind a failed non-null check."""
    return PR.null_rows(raw_events(spark, root), column).select(*RAW_COLUMNS)


NULL_ROWS_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM raw_events WHERE user_id IS NULL"


def disallowed_rows(spark: SparkSession, root: str, column: str = "event_type", allowed=None) -> DataFrame:
    """Raw rows whose value lies outside the allowed list (exact, nulls not selected)."""
    return PR.disallowed_rows(raw_events(spark, root), column, allowed).select(*RAW_COLUMNS)


DISALLOWED_ROWS_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM raw_events WHERE event_type NOT IN ({_ALLOWED_LIST_SQL})"


def null_profile_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the ten event columns per file, in one pass."""
    return PR.null_profile(raw_events(spark, root))


NULL_PROFILE_BY_FILE_SQL = "\nUNION ALL\n".join(
    f"SELECT raw_file, '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100.0 AS null_pct FROM raw_events GROUP BY raw_file"
    for c in RAW_COLUMNS[:-1]
)


def value_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-domain value counts of event_type, device and country per file."""
    return PR.domain_profile(raw_events(spark, root))


def _domain_sql(column: str, bad: str) -> str:
    return (
        f"SELECT raw_file, '{column}' AS column, count(*) AS rows, count(*) FILTER (WHERE {bad}) AS bad, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, count(DISTINCT CASE WHEN {bad} THEN {column} END) "
        f"AS distinct_bad FROM raw_events GROUP BY raw_file"
    )


VALUE_DOMAIN_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _domain_sql("event_type", f"event_type NOT IN ({_ALLOWED_LIST_SQL})"),
        _domain_sql("device", "device NOT IN ('ios', 'android', 'web')"),
        _domain_sql("country", "NOT regexp_full_match(country, '[A-Z]{2}')"),
    ]
)


def dt_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose date field disagrees with the UTC date of their timestamp."""
    return PR.dt_mismatch_rows(raw_events(spark, root)).select(*RAW_COLUMNS, "event_dt", "ts_date", "gap_days")


DT_MISMATCH_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(RAW_COLUMNS)}, {ymd_sql('dt')} AS event_dt, CAST({iso_sql('ts')} AS DATE) AS ts_date
  FROM raw_events) AS t
  , LATERAL (SELECT CAST(event_dt - ts_date AS INTEGER) AS gap_days)
WHERE event_dt <> ts_date
"""


def invalid_timestamp_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw rows whose time or date text does not parse, with the reasons.

    The rows are written to a quarantine dataset partitioned by ``raw_file``
    and returned as read back from it.
    """
    bad = PR.invalid_time_rows(raw_events(spark, root)).select(*RAW_COLUMNS, "bad_ts", "bad_ingested_at", "bad_dt")
    from eventcurate.sinks.parquet import write_partitioned

    target = run_folder(spark, "quarantine")
    write_partitioned(bad, target, ["raw_file"])
    back = spark.read.schema(bad.schema).parquet(target)
    return back.select(*RAW_COLUMNS, "bad_ts", "bad_ingested_at", "bad_dt")


def _bad_time_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {iso_sql(c)} IS NULL)"


INVALID_TIMESTAMP_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(RAW_COLUMNS)}, {_bad_time_sql('ts')} AS bad_ts, {_bad_time_sql('ingested_at')} AS bad_ingested_at,
         (dt IS NOT NULL AND {ymd_sql('dt')} IS NULL) AS bad_dt
  FROM raw_events) WHERE bad_ts OR bad_ingested_at OR bad_dt
"""


def inject_defects(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """raw_events with seeded null users (0.3%) and UNKNOWN types (0.2%)."""
    return PR.inject_defects(raw_events(spark, root), seed).select(*RAW_COLUMNS)


def quality_results(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    created_at: _dt.datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """The results table after appending each file's five check results, once per run and check.

    Results carry ``<run_id>/<raw_file>`` and a creation time; a retry adds nothing.
    """
    table = run_folder(spark, "quality_results")
    stamped = stamp_results(Q.event_suite(raw_events(spark, root)), run_id, created_at).checkpoint(eager=True)
    for _ in range(2):
        append_absent(spark, table, stamped, ["run_id", "check_name"], unique=True)
    return spark.read.parquet(table).select(*stamped.columns)


def stamp_results(results: DataFrame, run_id: str, created_at: _dt.datetime) -> DataFrame:
    """Check rows in the results-table layout: run_id, check_name, passed, details, created_at."""
    return results.select(
        F.concat(F.lit(run_id + "/"), F.col("raw_file")).alias("run_id"),
        "check_name",
        "passed",
        "details",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


QUALITY_RESULTS_SQL = f"""
SELECT '{DEFAULT_RUN_ID}/' || raw_file AS run_id, check_name, passed, details,
       TIMESTAMP '{DEFAULT_CLOCK.isoformat(sep=' ')}' AS created_at
FROM ({QUALITY_SUITE_SQL}) AS s
"""


def append_control_rows(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    created_at: _dt.datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Append a run's check results to the results history, twice; the second adds nothing.

    The history is copied into a results table in the run's workspace, the
    stamped results are appended where their (run_id, check_name) is absent,
    and the appended table is returned as read back.
    """
    table = run_folder(spark, "check_results")
    history = load(spark, root, "check_history")
    history.write.mode("overwrite").parquet(table)
    new = quality_results(spark, root, run_id, created_at)
    append_absent(spark, table, new, ["run_id", "check_name"])
    append_absent(spark, table, new, ["run_id", "check_name"])
    return spark.read.parquet(table).select("run_id", "check_name", "passed", "details", "created_at")


APPEND_CONTROL_ROWS_SQL = f"""
SELECT run_id, check_name, passed, details, created_at FROM check_history
UNION ALL
SELECT * FROM ({QUALITY_RESULTS_SQL}) AS n
WHERE NOT EXISTS (SELECT 1 FROM check_history h WHERE h.run_id = n.run_id AND h.check_name = n.check_name)
"""


def documents_duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate check on the text column of documents, byte for byte.

    Texts are grouped by their SHA-256 digest instead of by the text itself,
    so the shuffle carries 32 bytes per document rather than the whole text.
    Each digest group also carries the min and max of an independent 64-bit
    hash; the two agree unless two different texts share a digest, and a
    disagreement fails the job instead of returning a wrong count.
    """
    docs = load(spark, root, "documents").select(
        F.unhex(F.sha2(F.col("text"), 256)).alias("text_key"),
        F.xxhash64("text").alias("h"),
    )
    grouped = docs.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("h").alias("h_min"), F.max("h").alias("h_max")
    )
    totals = grouped.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_texts"),
        F.count_if(F.col("h_min") != F.col("h_max")).alias("collisions"),
    )
    dup = F.col("rows") - F.col("distinct_texts")
    return totals.select(
        "rows",
        F.col("distinct_texts").cast("bigint").alias("distinct_texts"),
        dup.alias("duplicate_count"),
        (dup == 0).alias("passed"),
        F.when(F.col("collisions") == 0, F.concat(F.lit("text: duplicate_count="), dup.cast("string"))).otherwise(
            F.raise_error(F.lit("digest collision between different texts"))
        ).alias("details"),
    )


DOCUMENTS_DUPLICATE_CHECK_SQL = """
SELECT count(*) AS rows, count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS distinct_texts,
       count(*) - (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END)) AS duplicate_count,
       count(*) - (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END)) = 0 AS passed,
       'text: duplicate_count=' || (count(*) - (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END))) AS details
FROM documents
"""


def quality_suite_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """The check suite on lineitem with the composite key (l_orderkey, l_linenumber)."""
    checks = [
        Q.NonNull("l_shipdate"),
        Q.AllowedValues("l_returnflag", ("A", "N", "R")),
        Q.NoDuplicates(name="no_duplicate_key"),
        Q.DropRate(5.0),
    ]
    return Q.run_suite(load(spark, root, "lineitem"), checks, ["l_orderkey", "l_linenumber"]).select(
        "check_name", "passed", "details"
    )


QUALITY_SUITE_LINEITEM_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE l_shipdate IS NULL) AS nulls,
         count(*) FILTER (WHERE l_returnflag NOT IN ('A', 'N', 'R')) AS bad,
         (SELECT count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem)) AS keys,
         (SELECT count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem WHERE l_orderkey IS NOT NULL)) AS kept
  FROM lineitem)
SELECT 'non_null_l_shipdate' AS check_name, nulls = 0 AS passed, 'l_shipdate: null_count=' || nulls AS details FROM c
UNION ALL SELECT 'allowed_l_returnflag', bad = 0, 'l_returnflag: bad_values_count=' || bad || ', allowed=[''A'', ''N'', ''R'']' FROM c
UNION ALL SELECT 'no_duplicate_key', n - keys = 0, 'l_orderkey,l_linenumber: duplicate_count=' || (n - keys) FROM c
UNION ALL SELECT 'drop_rate_guardrail', greatest(n - kept, 0)::DOUBLE / n * 100 <= 5.0,
  'drop_pct=' || printf('%.2f', greatest(n - kept, 0)::DOUBLE / n * 100) || ' (threshold=5.00)' FROM c
"""


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: exact curated events and a HyperLogLog++ estimate of distinct users."""
    from eventcurate.operators.curate import curate

    cur = curate(raw_events(spark, root), ["event_dt", "user_id"]).where(F.col("event_dt").isNotNull())
    return cur.groupBy("event_dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", 0.01).alias("users"),
    )


def approx_duplicate_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per file: rows and an estimate of distinct ids, giving an estimated duplicate count."""
    out = raw_events(spark, root).groupBy("raw_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_id", 0.005).alias("distinct_ids"),
    )
    return out.withColumn("est_duplicates", F.col("rows") - F.col("distinct_ids"))


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of ingestion delay per UTC event date."""
    from eventcurate.operators.curate import curate
    from eventcurate.operators.metrics import ingest_lag_seconds

    lags = ingest_lag_seconds(curate(raw_events(spark, root), ["event_ts", "ingested_ts"]))
    q = lags.groupBy("ts_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag_s", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return q.select(
        "ts_date", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
