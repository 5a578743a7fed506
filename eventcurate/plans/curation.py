"""Table-level curation jobs: parse, filter, deduplicate and count raw events.

Each job reads ``raw_events`` under ``root``; the per-file curated rows are
one aggregate on (raw_file, event_id) and everything downstream is an
aggregate on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcurate.functions.ordering import survivor
from eventcurate.functions.time import iso_instant
from eventcurate.operators import curate as C
from eventcurate.operators import metrics as M
from eventcurate.plans.common import CURATED_ROWS_SQL, batch_sql, iso_sql, raw_events, ymd_sql
from eventcurate.schemas import RAW_COLUMNS
from eventcurate.sources.tables import load


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated events per (event_dt, event_type) over all files: the published daily metric."""
    return M.daily_counts(C.curate(raw_events(spark, root), ["event_dt", "event_type"]))


DAILY_EVENT_COUNTS_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT event_dt, event_type, count(*) AS cnt FROM curated GROUP BY event_dt, event_type
"""


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row typed: dt read as event_dt, plus event_ts and ingested_ts."""
    parsed = C.parse_timestamps(raw_events(spark, root))
    return parsed.select(
        "event_id", "ts", "user_id", "session_id", "event_type", "subreddit", "device", "country",
        "ingested_at", "raw_file", "event_dt", "event_ts", "ingested_ts",
    )


PARSE_TIMESTAMPS_SQL = f"""
SELECT event_id, ts, user_id, session_id, event_type, subreddit, device, country, ingested_at, raw_file,
       {ymd_sql('dt')} AS event_dt, {iso_sql('ts')} AS event_ts, {iso_sql('ingested_at')} AS ingested_ts
FROM raw_events
"""


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a non-null event_id; empty ids and repeats stay."""
    return C.drop_null_keys(raw_events(spark, root)).select(*RAW_COLUMNS)


DROP_NULL_KEYS_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM raw_events WHERE event_id IS NOT NULL"


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per (raw_file, event_id), the earliest-ingested copy."""
    return C.by_whole_files(raw_events(spark, root), C.deduplicate_events).select(*RAW_COLUMNS)


DEDUPLICATE_EVENTS_SQL = f"""
SELECT event_id, ts, dt, user_id, session_id, event_type, subreddit, device, country, ingested_at, raw_file
FROM (SELECT *, row_number() OVER (PARTITION BY raw_file, event_id ORDER BY
        {iso_sql('ingested_at')} NULLS LAST, event_type NULLS LAST, ts NULLS LAST, dt NULLS LAST,
        user_id NULLS LAST, session_id NULLS LAST, subreddit NULLS LAST, device NULLS LAST,
        country NULLS LAST, ingested_at NULLS LAST) AS rn
      FROM raw_events WHERE event_id IS NOT NULL) AS r
WHERE rn = 1
"""

# Global survivor order: earliest ingestion, then file, then type, then the rest.
GLOBAL_ORDER = ["ingested_ts", "raw_file", "event_type", "ts", "dt", "user_id", "session_id", "subreddit",
                "device", "country", "ingested_at"]


def global_dedup(raw: DataFrame) -> DataFrame:
    """One row per event_id over all files, with its copy and file counts.

    One aggregate on event_id computes the survivor (min of the sort struct),
    the number of copies and the number of distinct files together.  The
    distinct-file count is taken from a (event_id, raw_file) pre-aggregate,
    so no group is ever materialised as a list.
    """
    keyed = C.drop_null_keys(raw).withColumn("ingested_ts", iso_instant("ingested_at"))
    per_file = keyed.groupBy("event_id", "raw_file").agg(
        F.count(F.lit(1)).alias("n"),
        survivor(GLOBAL_ORDER).alias("_s"),
    )
    picked = per_file.groupBy("event_id").agg(
        F.min("_s").alias("_s"),
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
    )
    fields = {c: F.col(f"_s._k{GLOBAL_ORDER.index(c)}v").alias(c) for c in RAW_COLUMNS if c != "event_id"}
    return picked.select(
        "event_id", *[fields[c] for c in RAW_COLUMNS if c != "event_id"],
        F.col("copies").cast("bigint").alias("copies"), F.col("files").cast("bigint").alias("files"),
    )


def global_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate across all files: a replayed event keeps one row in the whole history."""
    return global_dedup(raw_events(spark, root))


GLOBAL_DEDUP_EVENTS_SQL = f"""
SELECT event_id, ts, dt, user_id, session_id, event_type, subreddit, device, country, ingested_at, raw_file,
       copies, files
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {iso_sql('ingested_at')} NULLS LAST,
        raw_file NULLS LAST, event_type NULLS LAST, ts NULLS LAST, dt NULLS LAST, user_id NULLS LAST,
        session_id NULLS LAST, subreddit NULLS LAST, device NULLS LAST, country NULLS LAST,
        ingested_at NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY event_id) AS copies
      FROM raw_events WHERE event_id IS NOT NULL) AS r
JOIN (SELECT event_id AS id, count(DISTINCT raw_file) AS files FROM raw_events
      WHERE event_id IS NOT NULL GROUP BY event_id) AS f ON f.id = r.event_id
WHERE rn = 1
"""


def cross_file_replays(spark: SparkSession, root: str) -> DataFrame:
    """Event ids present in two or more files, with their files, rows and types.

    Rows are first counted per (id, file, type), combined map-side, so a hot
    id is one small group per file and type before anything is folded per
    id; the type list of an id is bounded by its distinct types.
    """
    raw = C.drop_null_keys(raw_events(spark, root))
    cells = raw.groupBy("event_id", "raw_file", "event_type").agg(F.count(F.lit(1)).alias("n"))
    per_id = cells.groupBy("event_id").agg(
        F.count_distinct("raw_file").alias("files"),
        F.sum("n").alias("rows"),
        F.min("raw_file").alias("first_file"),
        F.max("raw_file").alias("last_file"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
    )
    return per_id.where(F.col("files") >= 2).select(
        "event_id", F.col("files").cast("bigint").alias("files"), F.col("rows").cast("bigint").alias("rows"),
        "first_file", "last_file", "event_types",
    )


CROSS_FILE_REPLAYS_SQL = """
SELECT event_id, count(DISTINCT raw_file) AS files, count(*) AS rows, min(raw_file) AS first_file,
       max(raw_file) AS last_file,
       coalesce(list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)), []) AS event_types
FROM raw_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT raw_file) >= 2
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and sessions per event date, and the top user's share."""
    return M.daily_active_users(C.curate(raw_events(spark, root), ["event_dt", "user_id", "session_id"]))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {CURATED_ROWS_SQL},
per_user AS (SELECT event_dt, user_id, count(*) AS n FROM curated WHERE event_dt IS NOT NULL GROUP BY 1, 2)
SELECT event_dt, sum(n)::BIGINT AS events, count(user_id) AS users,
       (SELECT count(DISTINCT session_id) FROM curated c WHERE c.event_dt = p.event_dt) AS sessions,
       coalesce(max(n) FILTER (WHERE user_id IS NOT NULL), 0) / sum(n) AS hot_share
FROM per_user p GROUP BY event_dt
"""


def daily_counts_by_device_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily curated counts and users by device, country and event type."""
    dims = ["event_dt", "device", "country", "event_type"]
    return M.daily_counts_by_dims(C.curate(raw_events(spark, root), [*dims, "user_id"]), dims)


DAILY_COUNTS_BY_DEVICE_COUNTRY_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT event_dt, device, country, event_type, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM curated GROUP BY 1, 2, 3, 4
"""


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: curated events, first and last time, views, clicks and users."""
    return M.session_summary(C.curate(raw_events(spark, root), ["session_id", "event_ts", "event_type", "user_id"]))


SESSION_SUMMARY_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT session_id, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(DISTINCT user_id) AS users
FROM curated WHERE session_id IS NOT NULL GROUP BY session_id
"""


def top_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active users per event date and their share of the day."""
    return M.top_users_daily(C.curate(raw_events(spark, root), ["event_dt", "user_id"]), 10)


TOP_USERS_DAILY_SQL = f"""
WITH {CURATED_ROWS_SQL},
per_user AS (SELECT event_dt, user_id, count(*) AS events FROM curated WHERE event_dt IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT event_dt, sum(events) AS day_events FROM per_user GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_dt ORDER BY events DESC, user_id) AS INTEGER) AS rank
           FROM per_user WHERE user_id IS NOT NULL)
SELECT r.event_dt, rank, user_id, events, events / day_events AS share
FROM ranked r JOIN totals t ON r.event_dt = t.event_dt WHERE rank <= 10
"""


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Curated events older than their file's batch date, per batch date and days late."""
    return M.late_events(C.curate(raw_events(spark, root), ["raw_file", "event_ts", "user_id"]))


LATE_EVENTS_SQL = f"""
WITH {CURATED_ROWS_SQL},
d AS (SELECT CASE WHEN regexp_full_match(raw_file, 'events_\\d{{4}}-\\d{{2}}-\\d{{2}}_.*\\.jsonl')
                  THEN try_cast(substr(raw_file, 8, 10) AS DATE) END AS batch_dt,
             CAST(event_ts AS DATE) AS ts_date, user_id FROM curated WHERE event_ts IS NOT NULL)
SELECT batch_dt, CAST(batch_dt - ts_date AS INTEGER) AS days_late, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM d WHERE batch_dt - ts_date >= 1 GROUP BY 1, 2
"""


def dedup_lineitem_pairs(spark: SparkSession, root: str) -> DataFrame:
    """lineitem deduplicated on (l_orderkey, l_linenumber), keeping the earliest-shipped row."""
    lineitem = load(spark, root, "lineitem")
    kept = C.deduplicate(C.drop_null_keys(lineitem, "l_orderkey"), ["l_orderkey", "l_linenumber"], ["l_shipdate"])
    return kept


DEDUP_LINEITEM_PAIRS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate NULLS LAST,
    l_partkey NULLS LAST, l_suppkey NULLS LAST, l_quantity NULLS LAST, l_extendedprice NULLS LAST,
    l_discount NULLS LAST, l_tax NULLS LAST, l_returnflag NULLS LAST, l_linestatus NULLS LAST) AS rn
  FROM lineitem WHERE l_orderkey IS NOT NULL) WHERE rn = 1
"""


def metrics_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Published daily counts against a fresh computation, one row per key of either side."""
    fresh = M.daily_counts(C.curate(raw_events(spark, root), ["event_dt", "event_type"]), ("event_dt", "event_type"), "fresh")
    fresh = fresh.where(F.col("event_dt").isNotNull() & F.col("event_type").isNotNull()).withColumnRenamed(
        "event_dt", "dt"
    )
    published = load(spark, root, "metrics_published").withColumnRenamed("cnt", "published")
    both = published.join(fresh, ["dt", "event_type"], "full_outer")
    return both.select(
        "dt", "event_type", F.col("published").cast("bigint").alias("published"),
        F.col("fresh").cast("bigint").alias("fresh"),
        (F.coalesce(F.col("fresh"), F.lit(0)) - F.coalesce(F.col("published"), F.lit(0))).alias("diff"),
    )


METRICS_RECONCILIATION_SQL = f"""
WITH {CURATED_ROWS_SQL},
fresh AS (SELECT event_dt AS dt, event_type, count(*) AS fresh FROM curated
          WHERE event_dt IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
pub AS (SELECT dt, event_type, cnt AS published FROM metrics_published)
SELECT coalesce(p.dt, f.dt) AS dt, coalesce(p.event_type, f.event_type) AS event_type, published, fresh,
       coalesce(fresh, 0) - coalesce(published, 0) AS diff
FROM pub p FULL OUTER JOIN fresh f ON p.dt = f.dt AND p.event_type = f.event_type
"""


def retry_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per file, ids whose copies disagree on event_type, and the type the survivor keeps.

    These are the retried writes for which the choice of survivor changes
    the daily counts.  Copies are first counted per (file, id, type), so the
    type list of an id is bounded by its distinct types, not by its rows.
    """
    raw = raw_events(spark, root)
    per_type = C.drop_null_keys(raw).groupBy("raw_file", "event_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    conflicts = (
        per_type.groupBy("raw_file", "event_id")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count("event_type").alias("types"),
            F.array_sort(F.collect_list("event_type")).alias("event_types"),
        )
        .where(F.col("types") >= 2)
        .drop("types")
    )
    kept = C.deduplicate_events(raw, keep=["event_type"]).select(
        "raw_file", "event_id", F.col("event_type").alias("kept_type")
    )
    return conflicts.join(kept, ["raw_file", "event_id"]).select(
        "raw_file", "event_id", "copies", "event_types", "kept_type"
    )


RETRY_TYPE_CONFLICTS_SQL = f"""
WITH {CURATED_ROWS_SQL},
c AS (SELECT raw_file, event_id, count(*) AS copies,
             list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS event_types
      FROM raw_events WHERE event_id IS NOT NULL GROUP BY raw_file, event_id
      HAVING count(DISTINCT event_type) >= 2)
SELECT c.raw_file, c.event_id, copies, event_types, k.event_type AS kept_type
FROM c JOIN curated k ON k.raw_file = c.raw_file AND k.event_id = c.event_id
"""


def late_event_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, the serving rows its late events change, and by how much.

    A curated event is late for its file's batch date when its own date is
    earlier; such events add to daily counts of dates already published.
    One row per (batch_dt, event_dt, event_type) with late_events = the
    curated rows the batch adds there, so only those serving rows need a
    refresh.  Rows with a null event date or batch date are left out.
    """
    from eventcurate.functions.time import batch_date

    cur = C.curate(raw_events(spark, root), ["raw_file", "event_dt", "event_type"])
    late = cur.withColumn("batch_dt", batch_date("raw_file")).where(F.col("event_dt") < F.col("batch_dt"))
    return late.groupBy("batch_dt", "event_dt", "event_type").agg(F.count(F.lit(1)).alias("late_events"))


LATE_EVENT_BACKFILL_SQL = f"""
WITH {CURATED_ROWS_SQL}
SELECT batch_dt, event_dt, event_type, count(*) AS late_events
FROM (SELECT *, {batch_sql('raw_file')} AS batch_dt FROM curated) AS c
WHERE event_dt < batch_dt
GROUP BY 1, 2, 3
"""
