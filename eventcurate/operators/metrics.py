"""Aggregates over curated events: daily counts, active users, sessions, top users.

Counts group on the event's own date (``event_dt``), not on the batch date
of its file, and null groups are kept as their own groups.  All aggregates
are built-in functions, so Spark plans partial aggregation before the
shuffle; a hot user or date only sizes one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.functions.time import batch_date, seconds_between, utc_date


def daily_counts(curated: DataFrame, dims: Sequence[str] = ("event_dt", "event_type"), name: str = "cnt") -> DataFrame:
    """Curated rows per group of ``dims``; the sum of the counts is the row count."""
    return curated.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def daily_counts_by_dims(curated: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Rows and distinct non-null users per group of ``dims``."""
    return curated.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_distinct("user_id").alias("users"),
    )


def daily_active_users(curated: DataFrame) -> DataFrame:
    """Per non-null event date: events, distinct users and sessions, and the top user's share.

    Per-user counts are formed first (one shuffle on (date, user), combined
    map-side), then folded per date; the distinct counts come from those
    groups, so a user holding a tenth of all events adds one row, not a
    tenth of the data, to the second stage.
    """
    dated = curated.where(F.col("event_dt").isNotNull())
    per_user = dated.groupBy("event_dt", "user_id").agg(F.count(F.lit(1)).alias("n"))
    users = per_user.groupBy("event_dt").agg(
        F.sum("n").alias("events"),
        F.count("user_id").alias("users"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("top_events"),
    )
    sessions = dated.select("event_dt", "session_id").distinct().groupBy("event_dt").agg(
        F.count("session_id").alias("sessions")
    )
    joined = users.join(sessions, "event_dt", "left")
    return joined.select(
        "event_dt",
        F.col("events").cast("bigint").alias("events"),
        F.col("users").cast("bigint").alias("users"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        (F.coalesce(F.col("top_events"), F.lit(0)) / F.col("events")).alias("hot_share"),
    )


# Buckets per date for the first stage of the per-date top-k.
TOP_K_BUCKETS = 64


def top_users_daily(curated: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` most active non-null users per event date, with their share of the date.

    Counting happens before ranking, so no window ever sees raw events.  The
    ranking is exact in two stages: first the top ``k`` within each
    (date, user-hash bucket), then the top ``k`` of those at most
    ``k * buckets`` candidates per date.  A date with very many users is thus
    sorted by many tasks instead of one.
    """
    dated = curated.where(F.col("event_dt").isNotNull())
    per_user = dated.groupBy("event_dt", "user_id").agg(F.count(F.lit(1)).alias("events"))
    totals = per_user.groupBy("event_dt").agg(F.sum("events").alias("day_events"))
    order = [F.desc("events"), F.asc("user_id")]
    bucketed = per_user.where(F.col("user_id").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    )
    first = bucketed.withColumn("r", F.row_number().over(Window.partitionBy("event_dt", "bucket").orderBy(*order)))
    candidates = first.where(F.col("r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("event_dt").orderBy(*order))).where(
        F.col("rank") <= k
    )
    return ranked.join(totals, "event_dt").select(
        "event_dt",
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        F.col("events").cast("bigint").alias("events"),
        (F.col("events") / F.col("day_events")).alias("share"),
    )


def session_summary(curated: DataFrame) -> DataFrame:
    """Per non-null session: events, first and last event time, views, clicks, users."""
    return (
        curated.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_if(F.col("event_type") == "view").alias("views"),
            F.count_if(F.col("event_type") == "click").alias("clicks"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def late_events(curated: DataFrame) -> DataFrame:
    """Curated events dated before their file's batch date, per batch date and days late."""
    dated = curated.select(
        batch_date("raw_file").alias("batch_dt"),
        utc_date("event_ts").alias("ts_date"),
        "user_id",
    ).where(F.col("ts_date").isNotNull())
    late = dated.withColumn("days_late", F.datediff("batch_dt", "ts_date").cast("int")).where(
        F.col("days_late") >= 1
    )
    return late.groupBy("batch_dt", "days_late").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def ingest_lag_seconds(curated: DataFrame) -> DataFrame:
    """Seconds from event time to ingestion time with the event's UTC date."""
    return curated.where(F.col("event_ts").isNotNull() & F.col("ingested_ts").isNotNull()).select(
        utc_date("event_ts").alias("ts_date"),
        seconds_between("event_ts", "ingested_ts").alias("lag_s"),
    )


def volume_alerts(counts: DataFrame, days: int = 7, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Daily counts (event_dt, event_type, cnt) against the mean of the ``days`` dates before.

    Every count is also laid on the dates after it, up to the latest date of all,
    so a type that vanished still has a row there, with a count of 0.  The mean
    takes only dates with rows of the type.  ``status`` is "new" without such a
    date, "drop" below ``low`` times the mean, "spike" above ``high`` times, else "ok".
    """
    dated = counts.where(F.col("event_dt").isNotNull() & F.col("event_type").isNotNull())
    last = dated.select(F.max("event_dt")).scalar()
    laid = dated.select("event_dt", "event_type", "cnt", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ago")).select(
        F.date_add("event_dt", F.col("ago")).alias("event_dt"), "event_type", "cnt", "ago"
    )
    own, before = F.when(F.col("ago") == 0, F.col("cnt")), F.when(F.col("ago") > 0, F.col("cnt"))
    out = laid.where(F.col("event_dt") <= last).groupBy("event_dt", "event_type").agg(
        F.coalesce(F.sum(own), F.lit(0)).cast("bigint").alias("cnt"), F.avg(before).alias("baseline")
    )
    status = (
        F.when(F.col("baseline").isNull(), "new").when(F.col("cnt") < low * F.col("baseline"), "drop")
        .when(F.col("cnt") > high * F.col("baseline"), "spike").otherwise("ok")
    )
    return out.withColumn("status", status)


def value_drift(rows: DataFrame, columns: Sequence[str], days: int = 7) -> DataFrame:
    """How far each date's mix of values departs from the ``days`` dates before, per column and value.

    ``rows`` has event_dt and ``columns``; null is a value, rows without a date
    are ignored.  ``drift`` is half the sum of all differences between a value's
    share on the date and before, null without earlier rows.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = rows.where(F.col("event_dt").isNotNull()).select("event_dt", F.inline(cells)).groupBy("event_dt", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    laid = counts.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(days)))).withColumn("event_dt", F.date_add("event_dt", F.col("ago")))
    own, before = (F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)) for c in (F.col("ago") == 0, F.col("ago") > 0))
    both = laid.groupBy("event_dt", "column_name", "value").agg(own.alias("own"), before.alias("before"))
    totals = both.groupBy("event_dt", "column_name").agg(F.sum("own").alias("all_own"), F.sum("before").alias("all_before")).where("all_own > 0")
    share = F.col("own") / F.col("all_own")
    earlier = F.when(F.col("all_before") > 0, F.col("before") / F.col("all_before"))
    shares = both.join(totals, ["event_dt", "column_name"]).select("event_dt", "column_name", "value", share.alias("share"), earlier.alias("baseline_share"))
    drift = shares.groupBy("event_dt", "column_name").agg((F.sum(F.abs(F.col("share") - F.col("baseline_share"))) / 2).alias("drift"))
    return shares.join(drift, ["event_dt", "column_name"]).select("event_dt", "column_name", "value", "share", "baseline_share", "drift")
