"""Approximate aggregates against exact values, and defect injection on raw events."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventcurate.operators.curate import curate
from eventcurate.operators.metrics import ingest_lag_seconds
from eventcurate.plans import checks
from eventcurate.plans.common import raw_events


def test_approx_daily_active_users_within_bounds(spark, root):
    approx = {r["event_dt"]: (r["events"], r["users"]) for r in checks.approx_daily_active_users(spark, root).collect()}
    cur = curate(raw_events(spark, root)).where(F.col("event_dt").isNotNull())
    exact = {r["event_dt"]: (r["events"], r["users"]) for r in
             cur.groupBy("event_dt").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    errors = []
    for day, (events, users) in exact.items():
        assert approx[day][0] == events
        errors.append(abs(approx[day][1] - users) / max(users, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_duplicate_estimate_within_two_percent(spark, root):
    approx = {r["raw_file"]: r for r in checks.approx_duplicate_estimate(spark, root).collect()}
    exact = {r["raw_file"]: r for r in raw_events(spark, root).groupBy("raw_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("ids")).collect()}
    assert approx.keys() == exact.keys()
    for f, e in exact.items():
        a = approx[f]
        assert a["rows"] == e["rows"]
        assert abs(a["distinct_ids"] - e["ids"]) <= 0.02 * e["ids"]
        assert a["est_duplicates"] == a["rows"] - a["distinct_ids"]


def test_approx_lag_quantiles_within_one_percent_of_rank(spark, root):
    got = {r["ts_date"]: r for r in checks.approx_ingest_lag_quantiles(spark, root).collect()}
    lags = ingest_lag_seconds(curate(raw_events(spark, root)))
    by_day: dict = {}
    for r in lags.collect():
        by_day.setdefault(r["ts_date"], []).append(r["lag_s"])
    assert got.keys() == by_day.keys()
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["events"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[day][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (day, col)


def test_inject_defects_changes_only_the_two_fields_at_their_rates(spark, root):
    from collections import Counter

    raw = raw_events(spark, root)
    out = checks.inject_defects(spark, root, seed=3)
    n = raw.count()
    assert out.count() == n
    keep = [c for c in raw.columns if c not in ("user_id", "event_type")]
    assert Counter(map(tuple, out.select(*keep).collect())) == Counter(map(tuple, raw.select(*keep).collect()))
    nulled = out.where(F.col("user_id").isNull()).count() - raw.where(F.col("user_id").isNull()).count()
    unknown = out.where(F.col("event_type") == "UNKNOWN").count() - raw.where(F.col("event_type") == "UNKNOWN").count()
    for k, p in ((nulled, 0.003), (unknown, 0.002)):
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = checks.inject_defects(spark, root, seed=3)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, out.collect()))
