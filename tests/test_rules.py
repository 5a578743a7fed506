"""Semantics of parsing, curation and checks on small rows built here.

The JSON lines below are made up for the tests, including the deliberately
malformed ones.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventcurate.operators import curate as C
from eventcurate.operators import metrics as M
from eventcurate.operators import quality as Q
from eventcurate.schemas import RAW_COLUMNS
from eventcurate.sources.events import read_events

# Made-up raw file: a retried id, a null user, bad text, an empty id, a missing id,
# a blank line and a line that is not JSON.
EDGE_LINES = [
    '{"event_id":"a","ts":"2025-01-01T10:00:00Z","dt":"2025-01-01","user_id":1,"event_type":"view","ingested_at":"2025-01-01T10:01:00Z"}',
    '{"event_id":"a","ts":"2025-01-01T10:00:00Z","dt":"2025-01-01","user_id":1,"event_type":"click","ingested_at":"2025-01-01T10:02:00Z"}',
    '{"event_id":"b","ts":"2024-12-31T23:59:00Z","dt":"2024-12-31","user_id":null,"event_type":"UNKNOWN"}',
    '{"event_id":"c","ts":"nope","dt":"2025-13-45","user_id":"x","event_type":null}',
    '{"event_id":"","ts":"2025-01-01T11:00:00Z","dt":"2025-01-01","user_id":2,"event_type":"View","extra":1}',
    '{"ts":"2025-01-01T12:00:00Z","dt":"2025-01-01","user_id":3,"event_type":"vote"}',
    "",
    "not json",
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    path = os.path.join(folder, "events_2025-01-01_edge.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(EDGE_LINES) + "\n")
    return read_events(spark, path).cache()


def suite_rows(df, by=()):
    return {r["check_name"]: (r["passed"], r["details"]) for r in Q.event_suite(df, by=list(by)).collect()}


def test_reader_keeps_malformed_lines_and_skips_blank(edge_raw):
    assert edge_raw.count() == 7
    assert edge_raw.columns == RAW_COLUMNS
    assert edge_raw.where(F.col("raw_file") != "events_2025-01-01_edge.jsonl").count() == 0


def test_all_checks_fail_on_edge_file(edge_raw):
    got = suite_rows(edge_raw)
    assert got == {
        "non_null_user_id": (False, "user_id: null_count=3"),
        "non_null_event_id": (False, "event_id: null_count=2"),
        "allowed_event_type": (
            False,
            "event_type: bad_values_count=2, allowed=['view', 'click', 'vote', 'comment', 'signup']",
        ),
        "no_duplicate_event_id": (False, "event_id: duplicate_count=2"),
        "drop_rate_guardrail": (False, "drop_pct=42.86 (threshold=5.00)"),
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_curation_keeps_earliest_copy_and_never_raises(spark, edge_raw, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cur = C.curate(edge_raw)
        rows = {(r["event_dt"], r["event_type"], r["cnt"]) for r in M.daily_counts(cur).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert cur.count() == 4
    assert rows == {
        (dt.date(2024, 12, 31), "UNKNOWN", 1),
        (dt.date(2025, 1, 1), "view", 1),
        (dt.date(2025, 1, 1), "View", 1),
        (None, None, 1),
    }


def test_timestamp_parsing_is_strict_and_applies_offsets(spark):
    from eventcurate.functions.time import iso_instant, utc_date, ymd_date

    texts = [
        ("2025-03-09T12:00:00+02:00", dt.datetime(2025, 3, 9, 10, 0)),
        ("2025-03-09T12:00:00.25Z", dt.datetime(2025, 3, 9, 12, 0, 0, 250000)),
        ("2025-03-09T23:30:00-02:00", dt.datetime(2025, 3, 10, 1, 30)),
        ("2025-02-30T10:00:00Z", None),
        ("2025-03-09T12:00:00", None),
        ("nope", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(iso_instant("s")).collect()]
    assert got == [want for _, want in texts]
    days = df.select(utc_date(iso_instant("s"))).collect()
    assert days[2][0] == dt.date(2025, 3, 10)
    dates = spark.createDataFrame([("2025-03-09",), ("2025-3-9",), ("2025-02-30",), ("03/04/2025",), ("",)], "s string")
    assert [r[0] for r in dates.select(ymd_date("s")).collect()] == [dt.date(2025, 3, 9), None, None, None, None]


@pytest.mark.parametrize(
    "n_in,n_out,threshold,passed,details",
    [
        (100, 95, 5.0, True, "drop_pct=5.00 (threshold=5.00)"),
        (100, 94, 5.0, False, "drop_pct=6.00 (threshold=5.00)"),
        (100000, 94999, 5.0, False, "drop_pct=5.00 (threshold=5.00)"),
        (100, 93, 7.0, False, "drop_pct=7.00 (threshold=7.00)"),
        (100, 120, 5.0, True, "drop_pct=0.00 (threshold=5.00)"),
        (100, 0, 5.0, False, "drop_pct=100.00 (threshold=5.00)"),
        (0, 0, 5.0, False, "input_rows=0 (unexpected)"),
    ],
)
def test_drop_rate_boundaries(spark, n_in, n_out, threshold, passed, details):
    df = spark.createDataFrame([(n_in, n_out)], "rows bigint, curated_rows bigint")
    pct = Q.drop_pct(F.col("rows"), F.col("curated_rows"))
    row = df.select(
        Q.drop_rate_passed(F.col("rows"), pct, threshold).alias("p"), Q.drop_rate_details(pct, threshold).alias("d")
    ).first()
    assert (row["p"], row["d"]) == (passed, details)


def test_empty_input_passes_counts_and_fails_drop_rate(spark):
    empty = spark.createDataFrame([], "event_id string, user_id bigint, event_type string")
    got = suite_rows(empty)
    assert got["non_null_user_id"] == (True, "user_id: null_count=0")
    assert got["no_duplicate_event_id"] == (True, "event_id: duplicate_count=0")
    assert got["drop_rate_guardrail"] == (False, "input_rows=0 (unexpected)")


def test_two_clean_rows_pass_every_check(spark):
    df = spark.createDataFrame([("e1", "view", 1), ("e2", "click", 2)], "event_id string, event_type string, user_id bigint")
    got = suite_rows(df)
    assert all(p for p, _ in got.values())
    assert got["drop_rate_guardrail"] == (True, "drop_pct=0.00 (threshold=5.00)")


def test_null_keys_count_as_one_value_and_nulls_pass_allowed_values(spark):
    df = spark.createDataFrame(
        [(None, None, 1), (None, None, 2), (None, "view", 3), ("x", "view ", 4), ("x", "view", 5)],
        "event_id string, event_type string, user_id bigint",
    )
    got = suite_rows(df)
    assert got["no_duplicate_event_id"] == (False, "event_id: duplicate_count=3")
    assert got["allowed_event_type"][1].startswith("event_type: bad_values_count=1,")


def test_composite_key_suite(spark):
    df = spark.createDataFrame([(1, 1, "A"), (1, 1, "A"), (1, 2, "N"), (None, 1, "X")], "k1 bigint, k2 int, f string")
    checks = [Q.AllowedValues("f", ("A", "N", "R")), Q.NoDuplicates(name="no_duplicate_key"), Q.DropRate()]
    got = {r["check_name"]: r["details"] for r in Q.run_suite(df, checks, ["k1", "k2"]).collect()}
    assert got["no_duplicate_key"] == "k1,k2: duplicate_count=1"
    assert got["allowed_f"] == "f: bad_values_count=1, allowed=['A', 'N', 'R']"
    assert got["drop_rate_guardrail"] == "drop_pct=50.00 (threshold=5.00)"


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, root):
    raw = spark.read.parquet(os.path.join(root, "raw_events.parquet"))
    once = C.deduplicate_events(raw)
    twice = C.deduplicate_events(once)
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    assert a == sorted(C.deduplicate_events(raw.repartition(3)).collect())
    assert a == sorted(C.deduplicate_events(raw.repartition(17, "event_type")).collect())


def test_daily_counts_sum_to_curated_rows(spark, root):
    raw = spark.read.parquet(os.path.join(root, "raw_events.parquet"))
    cur = C.curate(raw)
    total = M.daily_counts(cur).agg(F.sum("cnt")).first()[0]
    assert total == cur.count()


def test_dedup_matches_brute_force_on_small_rows(spark):
    rows = [
        ("f1", "a", "2025-01-01T00:00:02Z", "view"),
        ("f1", "a", "2025-01-01T00:00:01Z", "click"),
        ("f1", "a", None, "vote"),
        ("f1", "b", None, "vote"),
        ("f1", "b", None, None),
        ("f2", "a", "2025-01-01T00:00:05Z", "view"),
        ("f2", "c", "bad", "view"),
        ("f2", "c", "2025-01-01T00:00:09Z", "zzz"),
    ]
    df = spark.createDataFrame(rows, "raw_file string, event_id string, ingested_at string, event_type string")
    from eventcurate.functions.time import iso_instant

    keyed = df.withColumn("ingested_ts", iso_instant("ingested_at"))
    got = {(r.raw_file, r.event_id): r.event_type for r in C.deduplicate(keyed, ["raw_file", "event_id"], ["ingested_ts", "event_type"]).collect()}
    assert got == {("f1", "a"): "click", ("f1", "b"): "vote", ("f2", "a"): "view", ("f2", "c"): "zzz"}


def test_two_stage_top_k_equals_a_single_ranking(spark):
    from pyspark.sql import Window

    rows = [(dt.date(2025, 1, 1 + d % 3), u % 97, "e") for d in range(3) for u in range(2000) for _ in range(1 + (u * 7) % 13)]
    cur = spark.createDataFrame(rows, "event_dt date, user_id bigint, event_type string")
    got = sorted(M.top_users_daily(cur, 5, buckets=4).collect())
    per_user = cur.groupBy("event_dt", "user_id").count()
    w = Window.partitionBy("event_dt").orderBy(F.desc("count"), F.asc("user_id"))
    want = per_user.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
    assert [(r.event_dt, r.rank, r.user_id, r.events) for r in got] == sorted(
        (r.event_dt, r.rank, r.user_id, r["count"]) for r in want.collect()
    )
