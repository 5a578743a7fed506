"""Properties on random small tables: survivors and check counts against plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventcurate.operators import curate as C
from eventcurate.operators import quality as Q
from eventcurate.schemas import RAW_COLUMNS

SCHEMA = ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS)
STAMPS = {
    "2025-01-01T00:00:01Z": dt.datetime(2025, 1, 1, 0, 0, 1),
    "2025-01-01T02:00:01+02:00": dt.datetime(2025, 1, 1, 0, 0, 1),
    "2025-01-01T00:00:02Z": dt.datetime(2025, 1, 1, 0, 0, 2),
}

row = st.tuples(
    st.sampled_from([None, "", "a", "b", "c"]),                      # event_id
    st.sampled_from([None, "2025-01-01T00:00:00Z", "nope"]),          # ts
    st.sampled_from([None, "2025-01-01", "2025-02-30"]),             # dt
    st.sampled_from([None, 1, 2]),                                    # user_id
    st.sampled_from([None, "1-1", "2-1"]),                            # session_id
    st.sampled_from([None, "view", "View", "click", "UNKNOWN"]),      # event_type
    st.sampled_from([None, "python"]),                                # subreddit
    st.sampled_from([None, "web", "ios"]),                            # device
    st.sampled_from([None, "US"]),                                    # country
    st.sampled_from([None, "bad", *STAMPS]),                          # ingested_at
    st.sampled_from(["f1", "f2"]),                                    # raw_file
)


def _key(r):
    order = [STAMPS.get(r[9]), r[5], r[1], r[2], r[3], r[4], r[6], r[7], r[8], r[9]]
    return [(v is None, v if v is not None else 0) for v in order]


def _survivors(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        k = (r[10], r[0])
        if k not in best or _key(r) < _key(best[k]):
            best[k] = r
    return sorted(best.values(), key=lambda r: (r[10], r[0]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_survivors_match_a_brute_force_sort(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA) if rows else spark.createDataFrame([], SCHEMA)
    got = sorted((tuple(r) for r in C.deduplicate_events(df).select(*RAW_COLUMNS).collect()), key=lambda r: (r[10], r[0]))
    assert got == _survivors(rows)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_suite_counts_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["raw_file"], r["check_name"]): r["details"] for r in Q.event_suite(df).collect()}
    for f in {r[10] for r in rows}:
        mine = [r for r in rows if r[10] == f]
        n = len(mine)
        ids = {r[0] for r in mine}
        curated = len(ids - {None})
        assert got[(f, "non_null_user_id")] == f"user_id: null_count={sum(r[3] is None for r in mine)}"
        assert got[(f, "non_null_event_id")] == f"event_id: null_count={sum(r[0] is None for r in mine)}"
        bad = sum(r[5] is not None and r[5] not in ("view", "click", "vote", "comment", "signup") for r in mine)
        assert got[(f, "allowed_event_type")].startswith(f"event_type: bad_values_count={bad},")
        assert got[(f, "no_duplicate_event_id")] == f"event_id: duplicate_count={n - len(ids)}"
        pct = max(0, n - curated) / n * 100
        assert got[(f, "drop_rate_guardrail")] == f"drop_pct={pct:.2f} (threshold=5.00)" or abs(
            float(got[(f, "drop_rate_guardrail")].split("=")[1].split(" ")[0]) - pct
        ) <= 0.005 + 1e-9
