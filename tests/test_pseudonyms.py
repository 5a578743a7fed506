"""Pseudonymous exports over small made-up events."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from eventcurate.operators.curate import curate
from eventcurate.operators.pseudonyms import pseudonymous_events, with_pseudonyms
from eventcurate.plans.upkeep import export_pseudonymous_events
from eventcurate.schemas import RAW_COLUMNS

SCHEMA = ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS)
# Made up for this test; it protects nothing.
SECRET = b"invented-for-this-test"


def _event(event_id, user, session, file="events_2025-03-08_a.jsonl"):
    return (event_id, "2025-03-08T09:00:00Z", "2025-03-08", user, session, "view", "python", "web", "US", "2025-03-08T10:00:00Z", file)


EVENTS = [
    _event("a", 7, "7-1"),
    _event("b", None, "7-2"),  # the session names the account
    _event("c", None, "007-2"),
    _event("d", 8, "7-1", "events_2025-03-09_b.jsonl"),
    _event("e", None, "guest"),
    _event("f", None, None),
    _event("g", None, "7-x"),
    _event("h", None, "99999999999999999999999-1"),
    _event("i", 0, "0-1"),
    _event("j", None, "00-1"),
    _event("k", None, ""),
]


@pytest.fixture(scope="module")
def exported(spark):
    rows = pseudonymous_events(curate(spark.createDataFrame(EVENTS, SCHEMA)), SECRET).collect()
    return {r["event_id"]: r for r in rows}


def test_equal_accounts_and_sessions_share_keys(exported):
    account = {k: r["account_key"] for k, r in exported.items()}
    assert account["a"] == account["b"] == account["c"] and account["i"] == account["j"]
    assert len({account[k] for k in "adhi"}) == 4
    assert [account[k] for k in "efgk"] == [None] * 4
    session = {k: r["session_key"] for k, r in exported.items()}
    assert session["a"] == session["d"] and session["b"] != session["c"]
    assert session["f"] is None and session["k"] is not None


def test_keys_are_keyed_hashes(exported):
    assert exported["a"]["account_key"] == hmac.new(SECRET, b"account\x007", hashlib.sha256).hexdigest()[:32]
    assert exported["a"]["session_key"] == hmac.new(SECRET, b"session\x007-1", hashlib.sha256).hexdigest()[:32]


def test_another_secret_gives_other_keys(spark, exported):
    other = pseudonymous_events(curate(spark.createDataFrame(EVENTS, SCHEMA)), b"another").collect()
    keys = lambda rows: {r["account_key"] for r in rows} | {r["session_key"] for r in rows}
    assert keys(other) & keys(exported.values()) == {None}
    with pytest.raises(ValueError):
        with_pseudonyms(spark.createDataFrame(EVENTS, SCHEMA), {"session_id": "session"}, b"")


def test_the_secret_is_in_no_plan(spark, capsys):
    pseudonymous_events(curate(spark.createDataFrame(EVENTS, SCHEMA)), SECRET).explain("extended")
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan
    assert SECRET.decode() not in plan and SECRET.hex() not in plan


def test_the_export_has_each_curated_event_once(spark, root):
    out = export_pseudonymous_events(spark, root, SECRET)
    want = curate(spark.read.parquet(f"{root}/raw_events.parquet"), ["raw_file", "event_id", "event_type", "event_dt"])
    same = ["raw_file", "event_id", "event_type", "event_dt"]
    assert out.count() == want.count()
    assert out.select(same).exceptAll(want.select(same)).isEmpty()
    assert "user_id" not in out.columns and "session_id" not in out.columns
