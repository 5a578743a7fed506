"""Parsing and reporting on raw JSON text lines.

The lines are made up for the tests, including the deliberately corrupted ones.
"""

from __future__ import annotations

from eventcurate.operators.lines import corrupt_line_report, unknown_fields
from eventcurate.sources.events import parse_lines

LINES = [
    (1, '{"event_id":"a","user_id":5,"event_type":"view"}'),
    (2, '{"event_id":"b","user_id":"5"}'),
    (3, ""),
    (4, "not json"),
    (5, '{"event_id":"c"'),
    (6, '{"event_id":"\\u00e9t\\u00e9","Event_Type":"x","extra":{"k":1},"extra":2}'),
    (7, '{"event_id":"d","user_id":null}'),
    (8, "[1, 2]"),
]


def _df(spark):
    return spark.createDataFrame([("f.jsonl", n, t) for n, t in LINES], "raw_file string, line_no bigint, line string")


def test_parse_lines_keeps_other_fields_when_user_id_is_mistyped(spark):
    rows = {r["line_no"]: r for r in parse_lines(_df(spark)).collect()}
    assert 3 not in rows
    assert (rows[1]["event_id"], rows[1]["user_id"], rows[1]["event_type"]) == ("a", 5, "view")
    assert (rows[2]["event_id"], rows[2]["user_id"]) == ("b", None)
    assert rows[6]["event_id"] == "été" and rows[6]["event_type"] is None
    for n in (4, 5, 8):
        assert all(rows[n][f] is None for f in ("event_id", "ts", "user_id", "ingested_at"))


def test_corrupt_line_report(spark):
    row = corrupt_line_report(_df(spark)).first()
    assert (row["lines"], row["blank"], row["malformed"], row["bad_user_id"], row["first_bad_line"], row["parsed"]) == (
        8, 1, 3, 1, 4, 7,
    )


def test_unknown_fields_count_lines_once_and_match_case(spark):
    got = {(r["field"], r["lines"], r["first_line"]) for r in unknown_fields(_df(spark)).collect()}
    assert got == {("Event_Type", 1, 6), ("extra", 1, 6)}
