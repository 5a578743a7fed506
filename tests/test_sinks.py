"""Round trips of the writers and the folder listing."""

from __future__ import annotations

import os
import tempfile

from eventcurate.schemas import EVENT_FIELDS, EVENT_SCHEMA, RAW_COLUMNS
from eventcurate.sources.events import read_events

SCHEMA = ",".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in RAW_COLUMNS)


def _with_file():
    from pyspark.sql import types as T

    return T.StructType(EVENT_SCHEMA.fields + [T.StructField("raw_file", T.StringType())])


def test_reader_takes_raw_file_from_the_file_name(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "events_2025-01-02_x.jsonl"), "w") as f:
        f.write('{"event_id":"a","user_id":"7"}\n')
    df = read_events(spark, folder)
    row = df.first()
    assert (row["raw_file"], row["event_id"], row["user_id"]) == ("events_2025-01-02_x.jsonl", "a", None)
    assert df.columns == EVENT_FIELDS + ["raw_file"]
