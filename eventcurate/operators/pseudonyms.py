"""Stable pseudonyms that only the holder of a secret can compute.

A pseudonym is a keyed hash (HMAC-SHA256) of the value.  Spark has no keyed
hash of its own, and a secret inside a column expression would show in query
plans and event logs.  Here it travels only inside the function that the
tasks run.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_DIGITS = 32  # hexadecimal digits kept: 128 bits, so that different values keep different keys

SHARED_COLUMNS = [
    "raw_file", "event_id", "account_key", "session_key", "event_dt", "event_type", "subreddit", "device", "country",
]


def account() -> Column:
    """The account of an event as text: its user, or else the number that starts a session id <number>-<number>."""
    number = F.regexp_extract("session_id", r"^0*([0-9]+)-[0-9]+\z", 1)
    return F.coalesce(F.col("user_id").cast("string"), F.when(number != "", number))


def with_pseudonyms(df: DataFrame, kinds: dict[str, str], secret: bytes) -> DataFrame:
    """``df`` with each text column of ``kinds`` replaced by keys; null stays null.

    ``kinds`` names what a column holds.  Equal values of one kind get equal
    keys wherever the secret is the same; those of different kinds do not.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = {column: hmac.new(secret, kind.encode() + b"\0", "sha256") for column, kind in kinds.items()}

        def key(column: str, value: str | None) -> str | None:
            if value is None:
                return None
            digest = keyed[column].copy()
            digest.update(value.encode())
            return digest.hexdigest()[:KEY_DIGITS]

        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for column in kinds:
                values = columns[column].dictionary_encode()
                keys = pa.array([key(column, v) for v in values.dictionary.to_pylist()], pa.string())
                columns[column] = keys.take(values.indices)
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    return df.mapInArrow(replace, schema)


def pseudonymous_events(curated: DataFrame, secret: bytes) -> DataFrame:
    """Curated events in which keys stand for accounts and sessions.

    Times are left out.  Only ``event_id`` leads back to the original events.
    """
    named = curated.withColumns({"account_key": account(), "session_key": F.col("session_id")})
    return with_pseudonyms(named.select(*SHARED_COLUMNS), {"account_key": "account", "session_key": "session"}, secret)
