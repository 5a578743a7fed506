"""Parsing, null-key filtering and deduplication of raw events.

These are ``DataFrame -> DataFrame`` functions.  Deduplication is one
aggregate on the key (``min`` of a nulls-last sort struct), so Spark plans a
partial aggregate before the shuffle: repeated copies of a key collapse on
the map side, and a key holding a large share of the rows never lands whole
in one reduce task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.functions.ordering import survivor
from eventcurate.functions.time import iso_instant, ymd_date
from eventcurate.schemas import CURATED_COLUMNS, EVENT_FIELDS


# About so many raw rows, of some 350 bytes each, meet in one task.  A file with more is shared out by event.
ROWS_PER_TASK = 800_000


def gather_files(rows: DataFrame, total: int, by: str = "raw_file") -> DataFrame:
    """The ``total`` ``rows`` with those of each file in one task; more rows make more tasks, not larger ones."""
    tasks = math.ceil(total / ROWS_PER_TASK)
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(by)
    return rows.repartition(tasks, by)


def by_whole_files(raw: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(raw)`` for work on single files, such as :func:`curate`, with the rows of each file kept together.

    Raw rows are shuffled once, by file: nothing is sorted before that, and
    neither grouping a file's events nor writing its partition needs another
    shuffle.  Files of more than ``ROWS_PER_TASK`` rows are grouped by event over
    many tasks instead, which also splits a very frequent id, and then brought
    together in even parts.  Rows per file are counted when this is called.
    """
    large = F.when(F.col("count") > ROWS_PER_TASK, F.col("raw_file"))
    sizes = raw.groupBy("raw_file").count().agg(F.sum("count").alias("total"), F.collect_list(large).alias("large")).first()
    if not sizes["large"]:
        return work(gather_files(raw, sizes["total"] or 0))
    is_large = F.coalesce(F.col("raw_file").isin(sizes["large"]), F.lit(False))
    whole = work(gather_files(raw.where(~is_large), sizes["total"]))
    return whole.unionByName(work(raw.where(is_large)).hint("rebalance", "raw_file"))


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``ingested_ts`` and read ``dt`` as the date ``event_dt``.

    The source strings are kept; text that does not parse gives null.
    """
    return raw.withColumns(
        {
            "event_dt": ymd_date("dt"),
            "event_ts": iso_instant("ts"),
            "ingested_ts": iso_instant("ingested_at"),
        }
    ).drop("dt")


def parse_date(raw: DataFrame, column: str = "dt", name: str = "event_dt") -> DataFrame:
    """Read the date text ``column`` as a date column ``name`` (bad text gives null).

    The date is taken from the field itself, never derived from the event
    time, so the two may disagree.
    """
    return raw.withColumn(name, ymd_date(column)).drop(column) if name != column else raw.withColumn(
        name, ymd_date(column)
    )


def drop_null_keys(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows whose key is not null; an empty string is a key like any other."""
    return df.where(F.col(key).isNotNull())


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, nulls last).

    Columns not named in ``order`` break remaining ties in schema order, so
    the survivor never depends on partitioning.  The output keeps the input
    columns and their order.

    With ``keep``, only the key columns and the columns needed to return
    ``keep`` are produced: the sort stops at the shortest prefix of the order
    that contains every kept column.  Rows tied on that prefix share its
    values, so the kept values equal those of the full-order survivor, while
    the shuffle carries fewer fields.
    """
    columns = df.columns
    full_order = list(order) + [c for c in columns if c not in keys and c not in order]
    if keep is not None:
        last = max([full_order.index(c) for c in keep if c not in keys], default=0)
        full_order = full_order[: last + 1]
    picked = df.groupBy(*keys).agg(survivor(full_order).alias("_s"))
    out = [c for c in columns if c in keys or c in full_order]
    return picked.select(
        *[F.col(k) if k in keys else F.col(f"_s._k{full_order.index(k)}v").alias(k) for k in out]
    )


# Survivor order for a raw event: earliest ingestion, then event type, then
# the remaining fields in file order.
EVENT_SURVIVOR_ORDER = ["ingested_ts", "event_type"] + [
    c for c in EVENT_FIELDS if c not in ("event_id", "event_type", "ingested_at")
] + ["ingested_at"]


def deduplicate_events(
    raw: DataFrame,
    keys: Sequence[str] = ("raw_file", "event_id"),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one raw row per key, the earliest-ingested copy; raw columns unchanged.

    Rows with a null ``event_id`` are removed first.  The default key makes
    deduplication per file: the same id in two files keeps a row in each.
    With ``keep`` (raw column names), only the keys, ``ingested_ts`` and the
    columns needed for ``keep`` are returned; see :func:`deduplicate`.
    """
    keyed = drop_null_keys(raw).withColumn("ingested_ts", iso_instant("ingested_at"))
    if keep is not None:
        return deduplicate(keyed, list(keys), EVENT_SURVIVOR_ORDER, ["ingested_ts", *keep])
    return deduplicate(keyed, list(keys), EVENT_SURVIVOR_ORDER).drop("ingested_ts")


# Curated columns that are parsed from a raw field, and that field.
_PARSED = {"event_dt": ("dt", ymd_date), "event_ts": ("ts", iso_instant)}


def curate(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Curated rows of raw events: null ids dropped, one row per (raw_file, event_id).

    Returns the raw columns with ``dt`` read as ``event_dt`` plus ``event_ts``
    and ``ingested_ts``.  Null users, unknown and odd-cased types stay.
    ``columns`` restricts the result to the curated columns a caller needs,
    and the deduplication then carries only the fields that decide them.
    """
    if columns is None:
        return parse_timestamps(deduplicate_events(raw)).select(*CURATED_COLUMNS)
    keys = ("raw_file", "event_id")
    needed = [_PARSED[c][0] if c in _PARSED else c for c in columns if c not in keys and c != "ingested_ts"]
    kept = deduplicate_events(raw, keys, needed)
    parsed = {c: _PARSED[c][1](_PARSED[c][0]) for c in columns if c in _PARSED}
    return kept.withColumns(parsed).select(*columns)
