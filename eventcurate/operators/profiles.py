"""Per-file profiles of raw events: row statistics, null and domain profiles,
rows that fail parsing or validation, and seeded defect injection.

Profiles that report one row per (file, column) compute all columns in one
aggregate and unpivot the totals afterwards with ``inline``, so the raw
table is scanned once whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcurate.functions.ordering import survivor
from eventcurate.functions.time import DATE_PATTERN, iso_instant, utc_date, ymd_date
from eventcurate.operators.curate import EVENT_SURVIVOR_ORDER
from eventcurate.operators.quality import fold_profile
from eventcurate.schemas import EVENT_FIELDS, RAW_COLUMNS


def keyed_events(
    raw: DataFrame, flags: dict[str, Column] | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per (raw_file, event_id) group: its rows, flag counts and survivor.

    This is the single shuffle behind curation, run statistics and checks:
    ``_s`` is the sort struct of the group's earliest-ingested row (see
    :func:`eventcurate.operators.curate.deduplicate`), meaningful for
    non-null ids.  With ``keep`` (raw field names) the struct stops at the
    shortest prefix of the survivor order that holds them.
    """
    flags = flags or {}
    keyed = raw.withColumn("ingested_ts", iso_instant("ingested_at"))
    order = list(EVENT_SURVIVOR_ORDER)
    if keep is not None:
        order = order[: max(order.index(c) for c in ["ingested_ts", *keep]) + 1]
    return keyed.groupBy("raw_file", "event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(f).alias(n) for n, f in flags.items()],
        survivor(order).alias("_s"),
    )


def survivor_field(name: str) -> Column:
    """A raw field of the survivor struct built by :func:`keyed_events`."""
    return F.col(f"_s._k{EVENT_SURVIVOR_ORDER.index(name)}v")


def file_row_stats(keyed: DataFrame) -> DataFrame:
    """Per file: input, curated and metric row counts, from one scan.

    ``metrics_rows`` is the number of distinct (event_dt, event_type) pairs
    among the file's curated rows, nulls counting as values.
    """
    has_id = F.col("event_id").isNotNull()
    groups = keyed.groupBy(
        "raw_file",
        has_id.alias("curated"),
        F.when(has_id, ymd_date(survivor_field("dt"))).alias("event_dt"),
        F.when(has_id, survivor_field("event_type")).alias("event_type"),
    ).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys"))
    return groups.groupBy("raw_file").agg(
        F.sum("rows").cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("curated"), F.col("keys"))), F.lit(0)).cast("bigint").alias("curated_rows"),
        F.count_if("curated").cast("bigint").alias("metrics_rows"),
    )


def null_profile(raw: DataFrame, columns: Sequence[str] = tuple(EVENT_FIELDS), by: str = "raw_file") -> DataFrame:
    """Null counts of every column per file in one aggregate, one row per (file, column)."""
    totals = raw.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)]
    melted = totals.select(by, "rows", F.inline(F.array(*entries)))
    return melted.select(
        by, "column", F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") / F.col("rows") * F.lit(100.0)).alias("null_pct"),
    )


# Allowed domains of the profiled columns.
DEVICE_DOMAIN = ["ios", "android", "web"]
COUNTRY_CODE_REGEX = r"^[A-Z]{2}\z"


def default_domains() -> dict[str, Column]:
    """Column name -> predicate that is true for an in-domain (non-null) value."""
    from eventcurate.schemas import ALLOWED_EVENT_TYPES

    return {
        "event_type": F.col("event_type").isin(ALLOWED_EVENT_TYPES),
        "device": F.col("device").isin(DEVICE_DOMAIN),
        "country": F.col("country").rlike(COUNTRY_CODE_REGEX),
    }


def domain_profile(raw: DataFrame, domains: dict[str, Column] | None = None, by: str = "raw_file") -> DataFrame:
    """Per (file, column): rows, bad (non-null out-of-domain) values, nulls, distinct bad values.

    Each row is unpivoted to one (column, bad value) entry per column, with
    good values mapped to a null bad value, and aggregated on
    (file, column, bad value).  Good values collapse map-side into one
    partial row, so only the rare distinct bad values travel; the distinct
    count needs no separate pass.
    """
    domains = domains or default_domains()
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(c).isNull().alias("is_null"),
            F.when(F.col(c).isNotNull() & ~ok, F.col(c)).alias("bad_value"),
        )
        for c, ok in domains.items()
    ]
    cells = raw.select(by, F.inline(F.array(*entries)))
    per_value = cells.groupBy(by, "column", "bad_value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_null").alias("nulls")
    )
    out = per_value.groupBy(by, "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("bad_value").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("bad"),
        F.sum("nulls").alias("nulls"),
        F.count("bad_value").alias("distinct_bad"),
    )
    return out.select(
        by, "column", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "bad", "nulls", "distinct_bad")]
    )


def null_rows(raw: DataFrame, column: str = "user_id") -> DataFrame:
    """Rows where ``column`` is null, repeats kept."""
    return raw.where(F.col(column).isNull())


def disallowed_rows(raw: DataFrame, column: str = "event_type", allowed: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``allowed``."""
    from eventcurate.schemas import ALLOWED_EVENT_TYPES

    allowed = list(allowed or ALLOWED_EVENT_TYPES)
    return raw.where(~F.col(column).isin(allowed))


def dt_mismatch_rows(raw: DataFrame) -> DataFrame:
    """Rows whose date field disagrees with the UTC date of their timestamp."""
    typed = raw.withColumns({"event_dt": ymd_date("dt"), "ts_date": utc_date(iso_instant("ts"))})
    return typed.where(F.col("event_dt") != F.col("ts_date")).withColumn(
        "gap_days", F.datediff("event_dt", "ts_date").cast("int")
    )


def invalid_time_rows(raw: DataFrame) -> DataFrame:
    """Rows with a non-null time or date text that does not parse, with the reasons."""
    flagged = raw.withColumns(
        {
            "bad_ts": F.col("ts").isNotNull() & iso_instant("ts").isNull(),
            "bad_ingested_at": F.col("ingested_at").isNotNull() & iso_instant("ingested_at").isNull(),
            "bad_dt": F.col("dt").isNotNull() & F.try_to_date("dt", DATE_PATTERN).isNull(),
        }
    )
    return flagged.where(F.col("bad_ts") | F.col("bad_ingested_at") | F.col("bad_dt"))


def _unit_draw(seed: int, salt: str, columns: Sequence[str]) -> Column:
    """A pseudo-random number in [0, 1) from the seed, a salt and the row's content."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))


def inject_defects(
    raw: DataFrame,
    seed: int = 7,
    p_user: float = 0.003,
    p_type: float = 0.002,
    columns: Sequence[str] = tuple(RAW_COLUMNS),
) -> DataFrame:
    """Independently null ``user_id`` and set ``event_type`` to UNKNOWN at fixed rates.

    Whether a row changes depends only on the seed and the row's content,
    so the result repeats at any partitioning; ``session_id`` keeps its user
    prefix.
    """
    return raw.withColumns(
        {
            "user_id": F.when(_unit_draw(seed, "user_id", columns) < p_user, F.lit(None).cast("bigint")).otherwise(
                F.col("user_id")
            ),
            "event_type": F.when(_unit_draw(seed, "event_type", columns) < p_type, F.lit("UNKNOWN")).otherwise(
                F.col("event_type")
            ),
        }
    )
