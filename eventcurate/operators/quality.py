"""Data-quality checks evaluated together in one pass.

A check is a name, the per-row flags it counts and a verdict over the
counted totals.  A suite runs all of its checks with one two-level
aggregate:

1. group by (batch columns, key columns) and count each flag -- this is the
   same grouping that deduplication uses, and Spark combines it map-side;
2. fold those key groups per batch: rows are summed, and the number of key
   groups is the exact distinct-key count, with a null key counting as one
   value.

Duplicate counts and drop rates come from step 2 without a second distinct
aggregate, so there is no ``Expand`` and no extra scan however many checks
the suite holds.  Each result is ``(check_name, passed, details)`` with the
messages of the daily job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcurate.schemas import ALLOWED_EVENT_TYPES


def _name(c: str) -> str:
    return c.replace(",", "_")


@dataclass(frozen=True)
class NonNull:
    """Passes when ``column`` has no nulls; an empty string is not null."""

    column: str
    name: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or f"non_null_{_name(self.column)}"

    @property
    def metric(self) -> str:
        return f"null_{_name(self.column)}"

    def flags(self) -> dict[str, Column]:
        return {self.metric: F.col(self.column).isNull()}

    def verdict(self, totals: DataFrame) -> tuple[Column, Column, Column]:
        n = F.col(self.metric)
        return n, n == 0, F.concat(F.lit(f"{self.column}: null_count="), n.cast("string"))


@dataclass(frozen=True)
class AllowedValues:
    """Passes when no non-null value of ``column`` lies outside ``allowed``.

    Comparison is exact (case and white space count) and a null passes,
    because ``NOT (null IN (...))`` is null, not true.
    """

    column: str
    allowed: tuple[str, ...] = tuple(ALLOWED_EVENT_TYPES)
    name: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or f"allowed_{_name(self.column)}"

    @property
    def metric(self) -> str:
        return f"bad_{_name(self.column)}"

    def flags(self) -> dict[str, Column]:
        return {self.metric: ~F.col(self.column).isin(list(self.allowed))}

    def verdict(self, totals: DataFrame) -> tuple[Column, Column, Column]:
        n = F.col(self.metric)
        shown = repr(list(self.allowed))
        return (
            n,
            n == 0,
            F.concat(F.lit(f"{self.column}: bad_values_count="), n.cast("string"), F.lit(f", allowed={shown}")),
        )


@dataclass(frozen=True)
class NoDuplicates:
    """Passes when rows minus distinct keys is 0: surplus rows, not repeated keys."""

    name: str | None = None
    label: str | None = None

    def check_name_for(self, keys: Sequence[str]) -> str:
        return self.name or f"no_duplicate_{'_'.join(keys)}"

    def flags(self) -> dict[str, Column]:
        return {}

    def verdict_for(self, keys: Sequence[str]) -> tuple[Column, Column, Column]:
        n = F.col("rows") - F.col("distinct_keys")
        label = self.label or ",".join(keys)
        return n, n == 0, F.concat(F.lit(f"{label}: duplicate_count="), n.cast("string"))


@dataclass(frozen=True)
class DropRate:
    """Passes when curation removed at most ``threshold`` percent of the rows.

    Curated rows are the distinct keys whose first key column is not null.
    The percentage is ``max(0, in - out) / in * 100`` computed as a double in
    that order and compared unrounded; an empty input fails.
    """

    threshold: float = 5.0
    name: str = "drop_rate_guardrail"

    @property
    def check_name(self) -> str:
        return self.name

    def flags(self) -> dict[str, Column]:
        return {}

    def verdict(self, totals: DataFrame) -> tuple[Column, Column, Column]:
        pct = drop_pct(F.col("rows"), F.col("curated_rows"))
        return pct, drop_rate_passed(F.col("rows"), pct, self.threshold), drop_rate_details(pct, self.threshold)


def drop_pct(input_rows: Column, curated_rows: Column) -> Column:
    """max(0, in - out) / in * 100 as a double; null when in <= 0."""
    lost = F.greatest(input_rows - curated_rows, F.lit(0)).cast("double")
    return F.when(input_rows > 0, lost / input_rows.cast("double") * F.lit(100.0))


def drop_rate_passed(input_rows: Column, pct: Column, threshold: float) -> Column:
    return F.when(input_rows > 0, pct <= F.lit(float(threshold))).otherwise(F.lit(False))


def drop_rate_details(pct: Column, threshold: float) -> Column:
    return F.when(
        pct.isNotNull(), F.format_string("drop_pct=%.2f (threshold=%.2f)", pct, F.lit(float(threshold)))
    ).otherwise(F.lit("input_rows=0 (unexpected)"))


def key_profile(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    flags: dict[str, Column] | None = None,
) -> DataFrame:
    """Level 1: one row per (by, key) group with its row count and flag counts."""
    flags = flags or {}
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(f).alias(n) for n, f in flags.items()]
    return df.groupBy(*by, *keys).agg(*aggs)


def fold_profile(
    keyed: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Level 2: per batch, summed counts plus distinct and curated key counts.

    ``distinct_keys`` counts a null key as one value; ``curated_rows`` counts
    the keys whose first column is not null.  An empty input without batch
    columns gives one row of zeros.
    """
    aggs = [
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col(keys[0]).isNotNull()).alias("curated_rows"),
    ] + [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    return keyed.groupBy(*by).agg(*aggs)


def profile(df: DataFrame, checks: Sequence, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Counted totals for a suite, one row per batch (or one row without ``by``)."""
    flags: dict[str, Column] = {}
    for c in checks:
        flags.update(c.flags())
    keyed = key_profile(df, keys, by, flags)
    return fold_profile(keyed, keys, by, list(flags))


def flag_totals(df: DataFrame, checks: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Row and flag counts per batch, for checks that ask nothing about keys; no key is read or shuffled."""
    flags: dict[str, Column] = {}
    for c in checks:
        flags.update(c.flags())
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(f).alias(n) for n, f in flags.items()])


def results(
    totals: DataFrame, checks: Sequence, keys: Sequence[str], by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """One row per batch and check: by..., carry..., check_name, passed, details, in suite order.

    ``carry`` names columns of ``totals`` to repeat on each row.
    """
    entries = []
    for i, c in enumerate(checks):
        if isinstance(c, NoDuplicates):
            name = c.check_name_for(keys)
            value, passed, details = c.verdict_for(keys)
        else:
            name = c.check_name
            value, passed, details = c.verdict(totals)
        entries.append(
            F.struct(
                F.lit(i).alias("check_order"),
                F.lit(name).alias("check_name"),
                passed.alias("passed"),
                details.alias("details"),
                value.cast("double").alias("value"),
            )
        )
    return totals.select(*by, *carry, F.inline(F.array(*entries)))


def run_suite(df: DataFrame, checks: Sequence, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate every check in one pass over ``df``; see the module docstring."""
    return results(profile(df, checks, keys, by), checks, keys, by)


def default_event_checks(threshold: float | None = 5.0) -> list:
    """The daily job's suite; the drop-rate check is left out when ``threshold`` is None."""
    checks: list = [
        NonNull("user_id"),
        NonNull("event_id"),
        AllowedValues("event_type", tuple(ALLOWED_EVENT_TYPES)),
        NoDuplicates(name="no_duplicate_event_id"),
    ]
    if threshold is not None:
        checks.append(DropRate(threshold))
    return checks


def event_suite(
    raw: DataFrame,
    by: Sequence[str] = ("raw_file",),
    threshold: float | None = 5.0,
    curated_rows: int | None = None,
) -> DataFrame:
    """The five default checks on parsed input rows, before filtering, per batch.

    ``curated_rows`` is the number of rows that curation kept, where the caller
    knows it; otherwise it is counted from the keys.
    """
    checks = default_event_checks(threshold)
    totals = profile(raw, checks, ["event_id"], by)
    if curated_rows is not None:
        totals = totals.withColumn("curated_rows", F.lit(curated_rows).cast("bigint"))
    return results(totals, checks, ["event_id"], by)


def event_suite_known_counts(raw: DataFrame, known: DataFrame, by: str, threshold: float = 5.0) -> DataFrame:
    """The default suite per value of ``by``, with curated counts from elsewhere.

    ``known`` (``by``, curated_rows) has at most one row per value.  The
    drop-rate check compares with these counts and is left out for values without
    one.  A value found only in ``known`` has no input rows and fails it.
    """
    checks = default_event_checks(threshold)
    totals = profile(raw, checks, ["event_id"], [by]).drop("curated_rows")
    counts = [c for c in totals.columns if c != by]
    # One aggregate instead of an outer join: null is a value like any other.
    both = totals.unionByName(known.select(by, "curated_rows"), allowMissingColumns=True).groupBy(by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts], F.sum("curated_rows").cast("bigint").alias("curated_rows")
    )
    found = results(both, checks, ["event_id"], [by], carry=["curated_rows"])
    judged = F.col("curated_rows").isNotNull() | (F.col("check_name") != DropRate().check_name)
    return found.where(judged).drop("curated_rows")
