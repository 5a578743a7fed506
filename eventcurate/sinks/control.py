"""Append-only control tables (results, statistics, manifest, audit) kept as
Parquet folders, with appends that are idempotent on a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def absent_rows(
    existing: DataFrame | None, new: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Rows of ``new`` whose key is not yet in ``existing`` (and one row per new key).

    ``unique`` states that ``new`` already holds one row per key, which
    saves the shuffle that would otherwise pick one.
    """
    fresh = new if unique else new.dropDuplicates(list(keys))
    if existing is None:
        return fresh
    return fresh.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def append_absent(
    spark: SparkSession, path: str, new: DataFrame, keys: Sequence[str], unique: bool = False
) -> None:
    """Append the rows of ``new`` whose key is absent from the table at ``path``.

    The table's files are listed when the existing side is read, before the
    write starts, and appended files only appear when the write commits; the
    anti-join therefore sees the table as it was, and a retried append adds
    nothing.
    """
    existing = read_if_exists(spark, path, new.schema)
    absent_rows(existing, new, keys, unique).select(*new.columns).write.mode("append").parquet(path)
