"""Loading the job's tables from a folder of Parquet datasets, or over JDBC."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of dataset ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; columns and filters prune at the scan."""
    return spark.read.parquet(table_path(root, name))


def read_control_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a control table (audit, results, manifest, statistics) over JDBC."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
