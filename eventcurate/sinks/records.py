"""Run records published to a serving database, or to Parquet folders where there is none."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventcurate.schemas import PROCESSED_FILES_SCHEMA, QUALITY_RESULTS_SCHEMA, RUN_STATS_SCHEMA
from eventcurate.sinks import jdbc
from eventcurate.sinks.control import absent_rows, read_if_exists
from eventcurate.sources.tables import read_control_table

# Each table with its key, in publishing order: a file named in the manifest has all its other records.
RECORD_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "quality_results": (QUALITY_RESULTS_SCHEMA, ["run_id", "check_name"]),
    "run_stats": (RUN_STATS_SCHEMA, ["run_id"]),
    "processed_files": (PROCESSED_FILES_SCHEMA, ["raw_file"]),
}


@dataclass(frozen=True)
class Database:
    """Existing tables of a database with a JDBC driver on the classpath."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        return read_control_table(spark, self.url, table, self.properties)

    def append(self, rows: DataFrame, table: str) -> None:
        jdbc.jdbc_append(rows, self.url, table, self.properties)


@dataclass(frozen=True)
class Folder:
    """Parquet tables below one folder, made when first written."""

    root: str

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        return read_if_exists(spark, os.path.join(self.root, table), RECORD_TABLES[table][0])

    def append(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("append").parquet(os.path.join(self.root, table))


def publish_records(spark: SparkSession, records: dict[str, DataFrame], target: Database | Folder) -> None:
    """Append the rows of ``records`` (by table name) whose key ``target`` does not hold yet.

    Existing rows stay as they are, so publishing again, whole or after a crash
    halfway, completes the tables and repeats nothing.  The missing rows are
    fixed before the append starts: no task looks at a table that is being filled.
    """
    for table, (schema, keys) in RECORD_TABLES.items():
        if table in records:
            missing = absent_rows(target.read(spark, table), records[table].select(*schema.names), keys)
            missing = missing.select(*schema.names).checkpoint(eager=True)
            if not missing.isEmpty():
                target.append(missing, table)
