"""Partitioned Parquet datasets that are replaced one partition at a time."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventcurate.sources.listing import list_files


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    num_files: int | None = None,
    source: str = "parquet",
    spread: bool = True,
    compression: str | None = None,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only
    the partitions present in ``df`` (dynamic partition overwrite).

    Rows are spread with a ``rebalance`` hint on the partition columns: with
    adaptive execution, Spark coalesces small partitions and splits a skewed
    one (a backfill file many times larger than the rest) across tasks, so
    output files stay evenly sized without a fixed partition count.
    ``num_files`` asks for a fixed number of write tasks instead.  Rows that lie
    together by partition already, as they were read, need no ``spread``.
    """
    cols = list(partition_by)
    if num_files:
        df = df.repartition(num_files, *cols)
    elif spread:
        df = df.hint("rebalance", *cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .options(**({"compression": compression} if compression else {}))
        .partitionBy(*cols)
        .format(source)
        .save(path)
    )


def replace_files(
    df: DataFrame, files: DataFrame, path: str, partition_by: Sequence[str], by: str = "raw_file", source: str = "parquet",
    spread: bool = True, compression: str | None = None,
) -> None:
    """Write ``df`` like :func:`write_partitioned` and leave nothing else of ``files`` in the dataset.

    ``files`` (column ``by``) names the source files that ``df`` was made from.
    Their new partitions are written first; then every older one, such as that
    of another batch date, is overwritten with no rows.  Folders of other files
    are not touched.  After a crash in between, the same call completes the work.
    """
    spark = df.sparkSession
    before = _stored(spark, path, files, by)
    write_partitioned(df, path, partition_by, source=source, spread=spread, compression=compression)
    left = before & _stored(spark, path, files, by) if before else set()
    _clear(spark, left, df.drop(*partition_by).schema, source)


def clear_partitions(spark: SparkSession, path: str, files: DataFrame, schema: StructType, by: str) -> None:
    """Overwrite with no rows the partitions whose ``by`` is in ``files``; ``schema`` is that of the stored columns."""
    _clear(spark, _stored(spark, path, files, by), schema, "parquet")


def _clear(spark: SparkSession, left: set[str], schema: StructType, source: str) -> None:
    # Spark knows a limit of no rows to be empty and writes it with a single task, without Python.
    nothing = spark.createDataFrame([], schema).limit(0)

    def clear(folder: str) -> None:
        nothing.write.format(source).mode("overwrite").save(folder)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(clear, sorted({os.path.dirname(file) for file in left})))


def _stored(spark: SparkSession, path: str, files: DataFrame, by: str) -> set[str]:
    """The data files that a partitioned dataset holds of ``files``; only folders are read."""
    listing = list_files(spark, path, partitioned=True)
    if by not in listing.columns:
        return set()
    named = listing.withColumn(by, F.col(by).cast("string")).join(files.select(by), by, "left_semi")
    return {row["path"] for row in named.select("path").collect()}


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)
