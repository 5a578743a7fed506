"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.plans.common import run_folder, stage

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later readers see fixed rows: nothing upstream runs again when an executor is lost.
    So the shuffle files behind them are removed at once, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    table = stage(spark, df, path)
    _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` made; nothing may read them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_key(text_col: str):
    """A hash that tells a document's text apart from other texts under the same id."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def rows_named(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of ``docs`` for each (id, text_key) in ``chosen``, with all columns.

    Rows that share both are copies; ``copies`` in ``chosen`` says how many there are.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("doc_id"), text_key(text_col).alias("key")
    )

    def matching(part: DataFrame) -> DataFrame:
        part = part.select(F.col("id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
        return rows.join(part, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key")), "left_semi")

    found = matching(chosen.where("copies = 1")).select("doc.*")
    repeated = chosen.where("copies > 1")
    if repeated.isEmpty():
        return found
    nth = F.row_number().over(Window.partitionBy("doc_id", "key").orderBy("key"))
    return found.unionByName(matching(repeated).withColumn("nth", nth).where("nth = 1").select("doc.*"))
