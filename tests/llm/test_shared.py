"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from eventcurate.llm.shared import written


def test_a_written_table_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffle_files()
    table = written(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    deadline = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.count() == 10
