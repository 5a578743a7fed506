"""Small numpy and Spark helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start .. start + length - 1 of each span, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the flat arrays that ``measure`` returns for their batches.

    Each task adds up its own batches, so only one array a task is shuffled, by
    place; its length must not depend on the rows.  Without rows it is empty.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    totals = rows.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sorted((r["place"], r["value"]) for r in totals.collect())
    return np.array([value for _, value in found], np.int64 if kind == "long" else float)
