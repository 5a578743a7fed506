"""Sort keys for picking one survivor row per group with an aggregate.

``min(struct(...))`` compares struct fields left to right, and a null field
sorts before any value.  Pairing every key with its own ``isNull`` flag
turns that into "ascending, nulls last", so one hash-partitioned aggregate
(with map-side partial aggregation) replaces a window sort and stays cheap
when one group holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_fields(order: Sequence[str | Column], prefix: str = "_k") -> list[Column]:
    """Struct fields that order ascending with nulls last, flag first then value."""
    fields: list[Column] = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"{prefix}{i}n"))
        fields.append(col.alias(f"{prefix}{i}v"))
    return fields


def survivor(order: Sequence[str | Column]) -> Column:
    """Aggregate giving the sort struct of the row that sorts first by ``order``.

    Field ``_k<i>v`` of the result holds the value of ``order[i]``.  When the
    order names every column, the struct is the whole row and ties can only
    be exact copies, so the choice is deterministic.
    """
    return F.min(F.struct(*nulls_last_fields(order)))
