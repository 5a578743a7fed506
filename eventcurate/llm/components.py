"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.llm.shared import discard, written


def _attach(edges: DataFrame) -> DataFrame:
    """Connect every ``v`` of a node ``u`` to the smallest node around ``u``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a long, b long); the root is the smallest node reachable.

    Alternates two steps that hang nodes under ever smaller neighbours: after a
    number of steps logarithmic in the longest path, every component is a star.
    """
    state = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        count, check = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if (count, check) == before or not count:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                state.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = count, check
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _attach(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = larger.where("u <> v").distinct()
        hung = _attach(pairs)
        shorter = written(
            hung.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct(),
            "edges",
        )
        discard(state)
        state = shorter
