"""Removal of repeated runs of lines with a distributed suffix array over line ids.

Prefix doubling ranks all positions by the lines that follow: the rank for twice
as many lines comes from the pair of ranks of the two halves.  At the depth of
the shortest run worth removing, positions with one rank are an interval of the
suffix array whose common prefix is at least that long.  Runs that overlap join
to maximal ones, and every copy but the first is deleted.  A longer run consists
of such overlapping ones, so deeper ranks would find no further lines.  Single
lines count as a run if they are long or a whole document; short stock lines stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.shared import written

MIN_LINES = 2
MIN_WORDS = 14  # words that make a single line a run


def _ranked(pairs: DataFrame) -> DataFrame:
    """``pairs`` (row, at, a, b) with ``rank``: how many distinct (a, b) come before its own, counted across partitions."""
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = written(
        pairs.select("a", "b").distinct().repartitionByRange(parts, "a", "b").withColumn("part", F.spark_partition_id()),
        "line_ranks",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = keys.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy("a", "b"))
    ranks = keys.withColumn("nth", nth).join(F.broadcast(offsets), "part").select("a", "b", (F.col("offset") + F.col("nth")).alias("rank"))
    return pairs.join(ranks, ["a", "b"]).select("row", "at", "rank")


def _joined(ranks: DataFrame, step: int) -> DataFrame:
    """Each position's rank with the rank ``step`` lines later; positions too near the end of their run go."""
    later = F.lead("rank", step).over(Window.partitionBy("row", "stretch").orderBy("at"))
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("row").orderBy("at"))
    return ranks.withColumn("stretch", stretch).select("row", "at", F.col("rank").alias("a"), later.alias("b")).where("b is not null")


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row for each document: its id, ``n_lines``, ``n_removed`` and ``kept``, the text without the removed lines.

    A line goes if it lies in ``min_lines`` consecutive lines that also occur
    earlier, in a document with a smaller id or further up in the same one.
    So does a line that occurs earlier and has ``min_words`` words or is the
    only one of its document.
    Lines without a visible character are passed over and stay.  Null ids come
    first, rows that share an id in their stored order; a null text is empty.
    """
    texts = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ), "line_texts")
    # Possessive groups keep the count of words linear; it stops at the last word that matters.
    many = rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S"
    lines = F.transform(F.split("text", "\n"), lambda line, no: F.struct(
        no.alias("no"), F.xxhash64(line).alias("line"), line.rlike(many).alias("long"),
        (F.trim(F.translate(line, "\t\r\v\f", "    ")) != "").alias("visible"),
    ))
    visible = texts.select("row", "id", F.filter(lines, lambda x: x["visible"]).alias("lines"))
    every = visible.withColumn("whole", F.size("lines") == 1).select("row", "id", "whole", F.posexplode("lines").alias("at", "entry"))
    alone = F.col("whole") | F.col("entry.long")
    every = written(every.select("row", "id", "at", "entry.no", "entry.line", alone.alias("alone")), "lines")
    # A line that occurs once ends every repeated run, so only the others are ranked.
    repeated = every.groupBy("line").agg(F.count("*").alias("n"), F.max("alone").alias("any_alone")).where("n > 1").drop("n")
    ranks = written(every.join(repeated, "line").select("row", "at", F.col("line").alias("rank"), "alone", "any_alone"), "repeated_lines")
    single = ranks.where("any_alone").select("row", "at", "rank", "alone", F.lit(1).alias("span"))
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ranks = written(_ranked(_joined(ranks, step)), "line_suffixes")
        depth += step
    runs = ranks.select("row", "at", "rank", F.lit(True).alias("alone"), F.lit(min_lines).alias("span"))
    placed = runs.unionByName(single).join(every.select("row", "id", "at"), ["row", "at"])
    place = F.struct(F.col("id").isNotNull(), "id", "row", "at")
    first = placed.groupBy("span", "rank").agg(F.min(place).alias("first"))
    later = placed.join(first, ["span", "rank"]).where(F.col("alone") & (place != F.col("first")))
    covered = later.select("row", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("span") - 1)).alias("at")).distinct()
    removed = covered.join(every.select("row", "at", "no"), ["row", "at"]).groupBy("row").agg(F.collect_set("no").alias("removed"))
    split = F.split("text", "\n")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.when(F.size(gone) == 0, F.col("text")).otherwise(
        F.array_join(F.filter(split, lambda line, no: ~F.array_contains(gone, no)), "\n")
    )
    return texts.join(removed, "row", "left").select(
        F.col("id").alias(id_col), F.when(F.col("text") == "", 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"), kept.alias("kept"),
    )
