"""Exact deduplication by Grace hashing.

Documents are reduced to one record for each text and task, spilled to files,
and dealt into buckets by a hash of the text.  A bucket with more distinct text
than fits in memory is dealt again by another hash, until every bucket fits an
open-addressing table that compares complete texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventcurate.llm.shared import discard, rows_named, text_key, written

BUCKET_BYTES = 64 << 20  # distinct text that one table may hold
MAX_LEVELS = 32


class ContentTable:
    """Open addressing with linear probing; an entry matches only when its whole text is equal."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.texts: list[str] = []
        self.bytes = 0

    def place(self, hashed: int, text: str) -> tuple[int, bool]:
        """The entry of ``text``, and whether it is new."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == hashed and self.texts[entry] == text:
                return entry, False
            at = (at + 1) & mask
        self.slots[at] = entry = len(self.texts)
        self.hashes.append(hashed)
        self.texts.append(text)
        self.bytes += len(text)
        if 3 * len(self.texts) > 2 * len(self.slots):
            self._grow()
        return entry, True

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, hashed in enumerate(self.hashes):
            at = hashed & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry


def _strip_copies(limit: int):
    """Keep a text only where its task meets it first; later copies name that row in ``first_row``."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first_rows = ContentTable(), []
        for batch in batches:
            texts, firsts = [], []
            for row, hashed, text in zip(*(batch.column(c).to_pylist() for c in ("row_id", "hashed", "content"))):
                if table.bytes > limit:
                    table, first_rows = ContentTable(), []
                entry, new = table.place(hashed, text)
                if new:
                    first_rows.append(row)
                texts.append(text if new else None)
                firsts.append(first_rows[entry])
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["content"] = pa.array(texts, pa.string())
            columns["first_row"] = pa.array(firsts, pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return strip


def _name_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each record of one bucket, the first record that has the same text."""
    table, leaders = ContentTable(), []
    for batch in batches:
        rows, found = batch.column("row_id").to_pylist(), []
        for row, hashed, text in zip(rows, batch.column("hashed").to_pylist(), batch.column("content").to_pylist()):
            entry, new = table.place(hashed, text)
            if new:
                leaders.append(row)
            found.append(leaders[entry])
        yield pa.RecordBatch.from_pydict({"first_row": pa.array(rows, pa.int64()), "leader": pa.array(found, pa.int64())})


def _leaders(records: DataFrame, limit: int, level: int = 0) -> DataFrame:
    """(first_row, leader) of all records; buckets over ``limit`` bytes of distinct text go one level down."""
    spark = records.sparkSession
    total = records.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * total / limit))
    dealt = records.withColumn("bucket", F.pmod(F.xxhash64("hashed", F.lit(level)), F.lit(buckets)).cast("int"))
    crowded = (
        dealt.groupBy("bucket", "hashed").agg(F.max("n_bytes").alias("n_bytes"))
        .groupBy("bucket").agg(F.sum("n_bytes").alias("distinct_bytes"), F.count("*").alias("texts"))
        .where((F.col("distinct_bytes") > limit) & (F.col("texts") > 1)).select("bucket")
    )
    deeper = None
    if level < MAX_LEVELS and 2 * total > limit and not crowded.isEmpty():
        crowded = written(crowded, "exact_copies_crowded")
        spilled = written(dealt.join(crowded, "bucket", "left_semi").drop("bucket"), "exact_copies_spill")
        deeper = _leaders(spilled, limit, level + 1)
        dealt = dealt.join(crowded, "bucket", "left_anti")
    found = (
        dealt.select("bucket", "row_id", "hashed", "content").repartitionById(buckets, "bucket")
        .mapInArrow(_name_leaders, "first_row long, leader long")
    )
    return found if deeper is None else found.unionByName(deeper)


def _grouped(docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int) -> DataFrame:
    """One row for each document with its group."""
    content = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id_col).alias("id"),
        text_key(text_col).alias("text_key"),
        F.sha2(content, 256).alias("text_sha256"),
        (F.xxhash64(content).bitwiseAND(F.lit((1 << 62) - 1))).alias("hashed"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        content.alias("content"),
    )
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema]).add("first_row", "long")
    records = written(rows.mapInArrow(_strip_copies(bucket_bytes), schema), "exact_copies_records")
    leaders = written(_leaders(records.where(F.col("content").isNotNull()), bucket_bytes), "exact_copies_leaders")
    members = written(records.drop("content").join(leaders, "first_row"), "exact_copies_members")
    discard(records, leaders)
    groups = members.groupBy("leader").agg(
        F.max(F.struct("id", "row_id")).alias("best"), F.count("*").alias("group_size")
    )
    return members.join(groups, "leader").withColumn("kept", F.col("row_id") == F.col("best.row_id"))


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """One row for each document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when every byte is; a null text counts as empty.  Of equal
    texts the row with the largest id stays, a null id being the smallest; of
    rows that share that id exactly one stays.  An empty table gives no rows.
    """
    return _grouped(docs, id_col, text_col, bucket_bytes).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The rows that :func:`exact_copies` keeps, with all their columns."""
    grouped = _grouped(docs, id_col, text_col, bucket_bytes).where(F.col("id").eqNullSafe(F.col("best.id")))
    chosen = written(grouped.groupBy("id", "text_key").agg(F.count("*").alias("copies")), "exact_copies_kept")
    return rows_named(docs, chosen, id_col, text_col)
