"""Removal of passages that an earlier document already has.

Every window of consecutive words belongs to the stretch of text around its
smallest word group, its anchor.  Equal windows have equal anchors, so stretches
whose anchor occurs in several documents are dealt into shards by anchor, and a
compressed full-text index of each shard finds the windows they share.  An anchor
with more text than one index holds has its windows dealt out one by one instead.
Equal texts are looked at once, and texts travel compressed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.shared import discard, written
from eventcurate.llm.word_index import WordIndex
from eventcurate.llm.words import Words, slice_bounds, split_words, text_slices

WINDOW = 13
ANCHOR = 4  # words of an anchor
INDEX_WORDS = 400_000  # words that one index holds, give or take one anchor
WORD_BYTES = 8  # of each word's hash
NO_ID = (1 << 63) - 1  # a null id counts as larger than all others


def stretches(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, windows, anchor) of the runs of windows that share an anchor, in order."""
    anchor_words = min(ANCHOR, size)
    grams, at = words.windows(hashes, anchor_words)
    _, starts = words.windows(hashes, size)
    if not len(starts):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    by_word = np.zeros(len(hashes), np.uint64)
    by_word[at] = grams
    choices = size - anchor_words + 1
    place = starts + np.lib.stride_tricks.sliding_window_view(by_word, choices)[starts].argmin(axis=1)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], np.diff([*first, len(starts)]), by_word[place[first]]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text compressed, with its size in bytes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        yield pa.RecordBatch.from_pydict({
            "row": batch.column("row"), "id": batch.column("id"), "size": pc.binary_length(texts).cast(pa.int64()),
            "packed": pa.array([codec.compress(text.as_buffer(), asbytes=True) for text in texts], pa.binary()),
        })


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    """The texts of a batch in slices, as from :func:`text_slices`."""
    codec, packed, sizes = pa.Codec("zstd"), batch.column("packed"), batch.column("size").to_numpy()
    for at, to in slice_bounds(sizes):
        data = b"".join(codec.decompress(packed[i].as_buffer(), int(sizes[i]), asbytes=True) for i in range(at, to))
        offsets = np.concatenate([[0], np.cumsum(sizes[at:to])]).astype(np.int64)
        yield at, pa.LargeStringArray.from_buffers(to - at, pa.py_buffer(offsets), pa.py_buffer(data))


def _anchors(size: int):
    """A batch's anchors: those that several of its texts have, and one text for each to compare with other batches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors, owners = batch.column("key").to_numpy(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, texts in text_slices(batch.column("text")):
                words = split_words(texts)
                first, _, anchor = stretches(words, words.hashes(), size)
                document = np.searchsorted(words.first, first, "right") - 1
                anchors.append(anchor)
                owners.append(keys[document + row])
            anchor, owner = np.concatenate(anchors), np.concatenate(owners)
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            anchor, owner = anchor[new], owner[new]
            unique, at, inverse, counts = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            shared = counts[inverse] > 1
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array(np.concatenate([unique, anchor[shared]]).view(np.int64)),
                "key": pa.array(np.concatenate([owner[at], owner[shared]])),
                "shared": pa.array(np.repeat([False, True], [len(unique), shared.sum()])),
            })

    return find


def _cut_out(size: int):
    """The stretches of each document whose anchor is in its list, as word hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("anchors")
            for row, texts in _unpacked(batch):
                words = split_words(texts)
                hashes = words.hashes()
                first, windows, anchor = stretches(words, hashes, size)
                document = np.searchsorted(words.first, first, "right") - 1
                part = lists.slice(row, len(texts))
                wanted = part.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(len(texts)), [len(x) for x in part])
                mix = lambda a, d: a ^ (d.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                chosen = np.flatnonzero(np.isin(mix(anchor, document), mix(wanted, owner)))
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").take(pa.array(document[chosen] + row)),
                    "id": batch.column("id").take(pa.array(document[chosen] + row)),
                    "start": pa.array((first - words.first[document])[chosen]),
                    "anchor": pa.array(anchor[chosen].view(np.int64)),
                    "content": pa.array(
                        [hashes[a : a + n + size - 1].astype("<u8").tobytes() for a, n in zip(first[chosen], windows[chosen])], pa.binary()
                    ),
                })

    return cut


def _index(size: int, index_words: int):
    """For each stretch, the smallest id that has each of its windows; rows come sorted by anchor."""

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        texts = [np.frombuffer(r[1], "<u8") for r in rows]
        index = WordIndex(texts, size)
        start, low, high = index.repeated_windows(size)
        owner = np.searchsorted(index.ends, index.suffixes)  # stretch of each suffix
        least = np.array([r[2] for r in rows])
        edges, group = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
        smallest = np.minimum.reduceat(np.append(least[owner], NO_ID), edges.ravel("F"))[::2] if len(start) else low
        found = least[np.searchsorted(index.ends, np.arange(len(index.joined)))]
        found[start] = smallest[group.ravel()]
        begins = np.concatenate([[0], index.ends[:-1] + 1])
        out = [(r[0], r[3], found[a : a + len(t) - size + 1]) for r, a, t in zip(rows, begins, texts)]
        out = [(a, h, s) for (a, h, s), r in zip(out, rows) if (s < r[4]).any()]
        return pa.RecordBatch.from_pydict({
            "anchor": pa.array([x[0] for x in out], pa.int64()), "hashed": pa.array([x[1] for x in out], pa.int64()),
            "smallest": pa.array([x[2].tolist() for x in out], pa.list_(pa.int64())),
        })

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, words = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "least", "hashed", "most"))):
                if words > index_words and row[0] != rows[-1][0]:
                    yield flush(rows)
                    rows, words = [], 0
                rows.append(row)
                words += len(row[1]) // WORD_BYTES
        if rows:
            yield flush(rows)

    return search


def _remove(size: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed, copies = [], [], [], batch.column("copy").to_pylist()
            for row, texts in _unpacked(batch):
                words = split_words(texts)
                for d, covered in enumerate(batch.column("covered").slice(row, len(texts)).to_pylist()):
                    a, b = words.first[d], words.first[d + 1]
                    keep = np.full(b - a, not copies[row + d] or b - a < size)
                    for start in covered or ():
                        keep[start : start + size] = False
                    at = a + np.flatnonzero(keep)
                    kept.append(b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[at], words.ends[at])).decode())
                    n_words.append(b - a)
                    n_removed.append(b - a - len(at))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string()),
            })

    return remove


def _whole(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias(id_col)


def _crowded(found: DataFrame, index_words: int) -> DataFrame:
    """Anchors whose different stretches have more than ``index_words`` words; a corpus has few of them for its size."""
    sizes = found.select("anchor", "hashed", F.octet_length("content").alias("bytes"))
    above = lambda rows: rows.groupBy("anchor").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > WORD_BYTES * index_words).select("anchor")
    # Equal stretches count once, but only large anchors are looked at so closely.
    return written(above(sizes.join(F.broadcast(above(sizes)), "anchor", "left_semi").distinct()), "crowded_anchors")


def _smallest_by_window(distinct: DataFrame, size: int) -> DataFrame:
    """For each stretch and offset, the smallest id that has the window there; equal windows meet by their content."""
    places = F.sequence(F.lit(0), (F.octet_length("content") / WORD_BYTES).cast("int") - size)
    cut = F.transform(places, lambda at: F.substring(F.col("content"), at * WORD_BYTES + 1, F.lit(WORD_BYTES * size)))
    windows = distinct.select("anchor", "hashed", "least", F.posexplode(cut).alias("offset", "window"))
    smallest = windows.groupBy("window").agg(F.min("least").alias("smallest"))
    return windows.join(smallest, "window").select("anchor", "hashed", "offset", F.col("smallest").alias("least"))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, index_words: int = INDEX_WORDS
) -> DataFrame:
    """One row for each document: its id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by a space.

    A word goes if it lies in ``window`` consecutive words that also occur in a
    document with a smaller id.  All windows are judged on the given texts.
    Rows that share an id do not remove from each other.  Ids are whole numbers; a
    null id is larger than all others.  Null and empty texts have no words.
    """
    spark = docs.sparkSession
    # Rows are known by a hash of id and text, so each step reads the documents anew and no copy of them is kept.
    # Rows that share both are copies, and the same words go from each.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    packed = texts.withColumn("row", F.xxhash64("id", "text")).mapInArrow(_packed, f"row long, id {kind}, size long, packed binary")
    # Of equal texts only the first is searched; from the others all windows go.
    names = written(
        keyed.select(_whole("id"), F.xxhash64("id", "text").alias("row"), "key", F.crc32(F.col("text").cast("binary")).alias("check")), "text_names"
    )
    firsts = names.groupBy("key", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("row", "id").alias("row"))
    copied = firsts.where("first < last").select("key", "check", "first")
    copies = names.join(copied, ["key", "check"]).where("id > first").select("row").distinct()

    anchors = written(keyed.select("key", "text").mapInArrow(_anchors(window), "anchor long, key long, shared boolean"), "passage_anchors")
    same = Window.partitionBy("anchor")
    across = anchors.where("not shared").select("anchor", "key", F.min("key").over(same).alias("low"), F.max("key").over(same).alias("high"))
    wanted = across.where("low < high").select("key", "anchor").unionByName(anchors.where("shared").select("key", "anchor"))
    wanted = wanted.groupBy("key").agg(F.collect_set("anchor").alias("anchors")).join(firsts.select("key", "row"), "key").select("row", "anchors")
    found = written(
        packed.withColumn("id", _whole("id")).join(wanted, "row")
        .mapInArrow(_cut_out(window), "row long, id long, start long, anchor long, content binary")
        .withColumn("hashed", F.xxhash64("content")), "passage_stretches",
    )
    discard(anchors)
    distinct = found.groupBy("anchor", "hashed", "content").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    crowded, apart = _crowded(found, index_words), None
    if not crowded.isEmpty():
        apart = _smallest_by_window(distinct.join(F.broadcast(crowded), "anchor", "left_semi"), window)
        distinct = distinct.join(F.broadcast(crowded), "anchor", "left_anti")
    shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((found.agg(F.sum(F.octet_length("content"))).first()[0] or 0) / (4 * WORD_BYTES * index_words)),
    )
    smallest = (
        distinct.repartition(shards, "anchor").sortWithinPartitions("anchor")
        .mapInArrow(_index(window, index_words), "anchor long, hashed long, smallest array<long>")
    )
    places = found.select("row", "id", "start", "anchor", "hashed")
    repeated = places.join(smallest, ["anchor", "hashed"]).select("row", "id", "start", F.posexplode("smallest").alias("offset", "least"))
    if apart is not None:
        repeated = repeated.unionByName(places.join(apart, ["anchor", "hashed"]).select("row", "id", "start", "offset", "least"))
    covered = repeated.where("least < id").groupBy("row").agg(F.collect_set(F.col("start") + F.col("offset")).alias("covered"))
    marks = covered.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    return (
        packed.join(marks, "row", "left").select("id", "size", "packed", "covered", "copy")
        .mapInArrow(_remove(window), f"id {kind}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_col)
    )
