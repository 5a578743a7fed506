"""Groups of documents whose word shingles overlap, found by T-occurrence search.

Two sets with a Jaccard similarity of at least t differ in few elements.  Dealt
into more parts than that, they agree on a whole part, so equal parts bring all
documents that may be linked into one block.  Inside a block an inverted index
is searched with DivideSkip: the short lists are merged by a heap, the long
ones are probed, and documents that reach the required overlap are linked.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.components import connected_components
from eventcurate.llm.shared import discard, rows_named, text_key, written
from eventcurate.llm.words import LOWER, mixed, sequence_hash, split_words, text_slices

MAX_COMMON = 500_000  # frequent shingles that every executor knows; they only speed up the search
COMMON_DOCUMENTS = 10
BLOCK_SHINGLES = 4_000_000  # that one search task holds; larger blocks are split
HUBS = 50
HASH_BYTES = 6  # kept of each shingle's hash


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after another, and where each document begins."""
    words = split_words(texts, fold=LOWER)
    hashes, counts = words.hashes(), words.counts
    grams, at = words.windows(hashes, size)
    document = np.repeat(np.arange(len(texts)), counts)[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [sequence_hash([hashes[i : i + 1] for i in range(words.first[d], words.first[d + 1])])[0] for d in short]
    grams = np.concatenate([grams, np.array(whole, np.uint64)]) >> np.uint64(64 - 8 * HASH_BYTES)
    document = np.concatenate([document, short])
    order = np.lexsort((grams, document))
    grams, document = grams[order], document[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return grams[new], np.searchsorted(document[new], np.arange(len(texts) + 1))


def packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def _sets(size: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                hashes, first = shingle_sets(texts, size)
                zero = np.zeros(1, np.uint64)
                sums = np.concatenate([zero, np.cumsum(mixed(hashes), dtype=np.uint64)])
                more = np.concatenate([zero, np.cumsum(mixed(hashes + np.uint64(1)), dtype=np.uint64)])
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").slice(row, len(texts)),
                    "id": batch.column("id").slice(row, len(texts)),
                    "text_key": batch.column("text_key").slice(row, len(texts)),
                    "n": pa.array(np.diff(first)),
                    "key": pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    "key2": pa.array((more[first[1:]] - more[first[:-1]]).view(np.int64)),
                    "shingles": pa.array([packed(hashes[a:b]) for a, b in zip(first, first[1:])], pa.binary()),
                })

    return make


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that more than two documents of a batch have, with how many.

    Pairs of copies, which are most repetitions, say nothing about what is common.
    """
    for batch in batches:
        hashes = unpacked(b"".join(batch.column("shingles").to_pylist()))
        shingles, counts = np.unique(hashes, return_counts=True)
        several = counts > 2
        yield pa.RecordBatch.from_pydict({
            "shingle": pa.array(shingles[several].view(np.int64)), "n": pa.array(counts[several].astype(np.int64))
        })


def part_schemes(percent: int, levels: int = 60) -> list[tuple[int, int, int]]:
    """By level: (smallest larger set, most differing elements, parts) of linked pairs whose larger set is of this level.

    There are enough parts that a set nearly always fills more of them than can differ.
    """
    out = []
    for level in range(levels):
        least, end = (math.ceil(4 * 1.4**k) for k in (level, level + 1))
        differ = 2 * (end - 1) * (100 - percent) // (100 + percent)
        n = percent * least / 100

        def surely_filled(parts: int) -> float:
            empty = parts * math.exp(-n / parts)
            return parts - empty - 3 * math.sqrt(empty)

        low, high = differ + 1, 4 * differ + 4
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if surely_filled(middle) > differ else (middle + 1, high)
        out.append((least, differ, low))
    return out


def part_keys(shingles: np.ndarray, common: np.ndarray, percent: int, schemes: list[tuple[int, int, int]]) -> np.ndarray:
    """Keys of a set's parts; any two linked sets that are not equal have a key in common.

    Parts hold only rare shingles unless these fill too few parts to be sure of an equal one.
    """
    n, keys = len(shingles), []
    level = max(0, bisect_right(schemes, (n, math.inf)) - 1)
    levels = [level] + [level + 1] * (100 * n >= percent * schemes[level + 1][0])
    rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles] if len(common) else shingles
    for level in levels:
        _, differ, parts = schemes[level]
        if not differ:
            continue
        for kind, chosen in enumerate((rare, shingles)):
            part = (mixed(chosen) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, mixed(chosen + np.uint64(2)))
            filled = np.flatnonzero(np.bincount(part, minlength=parts))
            keys.append(mixed(sums[filled] + mixed(filled.astype(np.uint64) + np.uint64(level * 1_000_003 + kind))))
            if len(filled) > differ:
                break
        else:
            keys.append(mixed(np.array([level + 7], np.uint64)))  # too few parts: these rare sets form one group
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _keyed(common: np.ndarray, percent: int):
    """A batch's part keys, each once with the first row that has it.

    A later row with one of its keys shares a key of their own with that row instead.
    """

    schemes = part_schemes(percent)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            found = [part_keys(unpacked(s), common, percent, schemes) for s in batch.column("shingles").to_pylist()]
            keys = np.concatenate([np.zeros(0, np.uint64), *found])
            owner = np.repeat(np.arange(len(rows)), [len(k) for k in found])
            unique, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            ties = np.unique(np.stack([owner, owner[first][inverse]]), axis=1)
            ties = ties[:, ties[0] != ties[1]]
            pair = sequence_hash([rows[t].astype(np.uint64) for t in ties])
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(np.concatenate([unique, pair, pair]).view(np.int64)),
                "row": pa.array(np.concatenate([rows[owner[first]], rows[ties[0]], rows[ties[1]]])),
            })

    return key


def linked_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the number of the first set of its group, where links have that Jaccard percentage.

    Every set is a query once.  A set leaves the index when its group is known,
    so dense groups cost little more than one list entry for each element.
    """
    lists: dict[int, list[int]] = {}
    for number, shingles in enumerate(sets):
        for shingle in shingles.tolist():
            lists.setdefault(shingle, []).append(number)
    waiting, group = [True] * len(sets), list(range(len(sets)))

    def search(query: int) -> Iterator[int]:
        elements = sets[query].tolist()
        found = []
        for shingle in elements:
            entries = lists[shingle]
            alive = [e for e in entries if waiting[e]]
            if len(alive) < len(entries):
                lists[shingle] = alive
            if alive:
                found.append(alive)
        needed = -(-percent * len(elements) // 100)
        if len(found) < needed:
            return
        found.sort(key=len)
        probed = min(needed - 1, int(needed / (0.01 * math.log2(len(found[-1]) + 1) + 1)))
        short, long = found[: len(found) - probed], found[len(found) - probed :]
        for candidate, hits in groupby(heapq.merge(*short)):
            size = len(sets[candidate])
            overlap = -(-percent * (len(elements) + size) // (100 + percent))
            count, left = sum(1 for _ in hits), len(long)
            if count + left < overlap or 100 * min(size, len(elements)) < percent * max(size, len(elements)):
                continue
            for entries in long:
                at = bisect_left(entries, candidate)
                count += at < len(entries) and entries[at] == candidate
                left -= 1
                if count >= overlap or count + left < overlap:
                    break
            if count >= overlap:
                yield candidate

    for first in range(len(sets)):
        if waiting[first]:
            waiting[first], queue = False, [first]
            while queue:
                for other in list(search(queue.pop())):
                    waiting[other], group[other] = False, first
                    queue.append(other)
    return group


def _search(percent: int):
    def search(task: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        numbers = rows.column("row").to_numpy()
        group = linked_groups([unpacked(s) for s in rows.column("shingles").to_pylist()], percent)
        return pa.table({"a": numbers, "b": numbers[np.array(group, int)]})

    return search


def _links(members: DataFrame, percent: int, most: int) -> DataFrame:
    """Edges (a, b) that connect exactly the linked documents of each block.

    A block with more than ``most`` shingles is split.  All its parts share a
    few hubs; documents that end outside the block's largest group then meet
    every part, so no link between parts is lost.
    """
    tasks = F.ceil(F.sum(F.octet_length("shingles")) / (HASH_BYTES * most)).cast("int")
    sized = members.join(members.groupBy("block").agg(tasks.alias("parts")), "block")
    sized = written(sized.withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")), "similar_blocks")
    split = sized.where("parts > 1")
    task = ["block", "part", "other"]
    run = lambda rows: rows.select(*task, "row", "shingles").groupBy(*task).applyInArrow(_search(percent), "a long, b long")
    alone = sized.withColumn("other", F.lit(0))
    if split.isEmpty():
        return run(alone)
    order = Window.partitionBy("block").orderBy(F.xxhash64("row", F.lit(1)), "row")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    hubs = split.select("block", "parts", "row", "part").withColumn("nth", F.row_number().over(order)).where(f"nth <= {HUBS}")
    hubs = split.join(hubs.select("row"), "row", "left_semi").withColumnRenamed("part", "own").select("*", every_part)
    first = written(run(alone.unionByName(hubs.where("part <> own").drop("own").withColumn("other", F.lit(0)))), "similar_links")
    groups = connected_components(first.join(split.select(F.col("row").alias("a")), "a", "left_semi"))
    placed = split.join(groups.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    largest = placed.groupBy("block", "root").count().groupBy("block").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    rest = placed.join(largest, "block").where("root <> largest")
    shares = rest.groupBy("block").agg(tasks.alias("others"))
    rest = rest.join(shares, "block").withColumn("other", F.pmod(F.xxhash64("row", F.lit(2)), F.col("others")).cast("int"))
    rest = written(rest.select("block", "row", "shingles", "parts", "other", "others"), "similar_rest")
    meeting = split.join(shares, "block").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    rows = rest.select("block", every_part, "other", "row", "shingles").unionByName(
        meeting.select("block", "part", "other", "row", "shingles")
    ).dropDuplicates(["block", "part", "other", "row"])
    return first.unionByName(run(rows))


def _components(named: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """For each of ``named`` (row, id, text_key, text) its ``n``, its ``root`` and the ``least`` (.., id, row) of its component."""
    kind = named.schema["id"].dataType.simpleString()
    sets = written(
        named.mapInArrow(_sets(words), f"row long, id {kind}, text_key long, n long, key long, key2 long, shingles binary"), "shingle_sets"
    )
    counted = sets.select("shingles").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counted.where(F.col("n") >= COMMON_DOCUMENTS).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON)
    common = np.sort(common.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))

    # Equal sets are one node: the first row that has the set.
    nodes = sets.where("n > 0").groupBy("key", "key2", "n").agg(F.min("row").alias("node"))
    nodes = written(nodes, "shingle_nodes")
    keyed = sets.where("n > 0").select("row", "shingles").mapInArrow(_keyed(common, percent), "key long, row long")
    previous = F.lag("row").over(Window.partitionBy("key").orderBy("row"))
    blocks = connected_components(keyed.select(F.col("row").alias("a"), previous.alias("b")).where("b is not null"))
    blocks = blocks.join(nodes.select("node"), "node").select(F.col("node").alias("row"), F.col("root").alias("block"))
    members = sets.select("row", "shingles").join(blocks, "row")
    groups = connected_components(_links(members, percent, block_shingles))

    placed = written(
        sets.select("row", "id", "text_key", "n", "key", "key2").join(nodes.drop("n"), ["key", "key2"], "left")
        .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node", "row")), "similar_rows",
    )
    discard(sets, nodes)
    smallest = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least"))
    return placed.join(smallest, "root")


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row for each document: its id, ``n_shingles`` and ``component_id``.

    A document's set has its distinct shingles of ``words`` lower-cased words;
    a shorter text is one shingle, and one without words is empty and linked
    with nothing.  Documents are linked if 100 * intersection >= percent *
    union.  ``component_id`` is the smallest id reachable by links, null ids
    coming last.
    """
    found = _components(_named(docs, id_col, text_col), words, percent, block_shingles)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("least.id").alias("component_id"))


def drop_similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """The row with the smallest id of each group of :func:`similar_documents`, with all columns.

    Documents without words are no copies of each other: all of them stay.
    """
    found = _components(_named(docs, id_col, text_col), words, percent, block_shingles)
    least = F.col("least.row") == F.col("row")
    chosen = found.groupBy("id", "text_key").agg(
        F.max(least).alias("stays"), F.when(F.max("n") == 0, F.lit(0)).otherwise(F.count("*")).alias("copies")
    ).where("stays")
    chosen = written(chosen, "similar_kept")
    wordless = docs.where(F.coalesce(F.col(text_col), F.lit("")).rlike(r"^[ \t-\r]*$"))
    return rows_named(docs, chosen, id_col, text_col).unionByName(wordless)
