"""Near copies of documents, found by min-max hashing.

A hash function puts the shingles of all documents in one random order.  Two sets
agree on their first shingle with the probability of their Jaccard similarity, and
so they do on their last one: keeping both gives two signature values for each
function.  Values are grouped in bands, and documents with an equal band are
candidates.  All candidates are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.arrays import spans
from eventcurate.llm.components import connected_components
from eventcurate.llm.shared import discard, written
from eventcurate.llm.similar_documents import packed, shingle_sets, unpacked
from eventcurate.llm.words import sequence_hash, text_slices

BAND = 4  # values of a band
MISSED = 1e-6  # chance that two documents just similar enough have no equal band
TASK_SHINGLES = 2_000_000  # compared by one task; larger groups of candidates are split
HUBS = 50


def bands_needed(percent: int, size: int = BAND, missed: float = MISSED) -> int:
    """Bands that let at most ``missed`` of the pairs with this Jaccard percentage go unseen; an even number."""
    if percent >= 100:
        return 2
    return 2 * int(np.ceil(np.log(missed) / np.log(1 - (percent / 100) ** size) / 2))


def min_max_bands(hashes: np.ndarray, first: np.ndarray, bands: int, size: int = BAND) -> np.ndarray:
    """``bands`` values for each non-empty set; set i has the hashes first[i] .. first[i + 1] - 1.

    One band holds the smallest values under ``size`` functions, the next one the largest under the same.
    """
    odd = np.random.default_rng(11).integers(0, 1 << 63, (bands // 2, size, 2), np.uint64)
    out = np.zeros((bands, len(first) - 1), np.uint64)
    for pair, functions in enumerate(odd):
        least, most = [], []
        for factor, offset in functions:
            order = (hashes ^ offset) * (factor | np.uint64(1))
            order ^= order >> np.uint64(32)
            order *= np.uint64(0x9E3779B97F4A7C15)
            least.append(np.minimum.reduceat(order, first[:-1]))
            most.append(np.maximum.reduceat(order, first[:-1]))
        out[2 * pair] = sequence_hash([*least, np.full(len(first) - 1, 2 * pair, np.uint64)])
        out[2 * pair + 1] = sequence_hash([*most, np.full(len(first) - 1, 2 * pair + 1, np.uint64)])
    return out.T


def _signed(words: int, bands: int):
    """Each document's shingles, a digest of the whole set, and its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                hashes, first = shingle_sets(texts, words)
                sizes = np.diff(first)
                filled = np.flatnonzero(sizes)
                found = min_max_bands(hashes, np.append(first[filled], len(hashes)), bands) if len(filled) else np.zeros((0, bands), np.uint64)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").slice(row, len(texts)), "id": batch.column("id").slice(row, len(texts)),
                    "n": pa.array(sizes), "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel().view(np.int64))),
                    "shingles": pa.array([packed(hashes[a:b]) for a, b in zip(first, first[1:])], pa.binary()),
                })

    return sign


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of a batch for each band value, and ties (with a key of their own) of other rows to it.

    However many documents share a value, only one of each batch is compared with other batches.
    """
    for batch in batches:
        rows, lists = batch.column("row").to_numpy(), batch.column("bands")
        values = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        unique, first, inverse = np.unique(values, return_index=True, return_inverse=True)
        ties = np.unique(np.stack([owner, owner[first][inverse]]), axis=1)
        ties = ties[:, ties[0] != ties[1]]
        key = sequence_hash([rows[t].astype(np.uint64) for t in ties]).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(np.concatenate([unique, key, key])),
            "row": pa.array(np.concatenate([rows[owner[first]], rows[ties[0]], rows[ties[1]]])),
        })


def linked_groups(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set of its group; linked sets have that Jaccard percentage.

    Set i has the hashes first[i] .. first[i + 1] - 1.  A linked set lacks few of
    another's elements, so it has one of its few rarest: only sets that do are
    compared.  A set leaves the index when its group is known.
    """
    sizes, n = np.diff(first), len(first) - 1
    _, element, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(n), sizes)
    element = rarity[element]
    element = element[np.lexsort((element, owner))]  # rarest first
    group, waiting, marked = np.arange(n), np.ones(n, bool), np.zeros(len(counts), bool)
    indexed = 0

    def index() -> tuple[np.ndarray, np.ndarray]:
        alive = np.flatnonzero(waiting[owner])
        order = alive[np.argsort(element[alive], kind="stable")]
        return owner[order], np.concatenate([[0], np.cumsum(np.bincount(element[order], minlength=len(counts)))])

    for start in range(n):
        if not waiting[start]:
            continue
        waiting[start], queue = False, [start]
        while queue:
            left = int(waiting.sum())
            if not left:
                return group
            if 2 * left < indexed or not indexed:
                (lists, begins), indexed = index(), left
            query = queue.pop()
            own = element[first[query] : first[query + 1]]
            rare = own[: len(own) - -(-percent * len(own) // 100) + 1]
            found = np.unique(lists[spans(begins[rare], begins[rare + 1] - begins[rare])])
            size = sizes[found]
            found = found[waiting[found] & (100 * np.minimum(size, len(own)) >= percent * np.maximum(size, len(own)))]
            if not len(found):
                continue
            size = sizes[found]
            marked[own] = True
            shared = np.add.reduceat(marked[element[spans(first[found], size)]].astype(np.int64), np.cumsum(size) - size)
            marked[own] = False
            linked = found[100 * shared >= percent * (size + len(own) - shared)]
            waiting[linked], group[linked] = False, start
            queue.extend(linked.tolist())
    return group


def _confirm(percent: int):
    def confirm(task: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        sets = [unpacked(s) for s in rows.column("shingles").to_pylist()]
        numbers = rows.column("row").to_numpy()
        group = linked_groups(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), percent)
        return pa.table({"a": numbers, "b": numbers[group]})

    return confirm


def _confirmed(members: DataFrame, percent: int, most: int) -> DataFrame:
    """Links (a, b) that connect exactly the similar documents of each block (block, row, n, shingles).

    A block with more than ``most`` shingles is dealt to several tasks.  In a
    group of copies nearly all are linked to some of the same few documents,
    which all tasks get.  What is left outside the block's largest group after
    that is compared with every part of the block, so no link is lost.
    """
    task = ["block", "part", "other"]
    compare = lambda rows: rows.select(*task, "row", "shingles").groupBy(*task).applyInArrow(_confirm(percent), "a long, b long")
    share = lambda salt, of: F.pmod(F.xxhash64("row", F.lit(salt)), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    parts = members.groupBy("block").agg(F.ceil(F.sum("n") / most).cast("int").alias("parts"))
    placed = written(members.join(parts, "block").withColumn("part", share(1, "parts")).withColumn("other", F.lit(-1)), "near_blocks")
    large = placed.where("parts > 1")
    if large.isEmpty():
        return compare(placed)
    hubs = large.withColumn("nth", F.row_number().over(Window.partitionBy("block", "part").orderBy(F.xxhash64("row"), "row")))
    hubs = hubs.where(F.col("nth") <= F.ceil(F.lit(HUBS) / F.col("parts"))).withColumnRenamed("part", "own")
    hubs = hubs.select("*", every("parts").alias("part")).where("part <> own")
    links = written(compare(placed.unionByName(hubs.select(placed.columns))), "near_links")
    groups = connected_components(links.join(large.select(F.col("row").alias("a")), "a", "left_semi"))
    grouped = large.drop("part", "other").join(groups.withColumnRenamed("node", "row"), "row", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "row"))
    largest = grouped.groupBy("block", "root").count().groupBy("block").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    rest = written(grouped.join(largest, "block").where("root <> largest").drop("root", "largest"), "near_rest")
    shares = rest.groupBy("block").agg(F.ceil(F.sum("n") / most).cast("int").alias("others"))
    rest = rest.join(shares, "block").withColumn("other", share(2, "others"))
    pairs = rest.select("block", every("parts").alias("part"), "other", "row", "shingles").unionByName(
        large.drop("other").join(shares, "block").select("block", "part", every("others").alias("other"), "row", "shingles")
    )
    return links.unionByName(compare(pairs.dropDuplicates(["block", "part", "other", "row"])))


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """One row for each document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set has its distinct shingles of ``words`` lower-cased words; a
    shorter text is one shingle, and a null, empty or blank one has none and is
    linked with nothing.  Documents are linked if 100 * intersection >= percent *
    union.  ``component_id`` is the smallest id reachable by links, null ids
    coming last; ``kept`` says whether it is the document's own.  Rows that share
    an id are documents of their own, but all of them are kept.
    """
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, id {kind}, n long, bands array<long>, shingles binary"
    sets = written(
        named.mapInArrow(_signed(words, bands_needed(percent)), schema).withColumn("digest", F.when(F.col("n") > 0, F.md5("shingles"))), "near_sets"
    )
    # Equal sets are one node, named after its first row.
    nodes = written(sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("node")), "near_nodes")
    first = sets.select("row", "bands").join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    previous = F.lag("row").over(Window.partitionBy("key").orderBy("row"))
    candidates = first.mapInArrow(_band_rows, "key long, row long").select(F.col("row").alias("a"), previous.alias("b"))
    blocks = connected_components(candidates.where("b is not null")).select(F.col("node").alias("row"), F.col("root").alias("block"))
    # Always the join that suits large inputs: what it moves then grows in step with the documents.
    members = sets.select("row", "n", "shingles").join(blocks.hint("merge"), "row")
    groups = connected_components(_confirmed(members, percent, task_shingles))
    placed = written(
        sets.select("row", "id", "n", "digest").join(nodes, "digest", "left").join(groups, "node", "left")
        .select("row", "id", "n", F.coalesce("root", "node", "row").alias("root")), "near_rows",
    )
    discard(sets, nodes)
    smallest = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id"))["id"].alias("component_id"))
    return placed.join(smallest, "root").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
