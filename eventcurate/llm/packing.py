"""Packing documents into training sequences as a cutting-stock problem.

A document's tokens are cut into full sequences and a remainder.  The pieces'
length histogram is covered by patterns (multisets of lengths that
fit one sequence): a linear program chooses how often to use each pattern, and
a knapsack recursion over its dual prices proposes the next pattern.  The
rounded patterns become slots, and the k-th document of a length takes the
k-th slot of that length.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.shared import written

SEQUENCE_TOKENS = 1024
GRAIN = 4  # lengths are planned in steps of so many tokens
END_ID = 0  # closes every document
RANK_ROWS = 20_000  # rows that one ranking window holds on average
CACHED_WORDS = 400_000
# The tokenizer's published rule for splitting text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space next to other white space belongs to a run that has to be encoded whole.
_JOINED_SPACE = re.compile(r"\s \s|\s $")

Pattern = tuple[tuple[int, int], ...]  # (length class, copies)


class Encoder:
    """Token ids as little-endian 32-bit bytes, remembering the ids of frequent words."""

    def __init__(self, ranks: bytes, marks: dict[str, int]) -> None:
        """``marks`` are texts such as an end-of-text mark that have one id of their own wherever they occur."""
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=marks)
        self.encode, self.encode_marked, self.marks = encoding.encode_ordinary, encoding.encode, tuple(marks)
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return struct.pack(f"<{len(found := self.encode(text))}I", *found)

    def __call__(self, text: str) -> bytes:
        if any(mark in text for mark in self.marks):
            found = self.encode_marked(text, allowed_special="all")
            return struct.pack(f"<{len(found)}I", *found)
        single = text.count(" ") + text.count("\n") + 1 == len(text.split())
        if not single and _JOINED_SPACE.search(text):
            return self.ids(text)
        head, *rest = text.split(" ")
        words, out = self.words, [self.ids(head)]
        for word in rest:
            found = words.get(word)
            if found is None:
                found = self.ids(" " + word)
                if len(words) < CACHED_WORDS:
                    words[word] = found
            out.append(found)
        return b"".join(out)


def cuts(total: int, capacity: int) -> list[int]:
    """Where a document is cut: whole sequences, then half a sequence if the rest is longer, then the rest.

    Pieces of at most half a sequence combine with little padding whatever the lengths are.
    """
    at = list(range(0, total, capacity))
    if total - at[-1] > capacity // 2 and total - at[-1] < capacity:
        at.append(at[-1] + capacity // 2)
    return [*at, total]


def _cut(ranks: bytes, marks: dict[str, int], capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = Encoder(ranks, marks), struct.pack("<I", END_ID)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                for start, stop in pairwise(cuts(total, capacity)):
                    piece = ids[4 * start : 4 * stop]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(total)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(rows, pa.int64())),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()),
            })

    return cut


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``room``, by an unbounded knapsack recursion."""
    price = np.full(room + 1, -np.inf)
    price[sizes] = prices
    item = np.full(room + 1, -1)
    item[sizes] = np.arange(len(sizes))
    best, taken = np.zeros(room + 1), np.zeros(room + 1, int)
    for space in range(1, room + 1):
        values = best[space - 1 :: -1] + price[1 : space + 1]
        size = int(values.argmax())
        if values[size] > best[space - 1] + 1e-12:
            best[space], taken[space] = values[size], size + 1
        else:
            best[space] = best[space - 1]
    copies, space = np.zeros(len(sizes)), room
    while space > 0:
        if taken[space]:
            copies[item[taken[space]]] += 1
            space -= taken[space]
        else:
            space -= 1
    return float(best[room]), copies


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """By elimination with row pivots, free of the rounding errors that many updates gather."""
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for k in range(n):
        pivot = k + int(np.abs(both[k:, k]).argmax())
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        factors = both[:, k].copy()
        factors[k] = 0
        both -= np.multiply.outer(factors, both[k])
    return both[:, n:]


def plan_patterns(counts: dict[int, int], room: int, gap: float = 5e-4) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that exactly ``counts[size]`` slots of each size exist.

    Column generation stops when the linear program is proven to be within
    ``gap`` of its optimum.  Whole uses are taken from it; what rounding leaves
    over is packed best-fit, longest first.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n > 0), int)
    if not len(sizes):
        return []
    need = np.array([counts[s] for s in sizes], float)
    columns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    uses = (inverse * need).sum(axis=1)
    bound, center = 0.0, None  # the best lower bound so far and the prices that prove it
    for step in range(1, 40 * len(sizes) + 1):
        prices = inverse.sum(axis=0)
        # Prices near the proven ones keep the duals from swinging; plain prices are the fallback.
        for tried in [prices] if center is None else [0.9 * center + 0.1 * prices, prices]:
            value, column = _best_pattern(tried, sizes, room)
            if tried @ need > bound * value:
                bound, center = tried @ need / value, tried / value
            if prices @ column > 1 + 1e-6:
                break
        if uses.sum() <= bound * (1 + gap) or prices @ column <= 1 + 1e-6:
            break
        change = (inverse * column).sum(axis=1)
        ratios = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratios.argmin())
        columns[:, leaves] = column
        if step % 100 == 0:
            inverse = _inverse(columns)
        else:
            row = inverse[leaves] / change[leaves]
            inverse -= np.outer(change, row)
            inverse[leaves] = row
        uses = np.maximum((inverse * need).sum(axis=1), 0)
    whole = np.floor(uses + 1e-6).astype(int)
    plan: Counter[Pattern] = Counter()
    left = need.astype(int).copy()
    for column, times in zip(columns.T.astype(int), whole):
        fits = min([int(times), *(left[column > 0] // column[column > 0])])
        if fits > 0:
            plan[tuple((int(sizes[i]), int(column[i])) for i in np.flatnonzero(column))] += fits
            left -= fits * column
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]  # by free space
    bins: list[Counter[int]] = []
    for size, copies in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(copies):
            free = next((f for f in range(size, room + 1) if open_bins[f]), None)
            if free is None:
                bins.append(Counter())
                at, free = len(bins) - 1, room
            else:
                at = open_bins[free].pop()
            bins[at][size] += 1
            open_bins[free - size].append(at)
    for content in bins:
        plan[tuple(sorted(content.items()))] += 1
    return sorted(plan.items())


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row for each piece of a document: where it starts, its length, and its place in a sequence.

    Every document, an empty or null text included, ends with one END_ID and
    is covered by its pieces exactly once.  Documents longer than ``capacity``
    fill whole sequences first.  Offsets in a sequence have no gaps.  Repeated
    rows are packed as often as they occur; an empty table gives no rows.

    ``ranks_path`` names the byte-pair ranks (default: ``byte_bpe_50k.tiktoken``
    in the folder TOKENIZER_DIR).  The added tokens come from the tokenizer's
    JSON file of the same name beside it, if there is one.
    """
    spark = docs.sparkSession
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    marks, described = {}, os.path.splitext(ranks_path)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            marks = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.mapInArrow(
        _cut(ranks, marks, capacity), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )
    size = F.ceil(F.col("length") / GRAIN).cast("int")
    pieces = written(cut.withColumns({"piece": F.monotonically_increasing_id(), "size": size}), "pack_pieces")

    histogram = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count("*").alias("n")).collect()}
    slots, first_sequence, used = [], 0, Counter()
    for pattern, times in plan_patterns(histogram, capacity // GRAIN):
        for length, copies in pattern:
            slots.append((length, used[length], used[length] + times * copies, copies, first_sequence))
            used[length] += times * copies
        first_sequence += times
    # At most a few slots for each of the capacity / GRAIN lengths, however many documents there are.
    slots = F.broadcast(spark.createDataFrame(
        slots, "size int, first_rank long, end_rank long, copies int, first_sequence long"
    ))

    shares = max(1, math.ceil(sum(histogram.values()) / RANK_ROWS))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("piece"), F.lit(shares)))
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("size", "share").agg(F.count("*").alias("n")).select(
        "size", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    ranked = dealt.withColumn(
        "nth", F.row_number().over(Window.partitionBy("size", "share").orderBy("piece"))
    ).join(earlier, ["size", "share"]).withColumn("rank", F.col("earlier") + F.col("nth") - 1)
    placed = ranked.join(slots, "size").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    ).withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("copies"))
    )
    ahead = (
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
    )
