"""Ranked search with an index that is stratified by document length.

A document's score depends on its length only through a small whole number, its
normaliser m.  Documents with equal m form a stratum, whose postings are sorted
by term frequency: a term adds the same to all documents of a stratum that have
it equally often, so this impact is computed once.  The largest impacts bound
what any document of a stratum can score.  Strata are visited from the highest
bound down, until no bound reaches the worst score that is still kept.

Each task indexes and searches its own documents; only its best rows move on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.arrays import spans, summed
from eventcurate.llm.shared import written
from eventcurate.llm.words import LOWER, split_words, text_slices

QUERY_BLOCK = 10_000  # queries that are searched together; a larger set takes several rounds
SHARD_POSTINGS = 2_000_000  # of one index in memory
FIRST_DOCUMENTS = 200  # visited before the first look at the bounds
NO_ID = (1 << 63) - 1  # a null id ranks after all others
# Terms consist of ASCII letters and digits and of everything outside ASCII.
BETWEEN = np.array([not (b >= 0x80 or chr(b).isalnum()) for b in range(256)])


def term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms in each text, document, number in ``terms``, occurrences) for the sorted hashes ``terms``."""
    words = split_words(texts, BETWEEN, LOWER)
    hashes = words.hashes()
    number = np.searchsorted(terms, hashes)
    known = np.flatnonzero(terms[np.minimum(number, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, int)
    document = np.repeat(np.arange(len(texts)), words.counts)[known]
    pairs, tf = np.unique(document * max(1, len(terms)) + number[known], return_counts=True)
    return words.counts, pairs // max(1, len(terms)), pairs % max(1, len(terms)), tf


def _postings(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                length, document, term, tf = term_counts(texts, terms)
                first = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, len(texts)), "n": pa.array(length),
                    "terms": pa.ListArray.from_arrays(first, pa.array(term.astype(np.int32))),
                    "tfs": pa.ListArray.from_arrays(first, pa.array(tf.astype(np.int32))),
                })

    return count


class StratifiedIndex:
    """Postings of some documents by term, stratum and falling term frequency."""

    def __init__(self, ids: np.ndarray, normaliser: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray) -> None:
        self.ids = ids
        m, stratum = np.unique(normaliser, return_inverse=True)
        self.documents = np.bincount(stratum)
        document = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-tfs, stratum[document], terms))
        self.document, term, tf = document[order], terms[order], tfs[order].astype(np.int64)
        layer = stratum[self.document]
        edge = np.ones((2, len(term)), bool)  # where a group of one term and stratum, or of one frequency in it, begins
        edge[0, 1:] = (term[1:] != term[:-1]) | (layer[1:] != layer[:-1])
        edge[1, 1:] = edge[0, 1:] | (tf[1:] != tf[:-1])
        run = np.flatnonzero(edge[1])
        impacts = 1_000_000_000 * tf[run] // (1000 * tf[run] + 12 * m[layer[run]])
        self.impact = np.repeat(impacts, np.diff([*run, len(term)]))
        self.group = np.flatnonzero(edge[0])
        self.length = np.diff([*self.group, len(term)])
        self.layer, self.best, self.term = layer[self.group], self.impact[self.group], term[self.group]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of (scores, ids), which are sorted, and of the documents here; sums stay exact in doubles."""
        low, high = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        group = spans(low, high - low)
        weight = np.repeat(weights, high - low)
        bounds = np.bincount(self.layer[group], self.best[group] * weight, len(self.documents))
        order = np.argsort(-bounds, kind="stable")
        at, enough = 0, int(np.searchsorted(np.cumsum(self.documents[order]), FIRST_DOCUMENTS)) + 1
        while at < len(order):
            needed = scores[-1] if len(scores) == k else 1
            end = min(at + enough, int(np.searchsorted(-bounds[order], -needed, "right")))
            if end <= at:
                break
            visited = np.zeros(len(order), bool)
            visited[order[at:end]] = True
            chosen = np.flatnonzero(visited[self.layer[group]])
            length = self.length[group[chosen]]
            place = spans(self.group[group[chosen]], length)
            found, document = np.unique(self.document[place], return_inverse=True)
            total = np.bincount(document, self.impact[place] * np.repeat(weight[chosen], length), len(found))
            better = total >= needed
            scores, ids = np.concatenate([scores, total[better].astype(np.int64)]), np.concatenate([ids, self.ids[found[better]]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            at, enough = end, 4 * enough
        return scores, ids


def _search(queries: list[tuple[np.ndarray, np.ndarray]], average: tuple[int, int], k: int):
    """The best documents of a task for each query (terms, weights); ``average`` is (documents, terms) of the corpus."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        waiting: list[pa.RecordBatch] = []

        def visit() -> None:
            column = lambda name: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in waiting])
            values = lambda name: np.concatenate([b.column(name).flatten().to_numpy() for b in waiting])
            sizes = np.concatenate([b.column("terms").value_lengths().to_numpy() for b in waiting])
            normaliser = 75 + 25 * column("n") * average[0] // average[1]
            index = StratifiedIndex(column("id"), normaliser, sizes, values("terms"), values("tfs"))
            for q, (terms, weights) in enumerate(queries):
                best[q] = index.search(terms, weights, k, *best[q])
            waiting.clear()

        held = 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= SHARD_POSTINGS:
                visit()
                held = 0
        if held:
            visit()
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best])),
            "id": pa.array(np.concatenate([nothing, *(i for _, i in best)])),
            "score": pa.array(np.concatenate([nothing, *(s for s, _ in best)])),
        })

    return search


def _search_block(docs: DataFrame, block: list, kind: str, k: int) -> DataFrame:
    texts = pa.array([row["text"] or "" for row in block], pa.large_string())
    words = split_words(texts, BETWEEN, LOWER)
    terms = np.unique(words.hashes())
    _, query, term, repeats = term_counts(texts, terms)
    postings = written(docs.mapInArrow(_postings(terms), "id long, n long, terms array<int>, tfs array<int>"), "search_postings")
    holding, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(terms), np.int64)
    if len(terms) and length:
        frequency = summed(postings.select("terms"), lambda b: np.bincount(b.column("terms").flatten().to_numpy(), minlength=len(terms)), "long")
    weights = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    first = np.searchsorted(query, np.arange(len(block) + 1))
    queries = [(term[a:b], weights[term[a:b]] * repeats[a:b]) for a, b in zip(first, first[1:])]
    found = postings.where("n > 0").select("id", "n", "terms", "tfs").mapInArrow(
        _search(queries, (holding, max(length, 1)), k), "query long, id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, row["id"]) for n, row in enumerate(block)], f"query long, query_id {kind}")
    return ranked.join(names, "query").select("query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id"
) -> DataFrame:
    """The ``k`` documents that score highest for each query: (``query_id_col``, rank, ``id_col``, score).

    Terms are runs of ASCII letters and digits and of characters outside ASCII;
    A-Z count as lower case.  With N documents that have terms, L terms in all,
    df documents with the term and n terms in the document, a term adds

        w * ((10**9 * tf) // (1000 * tf + 12 * m)), m = 75 + 25 * n * N // L,
        w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))

    for each time it occurs in the query.  Equal scores rank by id, null ids last.
    Null and wordless texts match nothing; only scores above 0 are returned.
    Ids of documents are whole numbers.  Each row of ``queries`` is answered on
    its own, also if its id is null or repeated.  Queries are taken in blocks of
    ``QUERY_BLOCK``, each with one pass over the texts; the index holds the terms
    of the block and all documents.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    kind = queries.schema[query_id_col].dataType.simpleString()
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(text_col).alias("text")).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    while block := list(islice(asked, QUERY_BLOCK)):
        found = found.unionByName(_search_block(texts, block, kind, k))
    return found.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
