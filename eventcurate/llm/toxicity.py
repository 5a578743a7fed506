"""Toxicity scores from the nearest labelled examples under exact TF-IDF cosine.

Every word of the labelled examples is indexed: frequent ones in a dense matrix,
the others as postings.  The index is cut into blocks of similar examples and knows the
largest weight of each word in each block, so only blocks that may hold one of
the nearest examples are compared.  Copies and close variants of an example find it, and
examples that share words which tell the labels apart have votes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.llm.arrays import spans
from eventcurate.llm.quality_network import labelled_sample
from eventcurate.llm.words import LOWER, split_words, text_slices

MAX_EXAMPLES = 3000  # labelled documents of each label in the index
NEIGHBOURS = 15
AT_ONCE = 128  # documents compared together
BLOCK = 32  # examples of a block
FIRST_BLOCKS = 4  # compared first, to learn how near the nearest examples are at least
FREQUENT = 0.02  # share of the examples from which a word is kept in the dense matrix
MIN_EVIDENCE = 15.0  # likelihood-ratio statistic that makes a word a telling term
PRIOR_WEIGHT = 0.5  # similarity at which the base rate votes along
# Bytes between words: ASCII that is neither letter nor digit.
_BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, word hash, count) of every distinct lower-cased word of each document."""
    words = split_words(texts, _BETWEEN, LOWER)
    hashes = words.hashes()
    document = np.repeat(np.arange(len(texts)), words.counts)
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    return document[at], hashes[at], np.diff([*at, len(hashes)])


@dataclass
class Examples:
    """Labelled examples as unit TF-IDF vectors over all their words."""

    terms: np.ndarray  # sorted word hashes
    idf: np.ndarray
    row: np.ndarray  # a frequent term's row in ``frequent``, or -1
    place: np.ndarray  # where each example is in the blocks: block * BLOCK + place within
    frequent: np.ndarray  # weights by block, frequent term and example of the block
    frequent_most: np.ndarray  # largest weight by frequent term and block
    parts: np.ndarray  # term t, if not frequent, occurs in the blocks at parts[t] .. parts[t + 1] - 1
    blocks: np.ndarray
    most: np.ndarray  # largest weight in each of these blocks
    begins: np.ndarray  # part p has the postings begins[p] .. begins[p + 1] - 1
    examples: np.ndarray
    weights: np.ndarray
    telling_row: np.ndarray  # a telling term's row in ``telling``, or -1
    telling: np.ndarray  # unit vectors over the telling terms alone
    labels: np.ndarray
    ids: np.ndarray
    base: float  # share of label 1 where no telling term occurs
    scale: np.ndarray = None  # calibrated probability by votes

    def cosines(self, document: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Of ``n`` documents with the examples: over all words, and over the telling ones.

        Over all words, examples of blocks that hold none of the nearest have zero.
        """
        size = len(self.labels)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        # A word that no example has still makes the document longer.
        weights = (1 + np.log(counts)) * np.where(known, self.idf[at], np.log(1 + size) + 1)
        norms = np.sqrt(np.bincount(document, weights**2, n))
        document, term, weights = document[known], at[known], weights[known]
        telling = _dense(document, self.telling_row[term], weights, n, len(self.telling))
        telling /= np.maximum(np.sqrt((telling**2).sum(axis=1, keepdims=True)), 1e-12)
        weights = weights / norms[document]
        used = np.flatnonzero(telling.any(axis=0))  # documents have few of the telling terms
        return self._nearest(document, term, weights, n), telling[:, used] @ self.telling[used]

    def _nearest(self, document: np.ndarray, term: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """Cosines of ``n`` unit vectors with all examples of the blocks that may hold one of the nearest."""
        n_blocks = len(self.frequent)
        vectors = _dense(document, self.row[term], weights, n, self.frequent.shape[1])
        lengths = self.parts[term + 1] - self.parts[term]
        part = spans(self.parts[term], lengths)
        owner, weight = np.repeat(document, lengths), np.repeat(weights, lengths)
        bounds = vectors @ self.frequent_most
        bounds += np.bincount(owner * n_blocks + self.blocks[part], weight * self.most[part], n * n_blocks).reshape(n, n_blocks)
        cosines = np.zeros((n, n_blocks * BLOCK))

        def compare(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(axis=0)):
                rows = np.flatnonzero(chosen[:, block])
                cosines[rows, block * BLOCK : (block + 1) * BLOCK] = vectors[rows] @ self.frequent[block]
            inside = chosen[owner, self.blocks[part]]
            found = part[inside]
            lengths = self.begins[found + 1] - self.begins[found]
            posting = spans(self.begins[found], lengths)
            cell = np.repeat(owner[inside] * cosines.shape[1], lengths) + self.examples[posting]
            cosines.ravel()[:] += np.bincount(cell, np.repeat(weight[inside], lengths) * self.weights[posting], cosines.size)

        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS], True, axis=1)
        compare(first)
        # One more than the neighbours, since an example does not count as its own; the margin covers rounding.
        least = np.partition(cosines, -NEIGHBOURS - 1, axis=1)[:, -NEIGHBOURS - 1]
        compare(~first & (bounds >= least[:, None] - 1e-4))
        return cosines[:, self.place]

    def votes(self, whole: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's vote, its nearest examples over all words, and their cosines.

        The nearest examples vote by how near they are, and so do the nearest in
        telling words; the base rate has a small weight of its own.
        """
        found, cosines = _largest(whole)
        also, shared = _largest(telling)
        near = np.hstack([cosines, shared]).clip(0, 1)
        weights = near / (1.05 - near)
        weights[:, : found.shape[1]] *= cosines.clip(0, 1) ** 3  # common words alone say little about the label
        labels = self.labels[np.hstack([found, also])]
        vote = ((weights * labels).sum(axis=1) + PRIOR_WEIGHT * self.base) / (weights.sum(axis=1) + PRIOR_WEIGHT)
        return vote, found, cosines

    def calibrated(self, vote: np.ndarray) -> np.ndarray:
        return np.interp(vote, np.linspace(0, 1, len(self.scale)), self.scale)


def _dense(document: np.ndarray, row: np.ndarray, weights: np.ndarray, n: int, rows: int) -> np.ndarray:
    out, inside = np.zeros((n, rows), np.float32), row >= 0
    out[document[inside], row[inside]] = weights[inside]
    return out


def _largest(cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The NEIGHBOURS largest of each row in order, ties by position, and their values."""
    size = cosines.shape[1]
    keys = -np.round(cosines * 1e5).astype(np.int64) * size + np.arange(size)
    k = min(NEIGHBOURS, size)
    found = np.argpartition(keys, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(found, np.take_along_axis(keys, found, 1).argsort(axis=1), 1)
    return found, np.take_along_axis(cosines, found, 1)


def _evidence(with_term: np.ndarray, without: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """Likelihood-ratio statistic of a word's document counts in two classes."""
    total, out = with_term + without, 0
    for seen, size in ((with_term, sizes[0]), (without, sizes[1])):
        expected = total * size / sum(sizes)
        for observed, mean in ((seen, expected), (size - seen, size - expected)):
            out = out + 2 * observed * np.log(np.maximum(observed, 1e-12) / np.maximum(mean, 1e-12))
    return out


def similar_together(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows in which each block of BLOCK holds similar ones, so that its bounds are tight.

    The rows are halved along the direction in which they differ most, and each half again.
    """
    parts, out = [np.arange(len(vectors))], [np.zeros(0, int)]
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK or not vectors.shape[1]:
            out.append(part)
            continue
        rows = vectors[part] - vectors[part].mean(axis=0)
        along = rows[np.argmax((rows**2).sum(axis=1))]
        for _ in range(8):
            along = rows.T @ (rows @ along)
            along /= max(np.linalg.norm(along), 1e-12)
        part = part[np.argsort(rows @ along, kind="stable")]
        half = -(-len(part) // (2 * BLOCK)) * BLOCK
        parts += [part[half:], part[:half]]
    return np.concatenate(out)


def index_examples(texts: list[str], labels: list[int], ids: list, share: float) -> Examples:
    """All words are terms; those whose document counts differ between the labels beyond chance are telling."""
    labels_at, size = np.array(labels, float), len(labels)
    parts = [(row + d, h, c) for row, part in text_slices(pa.array(texts, pa.string())) for d, h, c in [word_sets(part)]]
    document, hashes, counts = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 3
    terms, term = np.unique(hashes, return_inverse=True)
    positive = np.bincount(term, labels_at[document], len(terms))
    both = np.bincount(term, minlength=len(terms))
    sizes = (int(labels_at.sum()), int((1 - labels_at).sum()))
    useful = _evidence(positive, both - positive, sizes) >= MIN_EVIDENCE if min(sizes) else np.zeros(len(terms), bool)
    numbered = lambda chosen: np.where(chosen, np.cumsum(chosen) - 1, -1)
    row, telling_row = numbered(both > FREQUENT * size), numbered(useful)
    idf = np.log((1 + size) / (1 + both)) + 1
    weights = (1 + np.log(counts)) * idf[term]
    telling = _dense(document, telling_row[term], weights, size, int(useful.sum()))
    silent = ~telling.any(axis=1)
    telling /= np.maximum(np.sqrt((telling**2).sum(axis=1, keepdims=True)), 1e-12)
    weights = weights / np.sqrt(np.bincount(document, weights**2, size))[document]
    n_blocks = -(-size // BLOCK)
    frequent = _dense(document, row[term], weights, n_blocks * BLOCK, int(row.max(initial=-1)) + 1)
    order = similar_together(frequent[:size])
    place = np.argsort(order)
    frequent[:size] = frequent[order]
    document_at = place[document]
    frequent = np.ascontiguousarray(frequent.reshape(n_blocks, BLOCK, frequent.shape[1]).transpose(0, 2, 1))
    rare = np.flatnonzero(row[term] < 0)
    rare = rare[np.lexsort((document_at[rare], term[rare]))]
    parts, begins = np.unique(term[rare] * n_blocks + document_at[rare] // BLOCK, return_index=True)
    most = np.maximum.reduceat(weights[rare], begins) if len(rare) else np.zeros(0)
    # Each class was sampled by itself; rates are put back to the share of label 1 among all labels.
    factor = np.where(labels_at == 1, share / max(1, sizes[0]), (1 - share) / max(1, sizes[1]))
    base = (factor @ (labels_at * silent) + 1e-4 * share) / (factor @ silent + 1e-4)
    index = Examples(
        terms, idf, row, place, frequent, np.ascontiguousarray(frequent.max(axis=2).T),
        np.searchsorted(parts, np.arange(len(terms) + 1) * n_blocks).astype(np.int32), (parts % max(1, n_blocks)).astype(np.int32),
        most.astype(np.float32), np.append(begins, len(rare)).astype(np.int32), document_at[rare].astype(np.int32), weights[rare].astype(np.float32), telling_row, np.ascontiguousarray(telling.T),
        labels_at, np.array(ids), float(base),
    )
    votes, edges = np.full(size, float(base)), np.searchsorted(document, np.arange(size + 1))
    for first in range(0, size if len(terms) else 0, AT_ONCE):
        last = min(first + AT_ONCE, size)
        a, b = edges[first], edges[last]
        cosines = index.cosines(document[a:b] - first, hashes[a:b], counts[a:b], last - first)
        for part in cosines:
            part[np.arange(last - first), np.arange(first, last)] = 0  # no example votes for itself
        votes[first:last] = index.votes(*cosines)[0]
    index.scale = _monotone(votes, labels_at, factor * size)
    return index


def _monotone(votes: np.ndarray, labels: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Observed rate of label 1 at 21 levels of the vote, each pulled to the vote itself and made non-decreasing."""
    level = np.round(votes * 20).astype(int)
    levels = np.linspace(0, 1, 21)
    rate = (np.bincount(level, factor * labels, 21) + 2 * levels) / (np.bincount(level, factor, 21) + 2)
    blocks: list[list[float]] = []
    for value in rate:
        blocks.append([value, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            (a, n), (b, m) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m]]
    return np.concatenate([[value] * int(n) for value, n in blocks])


def judge(index: Examples, texts: pa.Array) -> tuple[np.ndarray, list[list]]:
    """Scores of a slice of texts, and the ids of the nearest examples of each."""
    scores = np.full(len(texts), float(index.calibrated(index.base)))
    evidence: list[list] = [[] for _ in range(len(texts))]
    document, hashes, counts = word_sets(texts)
    edges = np.searchsorted(document, np.arange(len(texts) + 1))
    for first in range(0, len(texts) if len(index.terms) else 0, AT_ONCE):
        last = min(first + AT_ONCE, len(texts))
        a, b = edges[first], edges[last]
        vote, found, cosines = index.votes(*index.cosines(document[a:b] - first, hashes[a:b], counts[a:b], last - first))
        scores[first:last] = index.calibrated(vote)
        for d, (near, cosine) in enumerate(zip(found[:, :3], cosines[:, :3]), first):
            evidence[d] = index.ids[near[cosine > 0]].tolist()
    return scores, evidence


def _score(index: Examples, text_at: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("row")
            for row, texts in text_slices(whole.field(text_at)):
                scores, evidence = judge(index, texts)
                yield pa.RecordBatch.from_pydict({
                    "row": whole.slice(row, len(texts)),
                    "score": pa.array(scores),
                    "evidence": pa.array(evidence, pa.list_(pa.int64())),
                })

    return score


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Each document as ``row``, with ``score``, the probability of label 1, and ``evidence``, the ids of the nearest examples.

    ``labels`` are the rows to learn from; at most ``max_examples`` documents of
    each label enter the index.  Nulls are left out; of conflicting labels the
    larger counts.  A document without any word that an example has, an empty or null
    one included, gets the base rate of examples without telling words and no evidence.
    """
    ids, texts, truth, share = labelled_sample(docs, labels, id_col, text_col, label_col, max_examples)
    index = index_examples(texts, truth, ids, share)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = rows.select("row", F.lit(0.0).alias("score"), F.array(F.lit(0).cast("long")).alias("evidence")).schema
    return rows.mapInArrow(_score(index, docs.columns.index(text_col)), schema)
