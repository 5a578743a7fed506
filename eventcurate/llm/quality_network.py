"""Quality scores from a byte-level convolutional network written in numpy.

The whole document is covered by overlapping chunks.  Learned filters slide
over each chunk's bytes and keep their largest response; a small layer turns
these into chunk features, whose maxima over the document give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.llm.words import text_slices

CHUNK, STEP = 256, 224  # bytes of a chunk, and from one chunk to the next
WIDTH = 6  # bytes that a filter sees
FILTERS, FEATURES = 24, 12
AT_ONCE = 64  # chunks whose responses are held together
MAX_EXAMPLES = 600  # labelled documents of each class that training reads
EPOCHS, BATCH, TRAINED_CHUNKS = 14, 24, 12


def chunks(text: bytes) -> np.ndarray:
    """All chunks of a document, the last one padded with zero bytes; one chunk if it is empty."""
    count = max(1, -(-(len(text) - CHUNK + STEP) // STEP))
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNetwork:
    """Filters as one table of byte weights for each offset, so that a convolution is a sum of look-ups."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.4, (WIDTH, 256, FILTERS)),
            "filter_bias": np.zeros(FILTERS),
            "layer": draw.normal(0, FILTERS**-0.5, (FILTERS, FEATURES)),
            "layer_bias": np.full(FEATURES, 0.1),
            "last": draw.normal(0, FEATURES**-0.5, FEATURES),
            "last_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def pooled(self, rows: np.ndarray, with_places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest response in each chunk, and where it is."""
        filters, reach = self.weights["filters"], CHUNK - WIDTH + 1
        best, places = np.empty((len(rows), FILTERS), np.float32), np.empty((len(rows), FILTERS), np.int64)
        for at in range(0, len(rows), AT_ONCE):
            part = rows[at : at + AT_ONCE]
            response = filters[0][part[:, :reach]]
            for offset in range(1, WIDTH):
                response += filters[offset][part[:, offset : offset + reach]]
            if with_places:
                places[at : at + AT_ONCE] = response.argmax(axis=1)
            best[at : at + AT_ONCE] = response.max(axis=1)
        return best + self.weights["filter_bias"], places if with_places else None

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probabilities of documents whose chunks begin at ``first`` in ``rows``."""
        w = self.weights
        hidden = np.maximum(np.tanh(self.pooled(rows)[0]) @ w["layer"] + w["layer_bias"], 0)
        logits = np.maximum.reduceat(hidden, first, axis=0) @ w["last"] + w["last_bias"]
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; through a maximum only the largest entry gets a gradient."""
        w = self.weights
        best, places = self.pooled(rows, with_places=True)
        active = np.tanh(best)
        hidden = np.maximum(active @ w["layer"] + w["layer_bias"], 0)
        ends = [*first[1:], len(rows)]
        top = np.array([a + hidden[a:b].argmax(axis=0) for a, b in zip(first, ends)])
        features = hidden[top, np.arange(FEATURES)]
        scores = 1 / (1 + np.exp(-(features @ w["last"] + w["last_bias"])))
        error = (scores - labels) / len(labels)
        to_hidden = np.zeros_like(hidden)
        np.add.at(to_hidden, (top, np.arange(FEATURES)), error[:, None] * w["last"] * (features > 0))
        to_best = (to_hidden @ w["layer"].T) * (1 - active**2)
        filters = np.zeros_like(w["filters"])
        for offset in range(WIDTH):
            seen = np.take_along_axis(rows, places + offset, axis=1)
            np.add.at(filters[offset], (seen, np.arange(FILTERS)), to_best)
        return {
            "filters": filters, "filter_bias": to_best.sum(axis=0),
            "layer": active.T @ to_hidden, "layer_bias": to_hidden.sum(axis=0),
            "last": features.T @ error, "last_bias": error.sum(keepdims=True),
        }


def train(texts: list[bytes], labels: list[int], prior: float, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on classes of equal weight, then shift it to the share ``prior`` of label 1.

    A step reads a random part of a long document's chunks; over the epochs all are likely to be read.
    """
    network, draw = ByteNetwork(seed), np.random.default_rng(seed)
    documents, truth = [chunks(t) for t in texts], np.array(labels, np.float32)
    groups = [np.flatnonzero(truth == k) for k in (0, 1)]
    if not all(len(g) for g in groups):
        network.weights["last"][:] = 0
        network.weights["last_bias"][:] = 0 if not len(truth) else 4 if truth[0] else -4
        return network
    first_moment = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second_moment = {k: np.zeros_like(v) for k, v in network.weights.items()}
    steps = EPOCHS * max(40, 2 * max(map(len, groups)) // BATCH)
    for step in range(1, steps + 1):
        picked = np.concatenate([draw.choice(g, BATCH // 2) for g in groups])
        rows = [documents[i] for i in picked]
        rows = [r if len(r) <= TRAINED_CHUNKS else r[np.sort(draw.choice(len(r), TRAINED_CHUNKS, False))] for r in rows]
        first = np.cumsum([0, *map(len, rows[:-1])])
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for name, slope in network.gradients(np.concatenate(rows), first, truth[picked]).items():
            first_moment[name] += 0.1 * (slope - first_moment[name])
            second_moment[name] += 0.001 * (slope**2 - second_moment[name])
            mean, square = first_moment[name] / (1 - 0.9**step), second_moment[name] / (1 - 0.999**step)
            network.weights[name] -= rate * mean / (np.sqrt(square) + 1e-8)
    share = min(max(prior, 0.01), 0.99)
    network.weights["last_bias"] += np.float32(np.log(share / (1 - share)))
    return network


def _score(network: ByteNetwork, text_at: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("row")
            for row, texts in text_slices(whole.field(text_at)):
                documents = [chunks(text.as_py().encode()) for text in texts]
                first = np.cumsum([0, *map(len, documents[:-1])])
                scores = network.scores(np.concatenate(documents), first).astype(float)
                yield pa.RecordBatch.from_pydict({"row": whole.slice(row, len(texts)), "score": pa.array(scores)})

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int):
    """Ids, texts and labels of at most ``most`` documents of each label, and the share of label 1 among all labels.

    The documents are chosen by a hash of their id.
    """
    usable = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    usable = usable.where(F.col("label").isin(0, 1))
    shares = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    parts = [usable.where(F.col("label") == k).orderBy(F.xxhash64(id_col), id_col).limit(most) for k in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    # At most 2 * most ids are sent to the executors.
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).dropDuplicates([id_col]).collect()
    rows.sort(key=lambda r: r[id_col])
    ids, texts = [r[id_col] for r in rows], [r[text_col] or "" for r in rows]
    return ids, texts, [r["label"] for r in rows], shares.get(1, 0) / max(1, sum(shares.values()))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Each document as ``row``, with ``score``: the probability, from its whole text alone, of label 1.

    ``labels`` are the rows to learn from; at most ``max_examples`` documents of
    each label are read.  Null or conflicting labels: nulls are left out, the
    larger label counts.  An empty or null text is one chunk of padding and
    gets a score too.  Without labelled examples every score is one half.
    """
    _, texts, truth, share = labelled_sample(docs, labels, id_col, text_col, label_col, max_examples)
    network = train([t.encode() for t in texts], truth, share)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(_score(network, docs.columns.index(text_col)), rows.withColumn("score", F.lit(0.0)).schema)
