"""The byte network against plain loops, and its gradients against small steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventcurate.llm.quality_network import CHUNK, FILTERS, STEP, WIDTH, ByteNetwork, _score, chunks


def test_chunks_cover_every_byte():
    draw = np.random.default_rng(1)
    for size in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, STEP + CHUNK, 5000):
        text = draw.integers(1, 256, size).astype(np.uint8).tobytes()
        rows = chunks(text)
        joined = b"".join(r[:STEP].tobytes() for r in rows[:-1]) + rows[-1].tobytes()
        assert joined[:size] == text and not any(joined[size:])


def test_filters_respond_at_every_offset():
    network, draw = ByteNetwork(3), np.random.default_rng(2)
    rows = draw.integers(0, 256, (3, CHUNK)).astype(np.uint8)
    best, places = network.pooled(rows, with_places=True)
    filters = network.weights["filters"]
    for r, row in enumerate(rows):
        response = np.array([sum(filters[o][row[at + o]] for o in range(WIDTH)) for at in range(CHUNK - WIDTH + 1)])
        assert np.allclose(best[r], response.max(axis=0), atol=1e-5)
        assert np.allclose(response[places[r], np.arange(FILTERS)], response.max(axis=0), atol=1e-5)


def test_gradients_match_small_steps():
    network, draw = ByteNetwork(4), np.random.default_rng(5)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rows, first, labels = draw.integers(0, 256, (6, CHUNK)).astype(np.uint8), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        scores = network.scores(rows, first)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    slopes = network.gradients(rows, first, labels)
    for name, weights in network.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        kept, step = weights[at], 1e-3
        weights[at] = kept + step
        above = loss()
        weights[at] = kept - step
        below = loss()
        weights[at] = kept
        assert abs((above - below) / (2 * step) - slopes[name][at]) < 0.02 * abs(slopes[name][at]) + 1e-4, name


def test_long_texts_are_scored_and_returned_in_small_batches():
    texts = ["ab " * 500_000, None, "cd " * 500_000, "", "ef " * 500_000]
    rows = pa.StructArray.from_arrays([pa.array(range(5)), pa.array(texts)], ["doc_id", "text"])
    batch = pa.RecordBatch.from_arrays([rows], ["row"])
    found = list(_score(ByteNetwork(), 1)([batch.slice(1), batch.slice(0, 0)]))
    assert [r["row"]["doc_id"] for part in found for r in part.to_pylist()] == [1, 2, 3, 4]
    assert [part.num_rows for part in found] == [3, 1]
    alone = [next(_score(ByteNetwork(), 1)([batch.slice(i, 1)])).column("score")[0].as_py() for i in range(1, 5)]
    np.testing.assert_allclose([x.as_py() for part in found for x in part.column("score")], alone, rtol=1e-5)
