"""The nearest labelled examples against a search that compares every pair word by word."""

from collections import Counter
from math import log, sqrt

import numpy as np
import pyarrow as pa

from eventcurate.llm.toxicity import BLOCK, NEIGHBOURS, index_examples, judge, word_sets


def _vectors(texts, idf, unseen):
    out = []
    for text in texts:
        weights = {w: (1 + log(c)) * idf.get(w, unseen) for w, c in Counter(text.lower().split()).items()}
        norm = sqrt(sum(x * x for x in weights.values())) or 1
        out.append({w: x / norm for w, x in weights.items()})
    return out


def test_blocks_hold_the_nearest_examples():
    # Made-up words with very uneven frequencies; groups of examples share words of their own.
    draw = np.random.default_rng(3)
    words = lambda group, n: [f"w{int(x)}" for x in draw.zipf(1.3, n) % 5000] + [f"g{group}x{int(x)}" for x in draw.integers(0, 30, n // 2)]
    texts = [" ".join(words(i // 25, int(draw.integers(1, 60)))) for i in range(500)] + ["", "alone"]
    index = index_examples(texts, [int(i % 3 == 0) for i in range(len(texts))], list(range(len(texts))), 0.3)
    asked = [" ".join(words(int(draw.integers(0, 22)), int(draw.integers(1, 60)))) for _ in range(90)] + [texts[7], "unknown", "Alone"]

    counts = Counter(w for text in texts for w in set(text.split()))
    idf = {w: log((1 + len(texts)) / (1 + c)) + 1 for w, c in counts.items()}
    examples = _vectors(texts, idf, 0)
    exact = np.array([[sum(x * e.get(w, 0) for w, x in v.items()) for e in examples] for v in _vectors(asked, idf, log(1 + len(texts)) + 1)])

    found, _ = index.cosines(*word_sets(pa.array(asked, pa.large_string())), len(asked))
    np.testing.assert_allclose(np.sort(found)[:, -NEIGHBOURS:], np.sort(exact)[:, -NEIGHBOURS:], atol=1e-5)
    assert ((found == 0) & (exact > 1e-3)).any()  # some blocks were ruled out by their bounds
    _, evidence = judge(index, pa.array(asked, pa.large_string()))
    assert evidence[-3][0] == 7 and evidence[-2] == [] and evidence[-1] == [501]


def test_blocks_hold_similar_examples():
    # Made-up words of two languages; the examples take turns, so blocks in their order would hold both.
    draw = np.random.default_rng(5)
    texts = [" ".join(f"{'ab'[i % 2]}{int(x)}" for x in draw.integers(0, 60, 40)) for i in range(8 * BLOCK)]
    index = index_examples(texts, [int(i % 3 == 0) for i in range(len(texts))], list(range(len(texts))), 0.3)
    found, _ = index.cosines(*word_sets(pa.array(texts[:2], pa.large_string())), 2)
    assert sorted(index.place) == list(range(len(texts)))
    assert all(len({i % 2 for i in np.flatnonzero(index.place // BLOCK == block)}) == 1 for block in range(8))
    assert found[0, 0] > 0.999 and found[1, 1] > 0.999 and not found[0, 1::2].any() and not found[1, ::2].any()


def test_no_examples_and_no_words():
    for texts in ([], ["", " "]):
        index = index_examples(texts, [0] * len(texts), list(range(len(texts))), 0.1)
        scores, evidence = judge(index, pa.array(["a text", ""], pa.large_string()))
        assert len(scores) == 2 and np.isfinite(scores).all() and evidence == [[], []]
