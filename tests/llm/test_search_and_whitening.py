"""Whitening, near copies and ranked search against direct computations on small tables that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from eventcurate.llm import near_copies as near
from eventcurate.llm.main_text import learn_weights, main_text
from eventcurate.llm.mixing import mix_to_targets
from eventcurate.llm.ranked_search import ranked_search
from eventcurate.llm.repeated_passages import remove_repeated_passages
from eventcurate.llm.whitening import bidiagonalise, whiten

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {a: a + 32 for a in range(65, 91)}


@pytest.mark.parametrize("rank", [3, 12, 40])
def test_components_are_those_of_a_full_decomposition(rank):
    draw = np.random.default_rng(rank)
    x = draw.standard_normal((200, rank)) * np.linspace(1, 3, rank) @ draw.standard_normal((rank, 40))
    found = bidiagonalise(lambda v: x.T @ (x @ v), 40, 5, block=4)
    _, singular, axes = np.linalg.svd(x)
    few = min(rank, 5)
    assert np.allclose(found.singular, singular[:few], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(found.directions * axes[:few].T, axis=0)), 1, atol=1e-12)


def test_whitened_vectors_have_unit_variance_and_odd_ones_are_left_out(spark):
    draw = np.random.default_rng(1)
    rows = [(n, [float(v) for v in draw.standard_normal(6) * [3, 1, 1, 1, 1, 0]], "x") for n in range(60)]
    odd = [(90, None, None), (91, [], None), (92, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (93, [float("nan")] * 6, None),
           (94, [float("inf")] * 6, None), (95, [1.0, 2.0], None), rows[0], rows[0]]
    out, fit = whiten(spark.createDataFrame(rows + odd, "row long, embedding array<double>, deviation string"))
    found = out.collect()
    x = np.floor(1024 * np.array([r[1] for r in [*rows, rows[0], rows[0]]])).astype(int)
    assert fit["n"] == len(found) == 62 and len(fit["explained"]) == 5 and abs(sum(fit["explained"]) - 1) < 1e-12
    white = np.array([r["whitened"] for r in found])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-10 and fit["identity_error"] < 1e-10
    want = Counter(int(v) for v in ((62 * x - x.sum(axis=0)) ** 2).sum(axis=1))
    assert Counter(r["deviation"] for r in found) == want
    out, fit = whiten(spark.createDataFrame(odd[:5], "row long, embedding array<double>, label string"))
    assert out.isEmpty() and fit == {"n": 0, "explained": [], "identity_error": 0.0}


def _near_texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(120)]
    texts = [None, "", " \t", "one", "One", "one two", "x y z"]
    for _ in range(25):  # a chain of copies, each a little different from the one before
        base = [*base]
        base[draw.randrange(len(base))] = word()
        texts += [" ".join(base)] * draw.choice([1, 1, 3])
    template = [word() for _ in range(60)]
    return texts + [" ".join(template + [word() for _ in range(40)]) for _ in range(20)]  # much in common, but no links


@pytest.mark.parametrize("task_shingles", [near.TASK_SHINGLES, 600])
def test_near_copies_equal_all_pairs(spark, task_shingles):
    texts = _near_texts()
    sets = []
    for text in texts:
        words = (text or "").translate(LOWER).split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, percent=85, task_shingles=task_shingles)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found.collect()} == {
        n: (len(sets[n]), group[n], group[n] == n) for n in range(len(texts))}


def test_min_and_max_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(2)
    common, own = draw.integers(0, 1 << 48, 900, np.uint64), draw.integers(0, 1 << 48, 100, np.uint64)
    sets = np.concatenate([common, own[:50], common, own[50:]])
    bands = near.min_max_bands(sets, np.array([0, 950, 1900]), 2000, 1)
    for kind in (0, 1):
        assert abs((bands[0, kind::2] == bands[1, kind::2]).mean() - 0.9) < 0.04


def test_ranked_search_equals_scoring_every_document(spark):
    draw = random.Random(4)
    word = lambda: draw.choice(["the", "The", "und", "Straße", "x1", "élan"]) if draw.random() < 0.5 else f"w{draw.randrange(60)}"
    texts = [None, "", "...", *(draw.choice([" ", "-", "\n"]).join(word() for _ in range(draw.choice([1, 5, 30, 400]))) for _ in range(300))]
    docs = [(n, t) for n, t in enumerate(texts)] + [(400, texts[5]), (401, texts[5])]
    queries = [(1, "The STRASSE Straße w1 w1 w2"), (2, None), (3, "unknown"), (None, "élan w3"), (1, " ".join(f"w{n}" for n in range(60)))]
    counts = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    length = {i: c.total() for i, c in counts.items()}
    n, total = sum(x > 0 for x in length.values()), sum(length.values())
    want = Counter()
    for item, text in queries:
        scores = Counter()
        for term in TERM.findall((text or "").translate(LOWER)):
            df = sum(term in c for c in counts.values())
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for i, c in counts.items():
                scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * (75 + 25 * length[i] * n // total))) if c[term] else 0
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:7]
        want.update((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))
    frame = lambda rows, names: spark.createDataFrame(rows, names)
    found = ranked_search(frame(docs, "doc_id long, text string").repartition(5), frame(queries, "item_id long, text string"), k=7)
    assert Counter(tuple(r) for r in found.collect()) == want
    assert ranked_search(frame([], "doc_id long, text string"), frame(queries, "item_id long, text string")).isEmpty()
    assert ranked_search(frame(docs, "doc_id long, text string"), frame([], "item_id long, text string")).isEmpty()


def test_words_with_equal_short_hashes_stay_different(spark):
    around = " ".join(f"w{n}" for n in range(6))
    texts = [(1, f"{around} id129596 {around}"), (2, f"{around} id395059 {around}"), (3, f"{around} id395059 {around}")]
    found = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 0, 3: 13}


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><article>%s</article>', '<body class="page no-banner"><div>%s</div>',
    '<div class="with-sidebar"><article>%s</article></div>', '<article class="post comments-open">%s</article>',
    '<article class="post category-social">%s</article>', '<article data-title="a hidden gem">%s</article>',
    "<div><p>" * 20_000 + "%s",
])
def test_articles_survive_names_that_only_mention_page_parts(page):
    article = " ".join(f"word{n}" for n in range(60))
    rest = '<div class="comments-list"><p>%s</p></div><div hidden>x</div><nav>Home</nav>' % article
    assert main_text(page % article + rest, {}) == article
    assert learn_weights([page % article + rest]) is not None


def test_mixing_takes_many_domains_and_given_token_counts(spark):
    names = ["en", "EN", "word", "count", *(f"domain {n}" for n in range(60))]
    rows = [(k * 10 + n, f"{k}a {k}b {k}c common", name, 100) for k, name in enumerate(names) for n in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, size long")
    targets = {name: (2.0 if k < 4 else 1.0) / (len(names) + 4) for k, name in enumerate(names)}
    mixed = mix_to_targets(docs, docs, targets, tokens_col="size").selectExpr("row.domain", "tokens * rate as used").groupBy("domain").sum("used").collect()
    total = sum(r[1] for r in mixed)
    assert len(mixed) == len(names) and all(abs(r[1] / total - targets[r[0]]) < 0.002 for r in mixed)
