"""The corpus operators against brute force on small, odd tables."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventcurate.llm.exact_copies import drop_exact_copies, exact_copies
from eventcurate.llm.main_text import extract_main_text
from eventcurate.llm.mixing import mix_to_targets
from eventcurate.llm.packing import pack_documents, plan_patterns
from eventcurate.llm.quality_network import score_quality
from eventcurate.llm.quality_rules import apply_quality_rules
from eventcurate.llm.repeated_lines import remove_repeated_lines
from eventcurate.llm.repeated_passages import remove_repeated_passages
from eventcurate.llm.similar_documents import drop_similar_documents, linked_groups, similar_documents
from eventcurate.llm.toxicity import score_toxicity
from eventcurate.llm.word_index import WordIndex


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("bucket_bytes", [1 << 26, 2000])
def test_exact_copies_keep_the_largest_id_once(odd_documents, bucket_bytes):
    rows = odd_documents.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["text"] or ""].append(r["doc_id"])
    found = exact_copies(odd_documents, bucket_bytes=bucket_bytes).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids
    )
    assert sum(r["kept"] for r in found) == len(groups)
    kept = drop_exact_copies(odd_documents, bucket_bytes=bucket_bytes)
    assert kept.columns == odd_documents.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter(groups.keys())


def test_packing_covers_every_token_once(odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = Counter()
    for r in odd_documents.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        whole[r["doc_id"], len(ids)] += 1
        if r["doc_id"] == 8:
            crc = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    pieces = pack_documents(odd_documents).collect()
    assert Counter((r["doc_id"], r["doc_tokens"]) for r in pieces if r["start"] == 0) == whole
    assert sum(r["length"] for r in pieces) == sum(n * k for (_, n), k in whole.items())
    assert next(r["ids_crc32"] for r in pieces if r["doc_id"] == 8) == crc
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        assert sum(n for _, n in parts) <= 1024


def test_packing_gives_added_tokens_their_own_id(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one<|endoftext|>two", "a  <|endoftext|> \n b <|endoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext |>"]
    found = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [0]
        assert (r["doc_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
    assert len(found) == len(texts)


def test_patterns_use_every_length_exactly_and_pad_little():
    draw = np.random.default_rng(3)
    counts = Counter(draw.integers(1, 129, 20_000).tolist()) + Counter({103: 9_000})
    plan, used = plan_patterns(counts, 256), Counter()
    for pattern, times in plan:
        assert sum(size * copies for size, copies in pattern) <= 256
        for size, copies in pattern:
            used[size] += copies * times
    assert used == counts
    assert sum(t for _, t in plan) * 256 <= 1.01 * sum(s * n for s, n in counts.items())


@pytest.mark.parametrize("index_words", [400_000, 30])
def test_repeated_passages_match_brute_force(spark, odd_documents, prose, index_words):
    shared = prose(50, 20)
    more = spark.createDataFrame(
        [(20, f"{prose(51, 9)} {shared} {prose(52, 30)}"), (21, f"{prose(53, 40)}\n{shared}"), (22, shared)], "doc_id long, text string"
    )
    docs = odd_documents.select("doc_id", "text").unionByName(more)
    key = lambda i: float("inf") if i is None else i
    first, texts = {}, [(r["doc_id"], (r["text"] or "").split()) for r in docs.collect()]
    for i, words in texts:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, float("inf")), key(i))
    want = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < key(i) for j in range(13)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert _rows(remove_repeated_passages(docs, index_words=index_words)) == sorted(want, key=repr)


def test_index_finds_every_repeated_window():
    draw = np.random.default_rng(5)
    for _ in range(50):
        texts = [draw.integers(0, 3, draw.integers(3, 30)).astype("<u4") for _ in range(5)]
        index = WordIndex(texts, 3)
        start, low, high = index.repeated_windows(3)
        windows = Counter(tuple(t[i : i + 3]) for t in texts for i in range(len(t) - 2))
        assert len(start) == sum(n for n in windows.values() if n > 1)
        assert all(windows[tuple(index.words[index.joined[s : s + 3] - 1])] == n for s, n in zip(start, high - low))


@pytest.mark.parametrize("words,percent,block", [(3, 90, 4_000_000), (5, 80, 400)])
def test_similar_documents_match_brute_force(spark, prose, words, percent, block):
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one TWO"), (4, "a b c"), (5, "a b c")]
    for k in range(12):  # copies with a few words changed, around the threshold
        text = prose(k % 3, 150).split()
        for j in range(k // 3 * 2):
            text[(j * 37) % 150] = f"new{k}x{j}"
        rows.append((10 + k, " ".join(text)))
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_documents(docs, words=words, percent=percent, block_shingles=block)
    assert _rows(found) == sorted(((i, len(s), root[i]) for i, s in sets.items()), key=repr)
    kept = drop_similar_documents(docs, words=words, percent=percent, block_shingles=block)
    assert {r["doc_id"] for r in kept.collect()} == set(root.values())


def test_search_finds_chains_of_links():
    base = np.arange(100, dtype=np.uint64)
    chain = [np.concatenate([base[4 * k :], base[: 4 * k] + 1000]) for k in range(4)]
    assert linked_groups([np.sort(c) for c in chain], 90) == [0, 0, 0, 0]
    assert linked_groups([np.sort(chain[0]), np.sort(chain[3])], 90) == [0, 1]


def test_repeated_line_runs_lose_their_later_copies(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc"), (2, "x\na\nb\ny"), (3, "b\nz"), (4, None), (5, "p\nq\np\nq"), (6, "a\n\nb")], "doc_id long, text string"
    )
    found = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: (0, "a\nb\nc"), 2: (2, "x\ny"), 3: (0, "b\nz"), 4: (0, ""), 5: (2, "p\nq"), 6: (2, "")}


def test_long_lines_and_one_line_documents_are_runs_of_their_own(spark, prose):
    long, short = prose(60, 30), "read more"
    texts = [f"{short}\n{long}\nx", f"y\n{long}\nz\n{short}", short, f"{short}\n", f"v\n{short}\nw", "once"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["kept"] for r in remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: f"y\nz\n{short}", 2: "", 3: "", 4: texts[4], 5: "once"}


def test_repeated_lines_match_maximal_runs_by_brute_force(spark):
    draw = np.random.default_rng(8)
    words = ["a", "b", "c", "d e", "f " * 20, "g"]
    texts = [[words[k] for k in draw.integers(0, 6, draw.integers(1, 9))] for _ in range(40)]
    want = {}
    for i, lines in enumerate(texts):
        gone, n = set(), len(lines)
        for a in range(n):
            # The longest run from here that also starts further up or in an earlier document.
            places = [(t, k) for t in range(i + 1) for k in range(len(texts[t])) if (t, k) < (i, a)]
            same = lambda t, k: next((m for m in range(n - a) if k + m >= len(texts[t]) or texts[t][k + m] != lines[a + m]), n - a)
            length = max((same(t, k) for t, k in places), default=0)
            if length > 1 or length == 1 and (n == 1 or len(lines[a].split()) >= 14):
                gone |= set(range(a, a + length))
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in remove_repeated_lines(docs).collect()} == want


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="ad">Buy now and save a lot today</div>'
        "<article><h1>Big &amp; small</h1><p>First\n  part<br>goes on<p>Second<script>var x='<p>no</p>'</script>"
        '<div class="comments">nice post</div></article><footer>&copy; us</footer></body></html>'
    )
    plain = '<body><ul class=menu><li>one two three</ul><div><p>Only text here</p></div></body>'
    pages = spark.createDataFrame([(1, page, 9), (2, None, 9), (3, "", 9), (4, plain, 9)], "page_id long, html string, text int")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {1: "Big & small\nFirst part goes on\nSecond", 2: "", 3: "", 4: "Only text here"}


def test_main_text_may_lie_outside_article_elements(spark):
    post = '<div class="post"><p>The text of this page lies in a plain block</p></div>'
    pages = [
        f'<body>{post}<article class="comment"><p>nice post</p></article></body>',
        f"<body>{post}<aside><article>Another page</article></aside></body>",
        f'<body><article><p>{"word " * 40}</p></article><div class="extras"><p>five words about other things</p></div></body>',
    ]
    found = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    text = "The text of this page lies in a plain block"
    assert {r["page_id"]: r["text"] for r in found} == {0: text, 1: text, 2: ("word " * 40).strip()}


def test_scores_learn_from_labels_and_accept_odd_rows(spark, odd_documents, prose):
    rows = [(100 + k, prose(200 + k, 60) + (" vile" * 3 if k % 2 else "")) for k in range(80)]
    docs = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i, _ in rows[:60]] + [(3, None, None)], "doc_id long, quality int, toxic int")
    toxic = {r["row"]["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert all((toxic[i] >= 0.5) == (i % 2 == 1) for i, _ in rows[60:])
    scored = score_quality(odd_documents, labels).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert {r["score"] for r in score_quality(odd_documents, labels.limit(0)).collect()} == {0.5}


def test_copies_of_toxic_examples_are_toxic_without_telling_words(spark, prose):
    rows = [(k, prose(400 + k, 60) + (" vile" * 3 if k % 2 else "")) for k in range(60)]
    rows += [(60, prose(500, 50)), (61, prose(500, 50)), (62, prose(500, 50) + " end"), (63, prose(501, 50))]
    labels = spark.createDataFrame([(i, int(i % 2 or i == 60)) for i, _ in rows[:61]], "doc_id long, toxic int")
    found = {r["row"]["doc_id"]: r for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert found[61]["evidence"][0] == found[62]["evidence"][0] == 60
    assert min(found[61]["score"], found[62]["score"]) >= 0.5 > found[63]["score"]


def test_quality_rules_count_and_judge(spark, odd_documents, prose):
    rows = [(100 + k, " ".join(w + ("$$$" if k % 4 == 0 else "") for w in prose(300 + k, 80).split())) for k in range(60)]
    docs = spark.createDataFrame(rows + [(1, "up up up up | up\nup\nup"), (2, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i, _ in rows if i % 4], "doc_id long")
    found = {r["row"]["doc_id"]: r for r in apply_quality_rules(docs, trusted).collect()}
    assert all(found[i]["kept"] == (i % 4 != 0) for i, _ in rows)
    one = found[1]
    assert (one["n_words"], one["word_chars"], one["n_symbols"], one["n_dup_lines"], one["n_repeat_words"]) == (8, 15, 1, 1, 4 + 3)
    assert one["base_failed"] and found[2]["base_failed"] and found[2]["n_words"] == 0
    assert apply_quality_rules(odd_documents, trusted).count() == odd_documents.count()


def test_mixing_reaches_its_targets(spark, odd_documents):
    rows = [(k, ("der die das und " if k % 4 == 0 else "the and of to ") * 20) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(k, "de" if k % 4 == 0 else "en") for k in range(100)], "doc_id long, domain string")
    for least in (0.0, 1.0):
        mixed = mix_to_targets(docs, labelled, {"de": 0.5, "en": 0.5}, least=least).collect()
        german = sum(r["tokens"] * r["rate"] * r["posteriors"]["de"] for r in mixed)
        assert abs(german / sum(r["tokens"] * r["rate"] for r in mixed) - 0.5) < 0.01
        assert all(r["rate"] >= least and r["copies"] >= int(least) for r in mixed)
    assert mix_to_targets(odd_documents, labelled, {"de": 0.5}).count() == odd_documents.count()


def test_empty_tables_give_empty_results(spark, odd_documents):
    none = odd_documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, domain string")
    for result in (
        exact_copies(none), drop_exact_copies(none), pack_documents(none), remove_repeated_passages(none), similar_documents(none),
        drop_similar_documents(none), remove_repeated_lines(none), score_quality(none, labels), score_toxicity(none, labels),
        apply_quality_rules(none, labels), mix_to_targets(none, labels, {}), extract_main_text(none.withColumnRenamed("text", "html")),
    ):
        assert result.count() == 0
