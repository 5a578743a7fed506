"""Quality rules: base counts for each document, then a hashed n-gram log-likelihood ratio.

Two multinomials over hashed word n-grams are compared: that of trusted
documents and that of the whole corpus.  A document whose average log ratio is
below the threshold looks unlike the trusted ones and is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.llm.words import Words, split_words, text_slices

BUCKETS = 1 << 16
NGRAMS = (1, 2)
MAX_TRUSTED = 20_000  # trusted documents that are counted, chosen by a hash of their id
PRIOR = 1.0  # corpus-shaped pseudo-counts for each bucket that occurs
THRESHOLD = -0.1  # natural log units per n-gram
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_document(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def _ngrams(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    grams, at = words.windows(hashes, size)
    return (grams % np.uint64(BUCKETS)).astype(np.int64), at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of a task's documents by size and bucket: all, and those of trusted documents."""
    totals = np.zeros((len(NGRAMS), 2, BUCKETS), np.int64)
    for batch in batches:
        trusted = np.array(batch.column("trusted").to_pylist(), bool)
        for row, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            hashes = words.hashes()
            of_trusted = np.repeat(trusted[row : row + len(texts)], words.counts)
            for total, size in zip(totals, NGRAMS):
                buckets, at = _ngrams(words, hashes, size)
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                total[1] += np.bincount(buckets[of_trusted[at]], minlength=BUCKETS)
    size, bucket = np.nonzero(totals[:, 0])
    yield pa.RecordBatch.from_pydict({
        "size": pa.array(size, pa.int32()), "bucket": pa.array(bucket, pa.int32()),
        "n": pa.array(totals[size, 0, bucket]), "n_trusted": pa.array(totals[size, 1, bucket]),
    })


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, max_trusted: int) -> np.ndarray:
    """log P(n-gram | trusted) - log P(n-gram | corpus) by n-gram size and bucket.

    The corpus is every document.  The trusted counts are smoothed towards the
    corpus, so an n-gram without evidence has a ratio of about 0.
    """
    ids = trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    ids = ids.orderBy(F.xxhash64(id_col), id_col).limit(max_trusted).withColumn("trusted", F.lit(True))
    marked = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(ids), id_col, "left")
    counted = (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count, "size int, bucket int, n long, n_trusted long")
        .groupBy("size", "bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
    )
    table = counted.toPandas()  # at most BUCKETS rows for each n-gram size
    counts = np.zeros((2, len(NGRAMS), BUCKETS))
    counts[0, table["size"], table["bucket"]] = table["n"]
    counts[1, table["size"], table["bucket"]] = table["n_trusted"]
    corpus = (counts[0] + 1e-3) / (counts[0] + 1e-3).sum(axis=1, keepdims=True)
    pseudo = PRIOR * (counts[0] > 0).sum(axis=1, keepdims=True)
    target = (counts[1] + pseudo * corpus + 1e-9) / (counts[1].sum(axis=1, keepdims=True) + pseudo + 1e-9 * BUCKETS)
    return np.log(target / corpus).astype(np.float32)


def _judge(ratios: np.ndarray, threshold: float):
    def measures(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        hashes, n_words = words.hashes(), words.counts
        n = len(texts)
        document = np.repeat(np.arange(n), n_words)
        total, grams = np.zeros(n), np.zeros(n)
        for ratio, size in zip(ratios, NGRAMS):
            buckets, at = _ngrams(words, hashes, size)
            total += np.bincount(document[at], ratio[buckets], n)
            grams += np.bincount(document[at], minlength=n)
        triples, at = words.windows(hashes, 3)
        keys = triples ^ (document[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        repeated = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
        covered = np.zeros(len(document) + 1, bool)
        for k in range(3):
            covered[repeated + k] = True
        lines = [[line for line in text.split("\n") if line.strip(" \t\v\f\r")] for text in texts.to_pylist()]
        spaces = np.isin(words.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
        return {
            "n_words": n_words,
            "word_chars": _per_document(~spaces & (words.data & 0xC0 != 0x80), words.text_at),
            "n_symbols": _per_document(_SYMBOL[words.data], words.text_at),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": _per_document(covered[:-1], words.first),
            "log_ratio": total / np.maximum(grams, 1),
        }

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                found = measures(texts)
                failed = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
                )
                found |= {"base_failed": failed, "kept": ~failed & (found["log_ratio"] >= threshold)}
                yield pa.RecordBatch.from_pydict(
                    {"row": batch.column("row").slice(row, len(texts))} | {k: pa.array(v) for k, v in found.items()}
                )

    return judge


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    max_trusted: int = MAX_TRUSTED,
) -> DataFrame:
    """One row for each document: all its columns but the text as ``row``, its counts, and ``kept``.

    ``trusted`` holds ids of documents that the corpus should resemble.
    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words inside three-word windows that the text holds
    twice or more.  ``base_failed`` is set for under MIN_WORDS words or over
    MAX_REPEATED_PERCENT repeated ones.  Other documents stay if their mean log
    ratio reaches ``threshold``.  Null and empty texts have no words and fail.
    Without trusted documents every ratio is 0 and only the base rules count.
    """
    ratios = log_ratios(docs, trusted, id_col, text_col, max_trusted)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(rest.alias("row"), F.col(text_col).alias("text"))
    schema = rows.select(
        "row", *[F.lit(0).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.lit(0.0).alias("log_ratio"), F.lit(True).alias("base_failed"), F.lit(True).alias("kept"),
    ).schema
    return rows.mapInArrow(_judge(ratios, threshold), schema)
