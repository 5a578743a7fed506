"""Words and word-sequence hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes outside space, tab, newline, vertical tab,
form feed and carriage return.  Hashes are 64-bit polynomials over the word's
bytes, so equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once; a longer document is handled alone
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    fine = np.full(2048, base, np.uint64)
    fine[0] = 1
    fine = np.cumprod(fine, dtype=np.uint64)
    coarse = np.full(-(-n // 2048), fine[-1] * np.uint64(base), np.uint64)
    coarse[:1] = 1
    return np.multiply.outer(np.cumprod(coarse, dtype=np.uint64), fine).ravel()[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """All words of some documents; word ``i`` spans ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # document d has the words first[d] .. first[d + 1] - 1
    text_at: np.ndarray  # document d has the bytes text_at[d] .. text_at[d + 1] - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        terms = _BYTE_VALUES[self.data]
        terms *= _power(_BASE, len(terms))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        inverse = _power(_BASE_INVERSE, len(terms) + 1)
        return mixed((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words within a document, and where each starts."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = np.repeat(self.first[1:], self.counts)  # end of the document of each word
        at = np.flatnonzero(np.arange(n) + size <= last[:n])
        return sequence_hash([hashes[at + k] for k in range(size)]), at


def sequence_hash(columns: list[np.ndarray]) -> np.ndarray:
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        out = mixed(out * np.uint64(_BASE) + column)
    return out


def slice_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(from, to) of consecutive runs of texts with at most SLICE_BYTES bytes or one text, by the texts' sizes."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield at, to
        at = to


def text_slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column with at most SLICE_BYTES bytes or one row; null becomes empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    for at, to in slice_bounds(pc.binary_length(column).to_numpy(zero_copy_only=False)):
        yield at, column.slice(at, to - at)


def split_words(texts: pa.Array, between: np.ndarray = SPACE, fold: np.ndarray | None = None) -> Words:
    """The words of a slice from :func:`text_slices`.

    ``between`` marks the bytes that separate words; ``fold`` maps every byte first.
    """
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    raw = raw if fold is None else fold[raw]
    space = between[raw]
    begins = ~space
    closes = begins.copy()
    inner = at[(at > 0) & (at < len(raw))]
    begins[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    begins[inner] = ~space[inner]
    closes[inner - 1] = ~space[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(raw, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at), at)
