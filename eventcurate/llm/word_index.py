"""A compressed full-text index of a word sequence: Burrows-Wheeler transform in a wavelet tree.

All queries advance together, one word a step, so the index is searched with
whole numpy arrays and no loop over documents.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """A packed bit vector that counts the ones before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks))]).astype(np.int32)

    def __call__(self, at: np.ndarray) -> np.ndarray:
        block, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Counts how often a symbol occurs before a place, by one bit of the symbol at each level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels: list[tuple[int, BitRank, int]] = []
        for shift in range(max(1, (n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            self.levels.append((shift, BitRank(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def counts(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol before ``low`` and before ``high``."""
        start = np.zeros_like(low)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            start, low, high = (np.where(one, zeros + r, x - r) for x in (start, low, high) for r in (ones(x),))
        return low - start, high - start


class WordIndex:
    """Backward search over texts that are joined with an end mark each."""

    def __init__(self, texts: list[np.ndarray], depth: int) -> None:
        """Suffixes are sorted by their first ``depth`` words at least, which is all that is asked for."""
        lengths = np.array([len(t) for t in texts])
        self.ends = np.cumsum(lengths + 1) - 1
        self.words, numbered = np.unique(np.concatenate(texts), return_inverse=True)
        self.joined = np.zeros(int(self.ends[-1]) + 1, np.int64)
        inside = np.ones(len(self.joined), bool)
        inside[self.ends] = False
        self.joined[inside] = numbered + 1
        rank, reach, n = self.joined, 1, len(self.joined)
        while reach < depth + 1:
            following = np.zeros(n, np.int64)
            following[: max(0, n - reach)] = rank[reach:] + 1
            _, rank = np.unique(rank * (n + 2) + following, return_inverse=True)
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        symbols = len(self.words) + 1
        self.tree = WaveletTree(self.joined[self.suffixes - 1], symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.joined, minlength=symbols))])

    def repeated_windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, low, high) of each window of ``size`` words that occurs twice or more in the index.

        The suffixes low .. high - 1 are those that begin with the window.  A
        window is given up as soon as only one occurrence of its end is left.
        """
        n = len(self.joined)
        marks = np.concatenate([[0], np.cumsum(self.joined == 0)])
        start = np.arange(max(0, n - size + 1))
        start = start[marks[start + size] == marks[start]]
        low, high = np.zeros(len(start), np.int64), np.full(len(start), n, np.int64)
        for offset in range(size - 1, -1, -1):
            symbol = self.joined[start + offset]
            low, high = self.tree.counts(symbol, low, high)
            low, high = self.smaller[symbol] + low, self.smaller[symbol] + high
            several = high - low > 1
            start, low, high = start[several], low[several], high[several]
        return start, low, high
