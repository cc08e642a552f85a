"""A compressed full-text index over sequences of words, searched for many patterns at once.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix: one packed bit
vector with running counts per bit of a word number.  A backward search narrows, word by
word from the end of a pattern, the interval of suffixes that start with it.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.shifts = range(max(1, int(size - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            self.levels.append((BitVector(bits.astype(np.uint8)), int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))
        self.begin = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, (bits, zeros) in zip(self.shifts, self.levels):
            ones = bits.rank(at)
            at = np.where((symbol >> shift) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.begin[symbol]


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts ordered by their first ``depth`` symbols at least, by prefix doubling."""
    rank, reach = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while reach < depth:
        follow = np.zeros_like(rank)
        follow[:-reach or None] = rank[reach:] + 1
        rank = np.unique(rank * (int(rank.max()) + 2) + follow, return_inverse=True)[1]
        reach *= 2
    return np.argsort(rank, kind="stable")


class FmIndex:
    """Index of a text of symbols 0 .. size - 1 for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, size: int, depth: int):
        self.text = text
        self.suffixes = sorted_suffixes(text, depth)
        self.wavelet = WaveletMatrix(text[self.suffixes - 1], size)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))[:size]

    def first_occurrence(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For each pattern text[start : start + length], where in the text it occurs first.

        All patterns advance together, one word per step; one whose interval shrinks to
        a single suffix occurs nowhere else and leaves the search.
        """
        first, live = starts.copy(), np.arange(len(starts))
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.text))
        for back in range(length - 1, -1, -1):
            symbol = self.text[starts[live] + back]
            low = self.smaller[symbol] + self.wavelet.rank(symbol, low)
            high = self.smaller[symbol] + self.wavelet.rank(symbol, high)
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            if not len(live):
                return first
        begins, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(begins), np.int64)
        ends[which] = high
        edges = np.column_stack((begins, ends)).ravel()
        first[live] = np.minimum.reduceat(np.append(self.suffixes, len(self.text)), edges)[::2][which]
        return first
