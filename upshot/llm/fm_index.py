"""An FM-index over whole numbers: counts and places of patterns in a sequence, vectorized.

The Burrows-Wheeler transform of a sequence lies in a wavelet tree of packed bits. Backward
search narrows the rows of every pattern by one symbol a step, and an occurrence's position is
found by walking back to the next sampled suffix. All patterns advance together, so a search
costs a few array operations a step, however many patterns there are.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions of the sequence one is stored.
SAMPLE = 8


class BitRank:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.counts = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[ends >> 6] + np.bitwise_count(self.words[ends >> 6] & below)

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order; the last code must be 0 and occur once.

    Sorts by as many codes as fit in 63 bits, then doubles the compared length for those
    suffixes only that still share their rank.
    """
    n, bits = len(codes), max(1, int(codes.max()).bit_length())
    depth = max(1, min(63 // bits, n))
    padded = np.concatenate([codes, np.zeros(depth, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(depth):
        key = key << bits | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    first = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank, slots = np.empty(n, np.int64), np.arange(n)
    rank[order] = slots[first][np.cumsum(first) - 1]
    while True:
        alone = first & np.append(first[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        tied = order[slots]
        key = rank[tied] * (n + 1) + rank[tied + depth]
        again = np.argsort(key, kind="stable")
        tied, key = tied[again], key[again]
        order[slots] = tied
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[tied] = slots[first][np.cumsum(first) - 1]
        depth *= 2


class FmIndex:
    """Index of ``codes``, numbers from 0 below 2 ** levels whose last is the only 0."""

    def __init__(self, codes: np.ndarray, levels: int):
        order = suffix_array(codes)
        self.levels = levels
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=1 << levels))])
        self.tree: list[BitRank] = []
        row = codes[order - 1]
        for level in range(levels):
            bit = row >> levels - 1 - level & 1
            self.tree.append(BitRank(bit))
            ones = np.concatenate([[0], np.cumsum(bit)])
            begin, end = self._node(row, level)
            place = np.arange(len(row))
            before = ones[place] - ones[begin]
            zeros = end - begin - (ones[end] - ones[begin])
            moved = np.empty_like(row)
            moved[np.where(bit == 1, begin + zeros + before, place - before)] = row
            row = moved
        kept = order % SAMPLE == 0
        self.is_sampled, self.samples = BitRank(kept), order[kept]

    def _node(self, symbols: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbols that share the first ``level`` bits lie in that level of the tree."""
        rest = self.levels - level
        prefix = symbols >> rest
        return self.starts[prefix << rest], self.starts[prefix + 1 << rest]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its row of the transform."""
        for level, bits in enumerate(self.tree):
            begin, _ = self._node(symbols, level)
            ones = bits.ones(begin + rows) - bits.ones(begin)
            rows = np.where(symbols >> self.levels - 1 - level & 1 == 1, ones, rows - ones)
        return rows

    def back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one place earlier."""
        symbols = np.zeros_like(rows)
        for level, bits in enumerate(self.tree):
            begin = self.starts[symbols << self.levels - level]
            bit = bits.at(begin + rows)
            ones = bits.ones(begin + rows) - bits.ones(begin)
            rows = np.where(bit == 1, ones, rows - ones)
            symbols = symbols << 1 | bit
        return self.starts[symbols] + rows

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each pattern, a row of symbols."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.starts[-1])
        for step in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbols = patterns[live, lengths[live] - step].astype(np.int64)
            low[live], high[live] = (self.starts[symbols] + self.rank(symbols, rows[live]) for rows in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence where the suffix of each row starts."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        away = np.arange(len(rows))
        while len(away := away[self.is_sampled.at(rows[away]) == 0]):
            rows[away] = self.back(rows[away])
            steps[away] += 1
        return self.samples[self.is_sampled.ones(rows)] + steps
