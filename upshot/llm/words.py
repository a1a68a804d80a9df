"""Vectorized words of Arrow text columns: positions, hashes and hashes of word windows.

A word is a maximal run of bytes other than ASCII white space (``\\x20``, ``\\x09`` to
``\\x0D``). In UTF-8 those bytes never occur inside another character, so words are found
on the raw bytes of a whole batch at once, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Byte budget of one vectorized step; longer texts are processed alone.
SLICE_BYTES = 1 << 22
LONG_WORD = 64
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass
class Texts:
    """Bytes of consecutive texts: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """Words of a slice of texts; ``firsts[i]:firsts[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive texts of about ``limit`` bytes at a time; a null text is empty."""
    done = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield Texts(done + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
        done += len(part)


def find_words(texts: Texts, outside: np.ndarray = SPACE) -> Words:
    """Positions of all words; a word never reaches over the end of its text.

    ``outside`` marks the byte values that no word holds.
    """
    inside = ~outside[texts.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.bounds))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in order."""
    out = left * MIX_A
    out ^= out >> np.uint64(29)
    out += right
    out *= MIX_B
    out ^= out >> np.uint64(32)
    return out


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    lengths = words.ends - words.starts
    out = mix(np.full(len(lengths), 7, np.uint64), lengths.astype(np.uint64))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    live, at = np.flatnonzero(lengths <= LONG_WORD), 0
    while len(live):
        left = lengths[live] - at
        live, left = live[left > 0], left[left > 0]
        value = eight[words.starts[live] + at] & MASKS[np.minimum(left, 8)]
        out[live] = mix(out[live], value)
        at += 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[words.starts[i] : words.ends[i]].tobytes())
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes, by the position of its first one.

    Runs that cross texts are included; see :func:`window_fits`.
    """
    count = max(0, len(hashes) - size + 1)
    out, taken, power, width = None, 0, hashes, 1
    while count and taken < size:
        if size & width:
            piece = power[taken : taken + count]
            out = piece if out is None else mix(out, piece)
            taken += width
        if taken < size:
            power = mix(power[:-width], power[width:])
        width *= 2
    return out if count else np.zeros(0, np.uint64)


def window_fits(words: Words, size: int) -> np.ndarray:
    """Whether the window of ``size`` words from each position stays within its text."""
    total = int(words.firsts[-1])
    last = np.repeat(words.firsts[1:], words.counts)
    return (np.arange(total) + size <= last)[: max(0, total - size + 1)]


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Mask of the ``total`` positions that a run of ``size`` from any start covers."""
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge[:-1]) > 0
