"""Words of whole texts as 64-bit hashes, computed over blocks of Arrow text.

A word is a run of bytes that are no separator; by default the separators are the space and the
characters from tab to carriage return. Words are never turned into Python objects: a
polynomial over the bytes of a block gives every word's hash from two running sums, so the cost
per byte does not depend on how many words there are. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, one per byte of a block."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(BLOCK_BYTES, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=8)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
    values += np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A random number for every byte, equal for equal bytes."""
    return _byte_values(False)[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = False) -> np.ndarray:
    """Hash of ``data[start:end]`` for each span; spans are ordered and do not overlap."""
    power, inverse = _powers()
    values = _byte_values(fold_case)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = int(np.searchsorted(ends, low + BLOCK_BYTES, "right"))
        if last <= first:  # one span longer than a block: fold its blocks together
            total = np.uint64(0)
            for at in range(low, int(ends[first]), BLOCK_BYTES):
                piece = values[data[at:min(at + BLOCK_BYTES, int(ends[first]))]]
                total = mix(np.array([total + np.sum(piece * power[:len(piece)])]))[0]
            out[first] = total
            first += 1
            continue
        sums = np.zeros(int(ends[last - 1]) - low + 1, np.uint64)
        np.cumsum(values[data[low:int(ends[last - 1])]] * power[:len(sums) - 1], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[end] - sums[begin]) * inverse[begin]
        first = last
    return mix(out)


class Block:
    """Consecutive texts of one Arrow column with the spans and hashes of their words.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``offsets`` its bytes in ``data``.
    """

    def __init__(self, row: int, data: np.ndarray, offsets: np.ndarray, separators: bytes,
                 fold_case: bool):
        self.row, self.data, self.offsets = row, data, offsets
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        mask = np.zeros(len(data) + 1, bool)
        mask[:-1] = inside[data]
        begins = mask[:-1].copy()
        begins[1:] &= ~mask[:-2]
        cut = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cut] = mask[cut]  # a word never runs on into the next text
        self.starts = np.flatnonzero(begins)
        stops = mask[:-1] & ~mask[1:]
        stops[cut - 1] = mask[cut - 1]
        self.ends = np.flatnonzero(stops) + 1
        self.hashes = hash_spans(data, self.starts, self.ends, fold_case)
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]

    def text(self, i: int) -> np.ndarray:
        return self.data[self.offsets[i]:self.offsets[i + 1]]


def blocks(texts: pa.Array, separators: bytes = SPACES, fold_case: bool = False) -> Iterator[Block]:
    """Cut an Arrow column of binary texts into blocks of whole texts of about BLOCK_BYTES."""
    texts = pc.fill_null(texts, b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        after = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        after = min(max(after, row + 1), len(texts))
        yield Block(row, data[offsets[row]:offsets[after]], offsets[row:after + 1] - offsets[row],
                    separators, fold_case)
        row = after


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; a shorter text is one run by itself."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    return mix(total)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of exactly ``size`` words, by running sums; empty for shorter texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, inverse = (_long_powers(len(words)) if len(words) > BLOCK_BYTES else _powers())
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1])


def _long_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))
