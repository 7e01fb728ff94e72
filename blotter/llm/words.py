"""Words and word shingles of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns, whose bytes lie in one buffer.  The
functions here find words, hash them and combine them into shingles over
that buffer, in blocks of about a megabyte, so the work per text is a few
array operations and memory stays bounded by a block (or one long text).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of words: everything but blank characters, or letters and digits
# (each byte of a multi-byte character counts as a letter).
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, k, 2**64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE_INVERSE, k, 2**64))])
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Block:
    """Texts ``first .. first + n`` of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text is empty."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + block_bytes, "right")) - 1)
        yield Block(i, data[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
        i = j


@dataclass
class Words:
    """Words of a block in order; those of text i are ``bounds[i]:bounds[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(block: Block, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    inside = word_bytes[block.data]
    n = len(inside)
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    before[block.bounds] = False  # a word never runs on into the next text
    starts = np.flatnonzero(inside & ~before[:n])
    after = np.append(inside, False)
    after[block.bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def hash_words(block: Block, words: Words, lower: bool = True) -> np.ndarray:
    """64-bit hashes of words, after lower-casing A-Z if asked."""
    up, down = _powers.upto(len(block.data) + 1)
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
    np.cumsum(codes[block.data] * up[:-1], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def shingles(hashes: np.ndarray, words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, and where those of each text begin.

    A text with some words, but fewer than k, has its whole sequence as one.
    """
    counts = words.counts
    n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    # Position of each run's first word.
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    short = np.repeat(counts < k, n)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    for j in range(k):
        part = padded[at + j] * _PLACE_CODES[j]
        if short.any():
            part[short & (np.repeat(counts, n) <= j)] = 0
        out += part
    return mix(out), bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and where those of each text begin."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (
        np.concatenate(parts) if parts else hashes,
        np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64),
    )


def per_text(reduce: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty=0) -> np.ndarray:
    """``reduce`` over each text's values; ``empty`` for texts that have none."""
    out = np.full(len(bounds) - 1, empty, dtype=values.dtype)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        out[full] = reduce.reduceat(values, bounds[full])
    return out


_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def pieces_at_blanks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a long text at blanks, so that the words of a piece fit in memory."""
    at = 0
    while len(text) - at > size:
        blank = _BLANK.search(text, at + size)
        if blank is None:
            break
        yield text[at : blank.start()]
        at = blank.end()
    yield text[at:]
