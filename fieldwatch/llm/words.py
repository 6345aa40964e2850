"""Splitting and hashing the words of whole Arrow columns of text with numpy.

A column's texts lie back to back in one byte buffer, so words of thousands of documents
are found and hashed by a few array operations, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
#: For each byte value, whether it belongs to a word: everything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACES)] = False
#: ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: Bytes of text that the array operations take at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _MULTIPLIER, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """Words of a column of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        length = self.end - self.start
        shift = np.cumsum(length) - length
        inside = np.arange(int(length.sum())) - np.repeat(shift, length)
        codes = _BYTE_CODES[self.data[inside + np.repeat(self.start, length)]]
        codes *= _powers(int(length.max()))[inside]
        return mix(np.add.reduceat(codes, shift) + length.astype(np.uint64))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the bounds of each; null is empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.zeros(1, dtype=np.int64)
    if len(texts):
        bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text; ``lower`` lower-cases A-Z first."""
    data, bounds = buffers(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a text ends its last word
    starts[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(_LOWER[data] if lower else data, start, end, np.searchsorted(start, bounds))


def windows(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the word each starts at."""
    total = len(codes) - size + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = np.zeros(total, dtype=np.uint64)
    for k, power in enumerate(_powers(size)):
        out += codes[k : k + total] * power
    counts = np.diff(first)
    room = np.repeat(first[1:], counts)[:total] - np.arange(total) >= size
    at = np.flatnonzero(room)
    return mix(out[at]), at


def covered(at: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words starting at one of ``at``."""
    change = np.zeros(total + size + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change)[:total] > 0


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            base = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(low, high - low)
            low = high
