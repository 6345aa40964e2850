"""Tokenizing whole Arrow columns by their distinct pieces.

A text is cut wherever white space follows a character that isn't white space, and where a
punctuation mark follows an ASCII letter. The tokenizers used here never make a token, or look
for one, across such a cut, so a piece has the same tokens wherever it stands. Each distinct piece is tokenized once by a worker.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fieldwatch.llm.words import NOT_SPACE, buffers

#: ASCII letters, and marks that end a word before them and are in no special token.
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = np.array([chr(b) in ".,;:!?" for b in range(256)])

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's file, from ``folder`` or the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def cut(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For each piece its number among the distinct ones, those, and the bounds of each text's pieces."""
    data, bounds = buffers(texts)
    solid = NOT_SPACE[data]
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = (solid[:-1] & ~solid[1:]) | (_LETTER[data[:-1]] & _MARK[data[1:]])
    starts[bounds] = True
    at = np.flatnonzero(starts)
    if len(at) < 2:
        return np.zeros(0, np.int64), [], np.zeros(len(bounds), np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    return pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), np.searchsorted(at, bounds)


class Remembered:
    """Results for pieces, computed for many new ones at a time by ``compute``."""

    def __init__(self, compute: Callable[[list], list], remembered: int = REMEMBERED):
        self.compute, self.remembered, self.known = compute, remembered, {}

    def __call__(self, pieces: list) -> list:
        if len(self.known) > self.remembered:
            self.known = {}
        known = self.known
        new = list({piece: None for piece in pieces if piece not in known})
        known.update(zip(new, self.compute(new)))
        return [known[piece] for piece in pieces]


def laid_out(packed: list[bytes], which: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all texts in a row, and the bounds of each text's ids.

    ``packed`` holds the ids of each distinct piece, ``which`` and ``bounds`` are from ``cut``.
    """
    flat = np.frombuffer(b"".join(packed), dtype="<u4")
    size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    begin = np.cumsum(size) - size
    counts = size[which]
    ends = np.concatenate([[0], np.cumsum(counts)])
    take = np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], counts)
    return flat[take], ends[bounds]


def binary_rows(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian 32-bit integers in a binary column."""
    offsets = (bounds * 4).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
