"""Asking the whole corpus about the word codes of a block of documents.

Documents are dealt into blocks of a few megabytes of text. A block states each of its
64-bit codes once, as packed arrays split over shards by the code's range; a shard sees a
code from every block that has it and answers each block. So what is shuffled is a few
bytes for each distinct code of a block, however often it occurs, and no task holds more
than a block or a shard. The number of both follows the measured size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.words import slices, split_words

BLOCK_BYTES = 8 << 20
#: Column that names a row's block.
BLOCK = "block__"
#: Blocks that a partition of a large corpus holds.
PARTITION_BLOCKS = 16


def in_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``BLOCK``, and the number of blocks. Equal rows share a block."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)), F.lit(n))), n


def kept(blocks: DataFrame, n: int) -> DataFrame:
    """``blocks`` (``n`` of them) dealt out and sorted by block once, for several passes over them.

    The rows stay on the disks of the executors, so grouping by ``BLOCK`` moves no text again.
    The caller unpersists them after the last pass.
    """
    shuffled = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(n, max(shuffled, n // PARTITION_BLOCKS))
    return blocks.repartition(partitions, BLOCK).sortWithinPartitions(BLOCK).persist(StorageLevel.DISK_ONLY)


def word_codes(table: pa.Table, text: str, **how) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of a block's texts, and the bounds of each text's words."""
    codes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(table.to_batches(), text):
        words = split_words(part[text], **how)
        codes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(codes), np.cumsum(np.concatenate(counts))


def shard_bounds(codes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's share of sorted ``codes`` begins and ends."""
    steps = [(k << 64) // shards for k in range(1, shards)]
    return np.concatenate([[0], np.searchsorted(codes, np.array(steps, dtype=np.uint64)), [len(codes)]]).astype(np.int64)


def by_shard(codes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards that have any of the sorted ``codes``, with their part of them."""
    bounds = shard_bounds(codes, shards)
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        yield shard, slice(int(bounds[shard]), int(bounds[shard + 1]))


def joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of a binary column as one array, and the row each element is from."""
    parts = [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]
    rows = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), rows
