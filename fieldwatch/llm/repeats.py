"""Removing word passages that an earlier document already holds.

Every seventh word of a document starts a reference block of seven words; the blocks do
not overlap. Any 13 words in a row contain exactly one block of their document, so a
passage of 13 words that two documents share shows up when each document probes the blocks
with every rolling window of seven words. Blocks found more than once are anchors. Around
them the documents compare all 13-word windows, whose union is the maximal exact repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldwatch.llm.blocks import BLOCK, BLOCK_BYTES, by_shard, in_blocks, joined, word_codes
from fieldwatch.llm.words import covered, split_words, windows

WINDOW = 13


def _order(table: pa.Table, key: str) -> np.ndarray:
    """Integer keys as the order in which documents count as earlier; null comes last."""
    return table[key].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(codes, return_inverse=True, return_counts=True)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, join: str | None = None,
                   into: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the words cut out of ``text`` that repeat an earlier document.

    Words are split at ASCII white space. A word goes when any ``window`` words in a row
    around it also occur in a document with a smaller ``key`` (an integer; null counts as
    the largest), judged on the texts as given. What is kept stays as it was, or has its
    words joined by ``join``. A null text becomes empty. Repeated rows do not remove each
    other's words. With ``into``, a struct column of that name tells n_words and n_removed.
    """
    size = (window + 1) // 2  # any window holds one aligned block of this size
    given = docs.drop(into) if into else docs
    blocks, n = in_blocks(given, text, block_bytes)

    def rolling(table: pa.Table) -> tuple:
        codes, first = word_codes(table, text)
        short, at = windows(codes, first, size)
        return codes, first, short, at

    def probe(table: pa.Table) -> pa.Table:
        _, first, short, at = rolling(table)
        found, which, counts = _distinct(short)
        anchor = np.zeros(len(found), dtype=bool)
        begin = first[np.searchsorted(first, at, side="right") - 1]
        anchor[which[(at - begin) % size == 0]] = True
        rows = [(shard, found[part].astype(np.uint32).tobytes(), (2 * (counts[part] > 1) + anchor[part]).astype(np.uint8).tobytes()) for shard, part in by_shard(found, n)]
        shards, codes, notes = zip(*rows) if rows else ((), (), ())
        block = [table[BLOCK][0].as_py()] * len(rows)
        return pa.table([pa.array(shards, pa.int64()), pa.array(block, pa.int64()), pa.array(codes, pa.binary()), pa.array(notes, pa.binary())], ["shard", "block", "codes", "notes"])

    def match(table: pa.Table) -> pa.Table:
        codes, row = joined(table["codes"], np.uint32)
        notes, _ = joined(table["notes"], np.uint8)
        found, which, counts = _distinct(codes)
        many, anchor = counts > 1, np.zeros(len(found), dtype=bool)
        many[which[notes > 1]] = True
        anchor[which[notes % 2 == 1]] = True
        answer = (many & anchor)[which]
        ends = np.searchsorted(row, np.arange(table.num_rows + 1))
        bits = [np.packbits(answer[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
        return pa.table([table["shard"], table["block"], pa.array(bits, pa.binary())], ["shard", "block", "bits"])

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["shard", "block", "codes", "owners"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        if not table.num_rows or not answers.num_rows:
            return pa.table([pa.array([], kind) for kind in kinds], names)
        codes, first, short, at = rolling(table)
        found, which, _ = _distinct(short)
        bits = dict(zip(answers["shard"].to_pylist(), answers["bits"].to_pylist()))
        anchored = np.zeros(len(found), dtype=bool)
        for shard, part in by_shard(found, n):
            anchored[part] = np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=part.stop - part.start)
        hits = np.zeros(len(codes) + 1, dtype=np.int64)
        hits[at[anchored[which]] + 1] = 1
        hits = np.cumsum(hits)  # anchors that start before a word
        wide, at = windows(codes, first, window)
        near = hits[at + window - size + 1] > hits[at]
        wide, owner = wide[near], _order(table, key)[np.searchsorted(first, at[near], side="right") - 1]
        found, which, _ = _distinct(wide)
        earliest = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, owner)
        rows = [(shard, table[BLOCK][0].as_py(), found[part].tobytes(), earliest[part].tobytes()) for shard, part in by_shard(found, n)]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 4, kinds)], names)

    def compare(table: pa.Table) -> pa.Table:
        codes, row = joined(table["codes"], np.uint64)
        owner, _ = joined(table["owners"], np.int64)
        found, which, _ = _distinct(codes)
        earliest = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, owner)
        late = earliest[which] < owner
        codes, row = codes[late], row[late]
        ends = np.searchsorted(row, np.arange(table.num_rows + 1))
        return pa.table([table["block"], pa.array([codes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["block", "late"])

    schema = T.StructType(given.schema.fields)
    if into:
        schema = schema.add(into, T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()))
    arrow = to_arrow_schema(schema)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow.empty_table()
        codes, first = word_codes(table, text)
        wide, at = windows(codes, first, window)
        found, which, _ = _distinct(wide)
        owner = _order(table, key)[np.searchsorted(first, at, side="right") - 1]
        earliest = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, owner)
        elsewhere = np.isin(found, joined(answers["late"], np.uint64)[0])
        gone = covered(at[elsewhere[which] | (earliest[which] < owner)], window, len(codes))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        texts = []
        for row, value in enumerate(table[text]):
            raw = (value.as_py() or "").encode()
            pieces = [raw]
            if removed[row]:
                change = np.flatnonzero(np.diff(~gone[first[row] : first[row + 1]], prepend=False, append=False))
                start = np.append(split_words(pa.array([raw.decode()], pa.large_string())).start, len(raw))
                pieces = [raw[start[a] : start[b]] for a, b in change.reshape(-1, 2)]
            if join is not None:
                pieces = [join.encode().join(word for piece in pieces for word in piece.split())]
            texts.append(b"".join(pieces).decode())
        new = {text: pa.array(texts, arrow.field(text).type)}
        if into:
            new[into] = pa.StructArray.from_arrays([pa.array(np.diff(first)), pa.array(removed)], ["n_words", "n_removed"])
        return pa.table([new[name] if name in new else table[name] for name in arrow.names], schema=arrow)

    questions = blocks.groupBy(BLOCK).applyInArrow(probe, "shard long, block long, codes binary, notes binary")
    anchors = questions.groupBy("shard").applyInArrow(match, "shard long, block long, bits binary")
    wide = blocks.groupBy(BLOCK).cogroup(anchors.groupBy("block")).applyInArrow(extend, "shard long, block long, codes binary, owners binary")
    late = wide.groupBy("shard").applyInArrow(compare, "block long, late binary")
    return blocks.groupBy(BLOCK).cogroup(late.groupBy("block")).applyInArrow(cut, schema)
