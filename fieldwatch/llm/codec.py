"""Encoding documents with a streaming BPE machine, and decoding them again."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldwatch.llm.merges import Encoder, byte_letters
from fieldwatch.llm.pieces import REMEMBERED, Remembered, binary_rows, cut, laid_out
from fieldwatch.llm.splitting import merges_of, splitter
from fieldwatch.llm.words import SLICE_BYTES, slices

_tools: dict[int, tuple[Callable[[str], list[int | bytes]], Decoder, Encoder]] = {}


class Decoder:
    """Turns tokens into text one by one.

    Byte-level files that name a decoder give back the text: bytes are held until they
    complete a character. Files without one give the tokens' own strings, a space apart.
    """

    def __init__(self, description: str):
        merges = merges_of(description)
        whole = json.loads(description)
        self.plain = whole["decoder"] is None
        self.string = {i: s for s, i in {**merges.vocabulary, **merges.special}.items()}
        byte, special = {letter: b for b, letter in enumerate(byte_letters())}, set(merges.special.values())
        self.raw = {} if self.plain else {
            i: s.encode() if i in special else bytes(map(byte.__getitem__, s)) for i, s in self.string.items()
        }

    def decode(self, tokens: Iterable[int]) -> str:
        if self.plain:
            return " ".join(map(self.string.__getitem__, tokens))
        held = codecs.getincrementaldecoder("utf-8")("replace")
        return "".join(held.decode(self.raw[token]) for token in tokens) + held.decode(b"", final=True)


def piece_codec(description: str) -> tuple[Remembered, Decoder]:
    """What gives each piece of text its packed ids, and the decoder of whole texts.

    A worker keeps the tokenizer's tables and the encoder's steps; what is remembered of pieces goes
    with the task.
    """
    if (name := hash(description)) not in _tools:
        _tools[name] = splitter(description), Decoder(description), Encoder(merges_of(description))
    split, decoder, encoder = _tools[name]

    def run(pieces: list[str]) -> list[bytes]:
        parts = [split(piece) for piece in pieces]
        words = list({word: None for part in parts for word in part if isinstance(word, bytes)})
        packed = dict(zip(words, encoder.encode_words(words)))
        return [b"".join([packed[x] if isinstance(x, bytes) else pack("<I", x) for x in part]) for part in parts]

    return Remembered(run, REMEMBERED), decoder


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``into`` for each whole text: n_tokens, ids and decoded.

    ``ids`` are little-endian 32-bit integers, ``decoded`` is the text they decode to. A null
    text is empty. ``tokenizer`` is the text of a byte-level tokenizer's JSON file. Strings of
    special tokens inside a text become those tokens; none is added. A column of ``docs`` that
    is called ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    given = docs.drop(into)
    found = T.StructType().add("n_tokens", T.LongType()).add("ids", T.BinaryType()).add("decoded", T.StringType())
    schema = T.StructType([*given.schema.fields, T.StructField(into, found)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, decoder = piece_codec(shared.value)
        for batch in slices(batches, text, 4 * SLICE_BYTES):
            which, pieces, bounds = cut(batch[text])
            ids, ends = laid_out(known(pieces), which, bounds)
            texts = pa.array([decoder.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())
            struct = pa.StructArray.from_arrays([pa.array(np.diff(ends)), binary_rows(ids, ends), texts], fields=list(arrow.field(into).type))
            yield pa.RecordBatch.from_arrays([struct if name == into else batch[name] for name in arrow.names], schema=arrow)

    return given.mapInArrow(run, schema)
