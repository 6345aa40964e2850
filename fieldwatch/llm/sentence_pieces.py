"""SentencePiece encoding that keeps track of where in the text each token comes from.

A text is first normalised: at each character the longest entry of the model's compiled
character map that fits is replaced, and white space is marked. For every byte of the result
the place in the original text is recorded, which projects each token to its original bytes.
The normalised text is then cut where no token of the vocabulary can reach across, and each
distinct segment is encoded once by a worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from fieldwatch.llm.pieces import REMEMBERED, Remembered, binary_rows, laid_out
from fieldwatch.llm.words import buffers, slices

#: The mark that stands for white space in a vocabulary.
MARK = "▁".encode()
#: Kinds of vocabulary entries, as model files number them.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_codecs: dict[int, Codec] = {}


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, and their replacements.

    Each 32-bit unit of the trie holds the byte that leads to it, whether an entry ends there,
    and the offset to its children.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
        self.strings = blob[4 + size :]
        self.root = self._children(self.units[0])
        #: Whether an entry can begin with two given bytes.
        self.begins = np.zeros((256, 256), dtype=bool)
        for first in range(256):
            if (step := self._step(self.root, first)) is not None:
                self.begins[first] = [step[1] is not None or self._step(step[0], second) is not None for second in range(256)]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def _step(self, node: int, byte: int) -> tuple[int, int | None] | None:
        """The node that ``byte`` leads to, with the replacement's place if an entry ends there."""
        at = node ^ byte
        if at >= len(self.units) or self.units[at] & 0x800000FF != byte:
            return None
        below = at ^ self._children(self.units[at])
        return below, self.units[below] & 0x7FFFFFFF if self.units[at] >> 8 & 1 else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest entry that ``text`` has at ``at``."""
        node, found = self.root, None
        while at < len(text) and (step := self._step(node, text[at])) is not None:
            node, place = step
            at += 1
            if place is not None:
                found = at, place
        return found and (found[0], self.strings[found[1] : self.strings.index(b"\0", found[1])])


class Normalizer:
    """Normalises UTF-8 text as a model's specification says, and aligns the result with it."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The normalised bytes, and for each the byte of ``text`` it comes from, with a last one for the end."""
        end = len(text)
        data = np.frombuffer(text, np.uint8)
        starts = data & 0xC0 != 0x80
        source = np.maximum.accumulate(np.where(starts, np.arange(end), 0)) if end else np.zeros(0, np.int64)
        if self.map:
            data, source = self._replaced(text, data, starts, source)
        space = data == 0x20
        if self.squeeze:
            keep = ~(space & np.concatenate([[True], space[:-1]])[: len(space)])
            data, source, space = data[keep], source[keep], space[keep]
            end = end if len(data) else 0
        if self.prefix and len(data):
            data, source, space = np.insert(data, 0, 0x20), np.insert(source, 0, source[0]), np.insert(space, 0, True)
        size = np.where(space, len(MARK), 1)
        out = np.repeat(data, size)
        at = (np.cumsum(size) - size)[space]
        for k, byte in enumerate(MARK):
            out[at + k] = byte
        source = np.repeat(source, size)
        while self.squeeze and out[-3:].tobytes() == MARK:
            end, out, source = int(source[-3]), out[:-3], source[:-3]
        return out, np.append(source, end)

    def _replaced(self, text: bytes, data: np.ndarray, starts: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts, places, done = [data[:0]], [source[:0]], 0
        for at in np.flatnonzero(starts & self.map.begins[data, np.append(data[1:], 0)[: len(data)]]).tolist():
            if at < done or (found := self.map.longest(text, at)) is None:
                continue
            parts += [data[done:at], np.frombuffer(found[1], np.uint8)]
            places += [source[done:at], np.full(len(found[1]), at)]
            done = found[0]
        return np.concatenate([*parts, data[done:]]), np.concatenate([*places, source[done:]])


class Codec:
    """A model's normaliser, and its vocabulary applied to normalised segments."""

    def __init__(self, model: bytes):
        # Imported here because Spark can't ship this class to its workers with the module.
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        kinds = {piece.type for piece in proto.pieces}
        strings = [piece.piece for piece in proto.pieces if piece.type == NORMAL]
        across = any("▁" in string.lstrip("▁") for string in strings)
        if not proto.trainer_spec.byte_fallback or across or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE} or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("only models that spell unknown characters in bytes and end tokens at white space are known")
        self.normalize = Normalizer(proto.normalizer_spec)
        self.strip = "^ +" if self.normalize.squeeze else "^ " if self.normalize.prefix else ""
        self.size = np.array([1 if x.type == BYTE else 0 if x.type == CONTROL else len(x.piece.encode()) for x in proto.pieces])
        #: ASCII characters that are always tokens of their own.
        self.alone = np.zeros(256, dtype=bool)
        self.alone[list({*range(128)} - {*"".join(string for string in strings if len(string) > 1).encode()})] = True
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()

    def segments(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the segments of normalised texts begin, and the end of the last one."""
        marked = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 2:
            marked[: len(data) - 2] = (data[:-2] == MARK[0]) & (data[1:-1] == MARK[1]) & (data[2:] == MARK[2])
        starts = marked.copy()
        starts[3:] &= ~marked[:-3]  # a run of marks is one segment's beginning
        single = self.alone[data]
        starts[:-1] |= single
        starts[1:] |= single
        starts[bounds] = True
        return np.flatnonzero(starts)

    def coder(self) -> Remembered:
        """For each normalised segment its packed ids and the text they decode to."""

        def run(segments: list[str]) -> list[tuple[bytes, str]]:
            ids = self.library.encode(segments, num_threads=1) if segments else []
            texts = self.library.decode(ids, num_threads=1) if segments else []
            return [(np.array(x, "<u4").tobytes(), text) for x, text in zip(ids, texts)]

        return Remembered(run, REMEMBERED // 2)


def codec_of(model: bytes) -> Codec:
    """The codec of a model file's content, prepared once in each worker."""
    if (name := hash(model)) not in _codecs:
        _codecs[name] = Codec(model)
    return _codecs[name]


def model_file(path: str) -> bytes:
    """The content of a SentencePiece model file."""
    with open(path, "rb") as file:
        return file.read()


def encode_with_spans(docs: DataFrame, model: bytes, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``into`` for each whole text: n_tokens, ids, starts and decoded.

    ``ids`` and ``starts`` are little-endian 32-bit integers: the tokens, with those that mark
    begin and end, and the byte of the text's UTF-8 form at which each begins. A token ends where the
    next one begins; of a character that is spelled in bytes, the last one has its whole span.
    ``decoded`` is the text that the ids decode to. A null text is empty. A column of ``docs``
    that is called ``into`` is replaced. ``model`` is the content of a model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.drop(into)
    found = T.StructType().add("n_tokens", T.LongType()).add("ids", T.BinaryType()).add("starts", T.BinaryType()).add("decoded", T.StringType())
    schema = T.StructType([*given.schema.fields, T.StructField(into, found)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        known = codec.coder()
        for batch in slices(batches, text):
            raw, ends = buffers(batch[text])
            raw = raw.tobytes()
            parts = [codec.normalize(raw[low:high]) for low, high in zip(ends[:-1], ends[1:])]
            data = np.concatenate([part for part, _ in parts])
            bounds = np.cumsum([0, *(len(part) for part, _ in parts)])
            at = codec.segments(data, bounds) if len(data) else np.zeros(1, np.int64)
            cut = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
            which, first = cut.indices.to_numpy(), np.searchsorted(at, bounds)
            packed, decoded = zip(*known(cut.dictionary.to_pylist())) if len(which) else ((), ())
            ids, tokens = laid_out(list(packed), which, first)
            # Each token's first normalised byte, then the original byte that it comes from.
            size = codec.size[ids]
            place = np.cumsum(size) - size
            source = np.concatenate([origin[:-1] for _, origin in parts])
            starts = source[place]
            ids, starts = (np.insert(np.insert(x, tokens[:-1], low), tokens[1:] + np.arange(1, len(tokens)), high)
                           for x, low, high in ((ids, codec.begin, codec.end), (starts, 0, [origin[-1] for _, origin in parts])))
            tokens = tokens + 2 * np.arange(len(tokens))
            texts = pa.array(decoded, pa.string()).take(pa.array(which)) if len(which) else pa.array([], pa.string())
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), texts), "")
            texts = pc.replace_substring_regex(texts, codec.strip, "", max_replacements=1) if codec.strip else texts
            columns = [pa.array(np.diff(tokens)), binary_rows(ids, tokens), binary_rows(starts, tokens), texts]
            struct = pa.StructArray.from_arrays(columns, fields=list(arrow.field(into).type))
            yield pa.RecordBatch.from_arrays([struct if name == into else batch[name] for name in arrow.names], schema=arrow)

    return given.mapInArrow(run, schema)
