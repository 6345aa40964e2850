"""Token ids of documents in flat binary files, for training jobs to map into memory.

``part-N.ids`` holds unsigned little-endian integers, document after document,
``part-N.ends`` the 64-bit end of each document's ids in that file and ``part-N.keys`` its
64-bit key. ``index.json`` lists the parts in key order with the width of an id and each
part's base, the number of ids before it: a prefix sum over the parts' totals.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwatch.llm.pieces import Remembered, binary_rows, cut, laid_out
from fieldwatch.llm.words import slices

#: Text that goes into one part, about.
PART_BYTES = 32 << 20
#: Stands for a null key.
NO_KEY = np.iinfo(np.int64).min

_encoders: dict[int, Remembered] = {}


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; ``file:/x`` is read as ``/x``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def library_encoder(description: str) -> Remembered:
    """Encodes pieces with the tokenizers library; one for each worker and tokenizer."""
    if (name := hash(description)) not in _encoders:
        tokenizer = Tokenizer.from_str(description)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode(pieces: list[str]) -> list[bytes]:
            parts = (pieces[k : k + 4096] for k in range(0, len(pieces), 4096))
            return [np.array(x.ids, "<u4").tobytes() for part in parts for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

        _encoders[name] = Remembered(encode)
    return _encoders[name]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES) -> None:
    """Write the ids of every whole text, then ``end``, in ascending key order below ``path``.

    ``tokenizer`` is the text of a tokenizer's JSON file, ``path`` a new folder that driver and
    executors share. Keys are integers; rows without one come first, and a null text is
    empty. A part is written under a name of its own and then renamed, so a repeated task
    leaves no half-written part.
    """
    spark = docs.sparkSession
    width = 2 if max(end, Tokenizer.from_str(tokenizer).get_vocab_size() - 1) < 1 << 16 else 4
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    _store(path)[0].create_dir(_store(path)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = library_encoder(shared.value), TaskContext.get().partitionId()
        store, folder = _store(path)
        names = {kind: f"{folder}/part-{part:06d}.{kind}" for kind in ("ids", "ends", "keys")}
        draft, n, rows_out = uuid.uuid4().hex, 0, 0
        files = {kind: store.open_output_stream(f"{name}.{draft}") for kind, name in names.items()}
        for batch in slices(batches, "text"):
            which, pieces, bounds = cut(batch["text"])
            ids, ends = laid_out(encode(pieces), which, bounds)
            ids, ends = np.insert(ids, ends[1:], end), ends[1:] + np.arange(1, len(ends))
            files["ids"].write(ids.astype(f"<u{width}").tobytes())
            files["ends"].write((ends + n).astype("<i8").tobytes())
            files["keys"].write(batch["key"].fill_null(NO_KEY).to_numpy().astype("<i8").tobytes())
            n, rows_out = n + len(ids), rows_out + len(ends)
        for kind, name in names.items():
            files[kind].close()
            store.move(f"{name}.{draft}", name)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [rows_out], "ids": [n]})

    ordered = rows.repartitionByRange(max(1, math.ceil(total / part_bytes)), "key").sortWithinPartitions("key", F.xxhash64("text"))
    parts = sorted(tuple(r) for r in ordered.mapInArrow(write, "part long, docs long, ids long").collect())
    bases = np.cumsum([0, *(n for *_, n in parts)]).tolist()
    index = {"width": width, "parts": [{"part": part, "docs": rows, "ids": n, "base": base} for (part, rows, n), base in zip(parts, bases)]}
    store, folder = _store(path)
    with store.open_output_stream(f"{folder}/index.json") as file:
        file.write(json.dumps(index).encode())


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """key, start, n_tokens and ids (32-bit, little-endian) of each document below ``path``.

    ``start`` counts the ids of all documents before it.
    """
    store, folder = _store(path)
    with store.open_input_stream(f"{folder}/index.json") as file:
        index = json.loads(file.read())
    width = index["width"]

    def mapped(name: str, kind: str) -> np.ndarray:
        store, folder = _store(path)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(f"{folder}/{name}", kind, "r")
        with store.open_input_stream(f"{folder}/{name}") as file:
            return np.frombuffer(file.read(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch["part"].to_pylist(), batch["base"].to_pylist()):
                ids, ends, keys = (mapped(f"part-{part:06d}.{kind}", dtype) for kind, dtype in (("ids", f"<u{width}"), ("ends", "<i8"), ("keys", "<i8")))
                bounds, low = np.concatenate([[0], ends]), 0
                while low < len(keys):
                    high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + (1 << 20), side="right")) - 1)
                    own = bounds[low : high + 1]
                    rows = binary_rows(ids[own[0] : own[-1]].astype("<u4"), own - own[0])
                    key = pa.array(keys[low:high], pa.int64(), mask=np.asarray(keys[low:high] == NO_KEY))
                    yield pa.RecordBatch.from_arrays([key, pa.array(own[:-1] + base), pa.array(np.diff(own)), rows], ["key", "start", "n_tokens", "ids"])
                    low = high

    parts = [(x["part"], x["base"]) for x in index["parts"] if x["docs"]]
    listed = spark.createDataFrame(parts, "part long, base long").repartition(max(1, len(parts)))
    return listed.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
