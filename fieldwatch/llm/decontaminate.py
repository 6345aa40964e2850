"""Finding benchmark passages in training documents, and taking them out.

The normalised word windows of the benchmark form a hash set that is broadcast to the
tasks; each task slides the same windows over its documents, looks them up and compares
the words of every hit. The benchmark's size is measured first: one larger than a block
is scanned block by block, so a task never holds more than one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldwatch.llm.words import ALPHANUMERIC, Words, covered, slices, split_words, windows

WINDOW = 13
#: Benchmark text that is broadcast at a time.
BLOCK_BYTES = 32 << 20

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _phrase(words: Words, at: int, size: int) -> bytes:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.start[at : at + size], words.end[at : at + size]))


def build_index(rows: list[tuple[str, str]], window: int) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """Window size -> hash -> phrase -> items. An item shorter than a window is one window."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    words = split_words(pa.array([text for _, text in rows], pa.large_string()), ALPHANUMERIC, lower=True)
    codes = words.hashes()
    for (item, _), low, high in zip(rows, words.first[:-1], words.first[1:]):
        if size := min(window, int(high - low)):
            hashes, at = windows(codes[low:high], np.array([0, high - low]), size)
            for code, k in zip(hashes.tolist(), at.tolist()):
                index[size][code][_phrase(words, low + k, size)].add(item)
    return {size: {code: dict(phrases) for code, phrases in found.items()} for size, found in index.items()}


def _scanner(broadcast, text: str, into: str, schema: pa.Schema) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast.value
        known = {size: np.sort(np.fromiter(found, np.uint64, len(found))) for size, found in index.items()}
        for batch in slices(batches, text):
            words = split_words(batch[text], ALPHANUMERIC, lower=True)
            codes, hit, items = words.hashes(), np.zeros(len(words.start), dtype=bool), defaultdict(set)
            earlier = batch[into].to_pylist() if into in batch.schema.names else [None] * batch.num_rows
            for size, keys in known.items():
                hashes, at = windows(codes, words.first, size)
                likely = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes)
                proven = []
                for code, k in zip(hashes[likely].tolist(), at[likely].tolist()):
                    if names := index[size][code].get(_phrase(words, k, size)):
                        proven.append(k)
                        items[int(np.searchsorted(words.first, k, side="right")) - 1] |= names
                hit |= covered(np.array(proven, dtype=np.int64), size, len(hit))
            found = []
            for row, (low, high, before) in enumerate(zip(words.first[:-1], words.first[1:], earlier)):
                own = hit[low:high]
                for a, b in before["spans"] if before else ():
                    own[a:b] = True
                change = np.flatnonzero(np.diff(own, prepend=False, append=False))
                names = items.get(row, set()) | set(before["items"] if before else ())
                found.append({"n_words": high - low, "n_hit": int(own.sum()), "spans": change.reshape(-1, 2).tolist(), "items": sorted(names)})
            columns = [pa.array(found, schema.field(into).type) if name == into else batch[name] for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, into: str = "found", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``: what each whole text holds of the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. A
    word is hit when it lies in an occurrence of any ``window`` words in a row of an item;
    ``spans`` are the hit word ranges (end excluded), ``items`` the ids of the items found,
    as text. Null texts have no words, null items and items without words are never found,
    and an item whose id is null is reported as ``null``. A column of ``docs`` that is
    called ``into`` is replaced. Rows are neither dropped nor merged, repeated ones included.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("i"), F.col(item_text).alias("t")).where("t is not null")
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    out = docs.drop(into)
    schema = T.StructType([*out.schema.fields, T.StructField(into, FOUND)])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows], window))
        out = out.mapInArrow(_scanner(index, text, into, to_arrow_schema(schema)), schema)
    return out


def contaminated(found: str = "found", share: int = 20) -> F.Column:
    """Whether at least one in ``share`` words of a document is hit, and at least one is."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (F.lit(share) * hit >= words)


def drop_documents(docs: DataFrame, benchmark: DataFrame, share: int = 20, **names: str) -> DataFrame:
    """``docs`` without the contaminated ones; the others stay as they are."""
    into = "found" + "_" * (1 + max(map(len, docs.columns)))
    return find_passages(docs, benchmark, into=into, **names).where(~contaminated(into, share)).drop(into)


def drop_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **names: str) -> DataFrame:
    """``docs`` with the hit words cut out of their texts; what lies between them stays."""
    into = "found" + "_" * (1 + max(map(len, docs.columns)))
    marked = find_passages(docs, benchmark, text=text, into=into, **names)
    schema = to_arrow_schema(docs.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch[text].to_pylist()
            for row, found in enumerate(batch[into].to_pylist()):
                if found["n_hit"]:
                    words, raw = split_words(batch[text].slice(row, 1), ALPHANUMERIC), texts[row].encode()
                    cuts = [0, *(x for a, b in found["spans"] for x in (words.start[a], words.end[b - 1])), len(raw)]
                    texts[row] = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
            columns = [pa.array(texts, schema.field(name).type) if name == text else batch[name] for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return marked.mapInArrow(cut, docs.schema)
