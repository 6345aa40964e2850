"""Token counts of documents from a tokenizer compiled to a finite-state transducer.

The transducer's transitions emit numbers of tokens (``merges.Counter``). A text is cut into
chunks where the machine is back in its start state whatever came before, so a chunk's state
map is constant and composing maps adds their counts: a text's count is a difference of the
prefix sums over its chunks. Equal chunks are run once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwatch.llm.merges import Counter
from fieldwatch.llm.pieces import REMEMBERED, Remembered, cut
from fieldwatch.llm.splitting import merges_of, splitter
from fieldwatch.llm.words import slices

_counters: dict[int, Remembered] = {}


def chunk_counter(description: str) -> Remembered:
    """Counts the tokens of chunks; one for each worker and tokenizer."""
    if (name := hash(description)) not in _counters:
        merges, split = merges_of(description), splitter(description)
        count = Counter(merges).count

        words = Remembered(lambda new: [1 if isinstance(word, int) else count(merges.word(word)) for word in new], REMEMBERED // 4)

        def run(chunks: list[str]) -> list[int]:
            parts = [split(chunk) for chunk in chunks]
            found = iter(words([word for part in parts for word in part]))
            return [sum(next(found) for _ in part) for part in parts]

        _counters[name] = Remembered(run, REMEMBERED // 2)
    return _counters[name]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``: key, n_bytes and n_tokens of the whole text; null is empty.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file. Strings of special tokens
    inside a text count as those tokens; none is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.struct(F.col(key).alias("key"), size.alias("n_bytes")).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = chunk_counter(shared.value)
        for batch in slices(batches, "text"):
            which, chunks, bounds = cut(batch["text"])
            sums = np.concatenate([[0], np.cumsum(np.array(count(chunks), dtype=np.int64)[which])])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.diff(sums[bounds]))], ["row", "n_tokens"])

    out = rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("n_tokens", T.LongType())]))
    return out.select(F.col("row.key").alias(key), "row.n_bytes", "n_tokens")
