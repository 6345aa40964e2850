"""Drawing documents that resemble a target collection, by importance weights.

Words and short runs of words are hashed into buckets. A bucket's gain is the logarithm of
how much more frequent it is in the target than in the corpus, and a document's weight is
the sum over its features. Random noise with a Gumbel distribution is added to the weight,
so that taking the highest scores draws documents in proportion to their importance.

Features are found for many texts at once: the texts are joined with a separator, one pass of
a pattern finds all words, and the documents' offsets tell which runs of words lie within one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.store import written
from fieldwatch.llm.words import slices
from fieldwatch.operators.ranking import with_place

#: Runs of ASCII letters and digits and of all non-ASCII characters, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands between two texts; no word holds it.
SEPARATOR = b"\n"


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document and the bucket of each feature, and the number of words of each document."""
    raw = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    ends = np.cumsum([len(text) + 1 for text in raw])
    found = list(WORD.finditer(SEPARATOR.join(raw).lower()))
    words = list(map(itemgetter(0), found))
    document = np.searchsorted(ends, np.fromiter(map(re.Match.start, found), np.int64, len(found)), side="right")
    codes, owners, hashes = list(map(crc32, words)), [document], []
    hashes.append(np.array(codes, dtype=np.int64))
    spaced = [b" " + word for word in words] if longest > 1 else []
    for size in range(2, longest + 1):
        codes = list(map(crc32, spaced[size - 1 :], codes))  # a checksum carries on from the run's first words
        within = document[: len(codes)] == document[size - 1 :]
        owners.append(document[: len(codes)][within])
        hashes.append(np.array(codes, dtype=np.int64)[within])
    return np.concatenate(owners), np.concatenate(hashes) % buckets, np.bincount(document, minlength=len(raw))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all of ``docs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(batch["text"], longest, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # a row for each bucket at most
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus for each bucket, rounded down."""
    room = len(corpus)
    all_corpus, all_target = float(corpus.sum() + room), float(target.sum() + room)
    ratio = lambda s, t: ((t + 1) * all_corpus) / ((s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
               buckets: int = 10_000, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Weight, score and rank of each of ``docs`` when drawing ones that are like ``target``.

    One row for each row of ``docs``: ``key``, n_features, weight, score and rank. Features are
    runs of 1 to ``longest`` words. Of the documents with at least ``least_words`` words, the
    ``percent`` with the highest scores are drawn; of equal scores, those with the smaller key.
    ``rank`` is the place among the drawn ones, and null for all others. A null text has no
    words. A null key counts as an empty one and comes first. Rows that share a key get the
    same noise and are drawn each by itself.
    """
    spark = docs.sparkSession
    gain = spark.sparkContext.broadcast(gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets)))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            document, bucket, words = features(batch["text"], longest, buckets)
            weight = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(weight, document, gain.value[bucket])
            count = np.bincount(document, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(words), pa.array(count), pa.array(weight)], ["key", "n_words", "n_features", "weight"])

    weighed = source.mapInArrow(weigh, f"key {source.schema['key'].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise).withColumn("able", F.col("n_words") >= least_words), "scores")
    drawn = scored.where("able").count() * percent // 100
    placed = with_place(scored, F.col("able").desc(), F.col("score").desc(), F.col("key").asc(), into="rank")
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """The rows of ``docs`` whose key was drawn (see ``importance``); rows without a key never are."""
    drawn = importance(docs, target, key=key, **how).where("rank is not null").select(key).distinct()
    return docs.join(drawn, key, "left_semi").select(docs.columns)
