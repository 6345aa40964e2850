"""Scoring documents by the votes of their nearest labelled examples.

The examples form an inverted index over TF-IDF vectors. Their order is cut into blocks, and
each term knows its largest weight in every block. The sum of these bounds what an example
of the block can reach, so only blocks that may hold one of the nearest are scored, and the
neighbours found are exactly those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.llm.words import ALPHANUMERIC, slices, split_words

#: Labelled rows that become examples, at most, and the distinct words that they may hold in all.
EXAMPLES, EXAMPLE_WORDS = 4_000, 4_000_000
#: Weight of a word that says nothing about the label, in standard deviations of its label share.
PLAIN = 0.1
BLOCK = 64
NEAREST = 8
#: The commonest terms, which nearly every block has, are kept as a matrix; and texts that are multiplied with it at a time.
COMMON, TOGETHER = 512, 256


def _spread(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of several ranges one after another, and the range each belongs to."""
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + (begin - np.cumsum(count) + count)[owner], owner


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for the known terms of each text, in order."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    codes, text = words.hashes(), np.repeat(np.arange(len(texts)), words.counts)
    term = np.minimum(np.searchsorted(vocabulary, codes), max(len(vocabulary) - 1, 0))
    known = vocabulary[term] == codes if len(vocabulary) else np.zeros(len(codes), dtype=bool)
    cells, counts = np.unique(text[known] * max(len(vocabulary), 1) + term[known], return_counts=True)
    return *np.divmod(cells, max(len(vocabulary), 1)), counts


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the hashes of each text's distinct words and their counts, packed."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        found = [np.unique(hashes[low:high], return_counts=True) for low, high in zip(words.first, words.first[1:])]
        packed = [pa.array([x[k].astype(kind).tobytes() for x in found], pa.binary()) for k, kind in ((0, "<u8"), (1, "<u4"))]
        yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], *packed], ["key", "label", "codes", "counts"])


def association(term: np.ndarray, marks: np.ndarray, terms: int) -> np.ndarray:
    """Standard deviations by which each term's share of label 1 differs from that of all examples.

    ``term`` has an entry for each example with the term, ``marks`` that example's label.
    """
    total, marked = np.bincount(term, minlength=terms), np.bincount(term, marks, minlength=terms)
    share = marks.mean() if len(marks) else 0.0
    return np.abs(marked - total * share) / np.sqrt(total * share * (1 - share)).clip(1e-9) * (0 < share < 1)


class Index:
    """Unit vectors of the examples, term by term, with the largest weight in each block.

    It is made from the count of each term in each example. ``value`` is what a term is worth.
    Examples with the same commonest and weightiest terms stand side by side, so that the blocks differ.
    The few terms that occur nearly everywhere are a matrix beside the lists.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, count: np.ndarray, size: int, vocabulary: np.ndarray, value: np.ndarray):
        self.vocabulary, self.value, self.size = vocabulary, value, size
        weight = (1 + np.log(count)) * value[term]
        weight /= np.sqrt(np.bincount(example, weight**2, minlength=size))[example].clip(1e-12)
        first = [self._strongest(example, term, score, size) for score in (weight, np.bincount(term)[term] if len(term) else weight)]
        #: Where each place of the index is in the given order.
        self.given = np.lexsort(first)
        place = np.empty(size, np.int64)
        place[self.given] = np.arange(size)
        example = place[example]
        often = np.bincount(term, minlength=len(vocabulary))
        common = np.argsort(-often, kind="stable")[:COMMON]
        self.column = np.full(len(vocabulary), -1)
        self.column[common] = np.arange(len(common))
        inside = self.column[term] >= 0
        self.common = np.zeros((len(common), size), np.float32)
        self.common[self.column[term[inside]], example[inside]] = weight[inside]
        example, term, weight = example[~inside], term[~inside], weight[~inside]
        order = np.lexsort((example, term))
        term, self.example, self.weight = term[order], example[order].astype(np.int32), weight[order].astype(np.float32)
        cell = term * (size // BLOCK + 1) + self.example // BLOCK
        self.begin = np.flatnonzero(np.diff(cell, prepend=-1))
        self.count = np.diff(np.append(self.begin, len(cell)))
        self.block = self.example[self.begin] // BLOCK
        self.most = np.maximum.reduceat(self.weight, self.begin) if len(cell) else self.weight
        self.first = np.searchsorted(term[self.begin], np.arange(len(vocabulary) + 1))

    @staticmethod
    def _strongest(example: np.ndarray, term: np.ndarray, score: np.ndarray, size: int) -> np.ndarray:
        """For each example its term with the highest score."""
        found, order = np.zeros(size, np.int64), np.lexsort((score, example))
        found[example[order]] = term[order]  # of several, the last one stays
        return found

    def nearest_of(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of ``texts`` the ``k`` examples with the largest cosine above 0, best first, and the cosines.

        ``text``, ``term`` and ``weight`` are the entries of their unit vectors, in order.
        """
        bounds = np.searchsorted(text, np.arange(texts + 1))
        for low in range(0, texts, TOGETHER):
            high = min(texts, low + TOGETHER)
            part = slice(bounds[low], bounds[high])
            column = self.column[term[part]]
            shared, rest = column >= 0, np.flatnonzero(column < 0) + bounds[low]
            rows = np.zeros((high - low, len(self.common)), np.float32)
            rows[text[part][shared] - low, column[shared]] = weight[part][shared]
            ends = np.searchsorted(rest, bounds[low : high + 1])
            for scores, begin, end in zip(rows @ self.common, ends, ends[1:]):
                yield self._nearest(term[rest[begin:end]], weight[rest[begin:end]], scores, k)

    def _nearest(self, term: np.ndarray, weight: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given what common terms add to each score, and all other terms."""
        cells, owner = _spread(self.first[term], self.first[term + 1] - self.first[term])
        block, weight = self.block[cells], weight[owner]
        bound = np.maximum.reduceat(scores, np.arange(0, self.size, BLOCK)) if self.size else scores
        bound = bound + np.bincount(block, self.most[cells] * weight, minlength=len(bound))

        def score(chosen: np.ndarray) -> np.ndarray:
            some = chosen[block]
            at, cell = _spread(self.begin[cells[some]], self.count[cells[some]])
            return np.bincount(self.example[at], self.weight[at] * weight[some][cell], minlength=self.size)

        best = np.zeros(len(bound), dtype=bool)
        best[np.argsort(-bound)[:4]] = True
        scores = scores + score(best)
        least = np.partition(scores, -k)[-k] if self.size > k else 0.0
        rest = (bound >= least - 1e-6) & ~best
        if rest.any():
            scores += score(rest)
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if self.size > k else np.arange(self.size)
        near = near[scores[near] > 0]
        top = near[np.lexsort((self.given[near], -scores[near]))[:k]]
        return self.given[top], scores[top]


def score_by_neighbours(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
                        examples: int = EXAMPLES, k: int = NEAREST) -> DataFrame:
    """One row for each of ``docs``: key, score and evidence.

    ``labels`` (``key``, ``label`` 0 or 1) marks the rows to learn from; of more than
    ``examples``, or more than ``EXAMPLE_WORDS`` distinct words in them, those with the smallest key
    hashes are taken. Terms are all their words, weighted by the document frequency in all of ``docs`` and by
    how much the label depends on them, so that a few telling words outweigh a shared language.
    ``score`` is the share of label 1 among the ``k`` nearest examples, weighted by the square of their
    cosine, with the share among all examples counted as one weak neighbour; a text without known
    terms gets that share. ``evidence`` lists the neighbours' keys and cosines. Null labels and keys are
    not learned from, and without examples every score is 0.
    """
    spark = docs.sparkSession
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label is not null")
    chosen = chosen.dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(examples)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = source.join(F.broadcast(chosen), "key").dropDuplicates(["key"]).select("key", "label", "text")
    kind = source.schema["key"].dataType.simpleString()
    counted = known.mapInArrow(distinct_words, f"key {kind}, label int, codes binary, counts binary")
    # No more rows than ``examples`` come together here, whose words are then bounded.
    so_far = F.sum(F.length("counts") / 4).over(Window.orderBy(F.xxhash64("key"), "key"))
    rows = [
        (str(row["key"]), row["label"], np.frombuffer(row["codes"], "<u8"), np.frombuffer(row["counts"], "<u4"))
        for row in counted.withColumn("so_far", so_far).where(F.col("so_far") <= EXAMPLE_WORDS).collect()
    ]
    keys, marks = [row[0] for row in rows], np.array([row[1] for row in rows], dtype=float)
    example = np.repeat(np.arange(len(rows)), [len(row[2]) for row in rows])
    vocabulary, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *(row[2] for row in rows)]), return_inverse=True)
    count = np.concatenate([np.zeros(0, np.uint32), *(row[3] for row in rows)])
    terms = spark.sparkContext.broadcast(vocabulary)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(terms.value) + 1, dtype=np.int64), 0
        for batch in slices(batches, "text"):
            _, term, _ = term_counts(batch["text"], terms.value)
            total[:-1] += np.bincount(term, minlength=len(terms.value))
            rows += batch.num_rows
        total[-1] = rows
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = source.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(len(vocabulary) + 1)
    df[found["term"].to_numpy(dtype=np.int64)] = found["n"]
    value = (np.log((df[-1] + 1) / (df[:-1] + 1)) + 1e-3) * (PLAIN + association(term, marks[example], len(vocabulary)))
    index = spark.sparkContext.broadcast(Index(example, term, count, len(rows), vocabulary, value))
    prior = float(marks.mean()) if len(marks) else 0.0

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in slices(batches, "text"):
            text, term, count = term_counts(batch["text"], own.vocabulary)
            weight = (1 + np.log(count)) * own.value[term]
            weight /= np.sqrt(np.bincount(text, weight**2, minlength=batch.num_rows))[text].clip(1e-12)
            scores, evidence = [], []
            for near, cosine in own.nearest_of(text, term, weight, batch.num_rows, k):
                votes = cosine**2
                scores.append(float((votes @ marks[near] + 1e-3 * prior) / (votes.sum() + 1e-3)))
                evidence.append([{"key": keys[x], "cosine": c} for x, c in zip(near.tolist(), cosine.tolist())])
            pairs = pa.list_(pa.struct([("key", pa.string()), ("cosine", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores), pa.array(evidence, pairs)], ["key", "score", "evidence"])

    found = source.mapInArrow(vote, f"key {kind}, score double, evidence array<struct<key: string, cosine: double>>")
    return found.withColumnRenamed("key", key)
