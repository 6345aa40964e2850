"""Log-probabilities of documents under a log-bilinear language model.

The model predicts the class of the next word from the classes of the two before it. The most
frequent words are classes of their own. Every other word gets its class from the company it
keeps: each word has a random direction, the directions of a word's neighbours are added up over
all training documents, and the signs of that sum are its class, so words used alike share one.
The model is trained by noise-contrastive estimation on the class counts of all training
documents; the number of classes and of training steps grows with the documents. A word is
then given its smoothed share of its class, so the probabilities of all words add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldwatch.llm.blocks import BLOCK, BLOCK_BYTES, by_shard, in_blocks, joined, kept, word_codes
from fieldwatch.llm.store import written
from fieldwatch.llm.words import mix, slices

#: Frequent words that are classes of their own, the end included.
FREQUENT = 64
#: Signs that are kept of the sum of a word's neighbours, and how far neighbours may be away.
SIGNS, NEAR = 8, 4
#: Code of the end of a text, which also stands before its first word.
END = np.uint64(0x656E64)
LEARN = "learn__"


def train(counts: np.ndarray, size: int = 16, steps: int = 2000, batch: int = 2048, noise: int = 8, rate: float = 0.05, seed: int = 1) -> np.ndarray:
    """Normalised log-probabilities [before last, last, next] from class counts of that shape.

    Each position before the next word has a matrix of its own that turns a word's vector
    into a prediction of the next word's vector; the model starts as the class frequencies.
    """
    k = counts.shape[0]
    rng = np.random.default_rng(seed)
    share = (counts.sum(axis=(0, 1)) + 1.0) / (counts.sum() + k)
    words, bias = rng.normal(0, 0.1, (k, size)), np.log(share)
    turn = np.stack([np.zeros((size, size))] * 2)
    parameters = [words, bias, turn]
    squares = [np.full_like(x, 1e-6) for x in parameters]
    chance, unit = np.cumsum(counts.ravel()) / max(counts.sum(), 1), np.eye(k)
    drawn = lambda sums, shape: np.minimum(np.searchsorted(sums, rng.random(shape), side="right"), len(sums) - 1)
    for step in range(steps if counts.sum() else 0):
        old, last, word = np.unravel_index(drawn(chance, batch), counts.shape)
        seen = np.concatenate([word[:, None], drawn(np.cumsum(share), (batch, noise))], axis=1)
        context = np.stack([words[old], words[last]])
        guess = (context @ turn).sum(axis=0)
        score = np.take_along_axis(guess @ words.T + bias, seen, axis=1)
        wrong = 1 / (1 + np.exp(-(score - np.log(noise * share[seen]))))
        wrong[:, 0] -= 1
        wrong /= batch
        blame = np.bincount((np.arange(batch)[:, None] * k + seen).ravel(), wrong.ravel(), batch * k).reshape(batch, k)
        pull = blame @ words
        vectors = blame.T @ guess + unit[old].T @ (pull @ turn[0].T) + unit[last].T @ (pull @ turn[1].T)
        grads = [vectors, blame.sum(axis=0), context.transpose(0, 2, 1) @ pull]
        for x, g, s in zip(parameters, grads, squares):
            s += g * g
            x -= rate * (1 - step / steps) * g / np.sqrt(s)
    chances = np.empty((k, k, k), np.float32)
    for old in range(k):
        score = (words[old] @ turn[0] + words @ turn[1]) @ words.T + bias
        score -= score.max(axis=1, keepdims=True)
        chances[old] = score - np.log(np.exp(score).sum(axis=1, keepdims=True))
    return chances


def _tokens(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word codes with ``END`` after each text, and the bounds of the texts' tokens."""
    return np.insert(codes, first[1:], END), first + np.arange(len(first))


def _company(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the sum of the directions of the words up to ``NEAR`` before and after it in its text."""
    low_byte = (mix(tokens) & np.uint64(255)).astype(np.uint8)
    own = np.unpackbits(low_byte[:, None], axis=1).astype(np.int32) * 128 - 64
    own -= np.rint(own.mean(axis=0)).astype(np.int32)  # what all words have in common tells nothing
    own[tokens == END] = 0
    sums = np.concatenate([np.zeros((1, SIGNS), np.int32), np.cumsum(own, axis=0, dtype=np.int32)])
    at, counts = np.arange(len(tokens)), np.diff(first)
    low = np.maximum(at - NEAR, np.repeat(first[:-1], counts))
    high = np.minimum(at + NEAR + 1, np.repeat(first[1:], counts))
    return sums[high] - sums[low] - own


def _before(own: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the two tokens before each token of its text; class 0, the end, stands before the first."""
    last, old = np.roll(own, 1), np.roll(own, 2)
    begin = first[:-1]
    last[begin] = old[begin] = 0
    old[begin[np.diff(first) > 1] + 1] = 0
    return old, last


def score_documents(docs: DataFrame, learn: F.Column, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each of ``docs``: key, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words split at ASCII white space, A-Z lower-cased, and an end; a null text is
    only an end. The model learns from the rows where ``learn`` is true (null: false).
    ``base_score`` is the log10 probability under add-one smoothed word frequencies, ``score``
    under the model. ``n_known`` counts tokens seen in training. Word counts are exact and
    cover all rows learned from, whatever their number.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias(LEARN))
    blocks, n = in_blocks(rows, "text", block_bytes)
    blocks = kept(blocks, n)

    def state(table: pa.Table) -> pa.Table:
        tokens, first = _tokens(*word_codes(table, "text", lower=True))
        found, which = np.unique(tokens, return_inverse=True)
        learned = np.repeat(table[LEARN].to_numpy(), np.diff(first))
        counts = np.bincount(which[learned], minlength=len(found)).astype(np.uint32)
        company = _company(tokens, first)[learned]
        company = np.stack([np.bincount(which[learned], x, len(found)) for x in company.T], axis=1).astype(np.int32)
        parts = [(shard, table[BLOCK][0].as_py(), found[x].tobytes(), counts[x].tobytes(), company[x].tobytes()) for shard, x in by_shard(found, n)]
        return pa.table(dict(zip(("shard", "block", "codes", "counts", "company"), map(list, zip(*parts)))))

    def answer(table: pa.Table) -> pa.Table:
        codes, row = joined(table["codes"], np.uint64)
        counts, _ = joined(table["counts"], np.uint32)
        company = joined(table["company"], np.int32)[0].reshape(-1, SIGNS)
        found, which = np.unique(codes, return_inverse=True)
        total = np.bincount(which, counts).astype(np.int64)
        signs = np.packbits(np.stack([np.bincount(which, x) > 0 for x in company.T], axis=1), axis=1, bitorder="little")[:, 0]
        ends = np.searchsorted(row, np.arange(table.num_rows + 1))
        top = np.lexsort((found, -total))[:frequent]
        tokens, words = np.bincount(signs, total, 256), np.bincount(signs[total > 0], minlength=256)
        once = lambda found: pa.array([found] + [None] * (table.num_rows - 1), pa.list_(pa.struct([(x, pa.int64()) for x in found[0]])))
        return pa.table([
            table["shard"], table["block"],
            *(pa.array([x[which[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) for x in (total, signs)),
            once([{"sign": k, "tokens": int(tokens[k]), "words": int(words[k])} for k in range(256)]),
            once([{"code": int(found[x].view(np.int64)), "n": int(total[x]), "sign": int(signs[x])} for x in top]),
        ], ["shard", "block", "counts", "signs", "sums", "top"])

    stated = blocks.groupBy(BLOCK).applyInArrow(state, "shard long, block long, codes binary, counts binary, company binary")
    answers = written(stated.groupBy("shard").applyInArrow(answer, (
        "shard long, block long, counts binary, signs binary, "
        "sums array<struct<sign: long, tokens: long, words: long>>, top array<struct<code: long, n: long, sign: long>>")), "word-counts")
    sums = np.zeros((2, 256), np.int64)
    for r in answers.select(F.inline("sums")).groupBy("sign").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        sums[:, r["sign"]] = r["tokens"], r["words"]
    total, known = sums.sum(axis=1).tolist()
    ranked = answers.select(F.inline("top")).where("n > 0").orderBy(F.desc("n"), "code").limit(frequent).collect()
    own_class = [r for r in ranked if r["code"] != int(END)][: frequent - 1]
    for r in [*own_class, *(r for r in ranked if r["code"] == int(END))]:
        sums[:, r["sign"]] -= r["n"], 1
    head = np.array([int(END), *(r["code"] for r in own_class)], dtype=np.int64).view(np.uint64)
    order = np.argsort(head)
    signs_kept = min(SIGNS, 1 + total.bit_length() // 5)
    company_classes = 1 << signs_kept
    class_tokens, class_words = sums.reshape(2, -1, company_classes).sum(axis=1)
    class_words[0] += 1  # a word never seen in training
    k = len(head) + company_classes

    def label(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return labelled.empty_table()
        tokens, first = _tokens(*word_codes(table, "text", lower=True))
        found, which = np.unique(tokens, return_inverse=True)
        replies = {shard: x for shard, *x in zip(*(answers[c].to_pylist() for c in ("shard", "counts", "signs")))}
        shards = [replies[shard] for shard, _ in by_shard(found, n)]
        counts = np.concatenate([np.frombuffer(x, np.int64) for x, _ in shards])
        company = np.concatenate([np.frombuffer(x, np.uint8) for _, x in shards]).astype(np.int64) % company_classes
        company[counts == 0] = 0
        at = np.minimum(np.searchsorted(head, found, sorter=order), len(head) - 1)
        alone = head[order[at]] == found
        inside = np.where(alone, 0, np.log10((counts + 1) / (class_tokens + class_words)[company]))
        own = np.where(alone, order[at], len(head) + company).astype(np.uint16)[which]
        base = np.log10((counts + 1) / (total + known + 1))
        add = lambda x: pa.array(np.add.reduceat(x[which], first[:-1]))
        classes = pa.array([own[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
        columns = [table["key"], table[LEARN], classes, pa.array(np.diff(first)), add((counts > 0).astype(np.int64)), add(base), add(inside)]
        return pa.table(columns, schema=labelled)

    kinds = T.StructType([rows.schema["key"], rows.schema[LEARN]]).add("classes", "binary").add("n_tokens", "long").add("n_known", "long")
    kinds = kinds.add("base_score", "double").add("inside", "double")
    labelled = to_arrow_schema(kinds)
    given = answers.select("shard", "block", "counts", "signs").groupBy("block")
    documents = written(blocks.groupBy(BLOCK).cogroup(given).applyInArrow(label, kinds), "word-classes")
    blocks.unpersist()

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(k**3, dtype=np.int64)
        for batch in slices(batches, "classes"):
            own, first = _unpacked(batch)
            old, last = _before(own, first)
            cells, seen = np.unique((old * k + last) * k + own, return_counts=True)
            counts[cells] += seen
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["cell", "n"])

    cells = documents.where(LEARN).select("classes").mapInArrow(triples, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(k**3)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    steps = 500 << signs_kept // 2
    model = spark.sparkContext.broadcast(train(counts.reshape(k, k, k), steps=steps) / np.float32(np.log(10)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes"):
            own, first = _unpacked(batch)
            chance = np.add.reduceat(model.value[*_before(own, first), own], first[:-1], dtype=np.float64)
            columns = [batch["key"], batch["n_tokens"], batch["n_known"], pa.array(np.full(batch.num_rows, total)), batch["base_score"],
                       pa.array(batch["inside"].to_numpy() + chance)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    out = T.StructType([rows.schema["key"]]).add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long")
    return documents.mapInArrow(score, out.add("base_score", "double").add("score", "double")).withColumnRenamed("key", key)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token classes of all documents of a batch, and the bounds of each document's."""
    parts = [np.frombuffer(x, np.uint16) for x in batch["classes"].to_pylist()]
    return np.concatenate(parts).astype(np.int64), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
