"""Resampling, SentencePiece spans and conversation repair against plain versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fieldwatch.llm import conversations, queries, resampling, sentence_pieces

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", " ", "\n\t ", "one", "The cat, the CAT and the dog.", "İstanbul ﬁn Ｋａｄｏ　㍿ é  x", "a  b   c ", " lead", "日本 𓀀\x00\n\nend",
    "▁mark▁ ▁", "<s> </s> <unk> <0x41>", "word " * 400, "x" * 3000, "one", "the cat sat on the mat with the dog and the bird " * 3,
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with a null key, and further columns that bear the names of results."""
    rows = [(k if k != 5 else None, text) for k, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit(1))
    return frame.withColumn("key", F.lit("k")).withColumn("rank", F.lit("own")).repartition(3)


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance(spark, docs, longest):
    target = spark.createDataFrame([("the cat and the dog",), (None,)], "text string")
    how = {"longest": longest, "buckets": 50, "percent": 50, "least_words": 3}
    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    corpus = Counter(bucket(x) for text in TEXTS for x in runs(text, longest)[1])
    wanted = Counter(bucket(x) for x in runs("the cat and the dog", longest)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * (s + 50) / ((corpus[k] + 1) * (t + 50)))) for k in range(50)]
    expected, able = [], []
    for key, text in enumerate(TEXTS):
        key = None if key == 5 else key
        words, found = runs(text, longest)
        chance = (int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[bucket(x)] for x in found)
        expected.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None])
        able += [expected[-1]] if len(words) >= 3 else []
    for place, row in enumerate(sorted(able, key=lambda row: (-row[3], -1 if row[0] is None else row[0]))[: len(able) // 2]):
        row[4] = place + 1
    got = resampling.importance(docs, target, **how).collect()
    assert sorted(str(list(row)) for row in got) == sorted(map(str, expected))
    drawn = resampling.draw_documents(docs, target, **how)
    assert drawn.columns == docs.columns
    assert {row.doc_id for row in drawn.collect()} == {row[0] for row in expected if row[4] and row[0] is not None}


def byte_places(text, places):
    sizes = np.cumsum([0, *(len(c.encode()) for c in text)])
    return [int(sizes[k]) for k in places]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("flags", [(True, True), (True, False), (False, True), (False, False)])
def test_normalizer_aligns_as_the_library(rule, flags):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=flags[0], remove_extra_whitespaces=flags[1], escape_whitespaces=True)
    own = sentence_pieces.Normalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    draw = random.Random(5)
    made = ["".join(draw.choice("aeé ́ｶﾞﾞ㍿ﬁ　\n▁Å𓀀각") for _ in range(draw.randint(1, 30))) for _ in range(300)]
    for text in [*filter(None, TEXTS), *made]:
        data, source = own(text.encode())
        normal, places = library.normalize(text, with_offsets=True)
        assert data.tobytes().decode() == normal, text
        starts = np.cumsum([0, *(len(c.encode()) for c in normal)])
        assert source[starts].tolist() == byte_places(text, places), text


def test_pieces_and_their_spans(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    coded = sentence_pieces.encode_with_spans(docs, sentence_pieces.model_file(path))
    assert coded.columns == [*(c for c in docs.columns if c != "tokens"), "tokens"]
    for text, tokens in coded.select("text", "tokens").collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(tokens["ids"], "<u4").tolist() == ids and tokens.n_tokens == len(ids)
        assert tokens.decoded == library.decode(ids)
        begins = [piece.begin for piece in library.encode(text or "", return_type="proto").pieces]
        assert np.frombuffer(tokens.starts, "<u4").tolist() == [0, *begins, len((text or "").encode())]


def all_repairs(turns):
    """Least (cost, audit) over all edits from each point on, without a search."""
    follows, made = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), (2, 2, 3, 2)

    @functools.cache
    def rest(at, last, inserted):
        options = [(0, "")] if at == len(turns) and last in (0, 3) else []
        steps = [("I", 2, at, made[last], inserted + 1)] if inserted < 4 else []
        if at < len(turns):
            initial, fault = turns[at]
            steps.append(("D", 3, at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps.append(("R", 2 + extra, at + 1, made[last], 0))
                steps += [("K", extra, at + 1, follows[last][initial], 0)] if initial in follows[last] else []
        for letter, cost, *node in steps:
            further, audit = rest(*node)
            options.append((cost + further, letter + audit))
        return min(options, default=(10**9, ""))

    return rest(0, 0, 0)


def test_cheapest_edits_and_their_order():
    draw = random.Random(1)
    for _ in range(3000):
        turns = tuple((draw.choice("uuaasx"), draw.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 9)))
        assert conversations.cheapest_edits(turns) == all_repairs(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "assistant", "And"),
        (2, None, "system", "Be kind."), (2, 3, "user", " "), (2, 4, None, None), (None, 1, "assistant", "Hm."), (3, 1, "user", "a" * 300_000 + "."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("own"))
    found = {row.conv_id: row for row in conversations.repair_conversations(frame).collect()}
    assert found[1][1:9] == (4, 2, 0, 1, 1, 2, 6, "KKDD")
    assert [tuple(x) for x in found[1].repaired] == [("user", "Hello?"), ("assistant", "Yes.")]
    assert found[2][1:9] == (3, 0, 2, 0, 0, 1, 9, "DDD") and found[2].repaired == []
    assert found[None].audit == "IK" and found[3].audit == "KI"
    assert conversations.repair_conversations(frame.limit(0)).count() == 0


def test_queries_over_a_folder(spark, scratch, docs):
    docs.drop("tokens", "key", "rank").where("doc_id is not null").write.parquet(f"{scratch}/documents.parquet")
    docs.select(F.col("doc_id").alias("item_id"), "text").limit(3).write.parquet(f"{scratch}/benchmark.parquet")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in queries.sentence_piece_documents(spark, scratch).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        expected = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode()))
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == expected
    ranks = [row["rank"] for row in queries.target_resampling(spark, scratch).collect()]
    assert len(ranks) == len(TEXTS) - 1 and sorted(filter(None, ranks)) == [*range(1, 1 + len([r for r in ranks if r]))]
