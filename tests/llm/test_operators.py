"""The corpus operators against brute-force versions, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwatch.llm import (
    codec, decontaminate, language_model, near_duplicates, neighbours, quality, repeats, token_counts, token_files, warc,
)
from fieldwatch.llm.merges import Counter, Encoder, Merges
from fieldwatch.llm.pieces import tokenizer_file
from fieldwatch.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
LONG_MAX = 2**63 - 1


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies and shared passages; nulls, blanks and a repeated row."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["the", "on", "é", "Ma", "x.", "ß", "12", "ing"]) for _ in range(draw.randint(1, 4)))
    passage = [word() for _ in range(30)]
    out = []
    for key in range(40):
        words = [word() for _ in range(draw.choice([1, 3, 8, 60, 300]))]
        if key % 4 == 0:
            words[2:2] = passage
        if key % 5 == 0 and out:
            words = re.findall(WORD, out[draw.randrange(len(out))][1]) or words
            if key % 10 == 0 and len(words) > 50:
                words[7] = "edited"
        out.append((key, draw.choice([" ", "  ", "\n"]).join(words)))
    return [*out, (40, None), (41, ""), (42, " \n "), (None, " ".join(passage)), out[3], (43, "<|endoftext|> Σ 日本 " * 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns that bear the names of results."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumn("n_words", F.lit("own")).withColumn("tokens", F.lit(1)).withColumn("key", F.lit("k")).repartition(3)


def test_repeats(docs, rows):
    texts = [(LONG_MAX if key is None else key, re.findall(WORD, text or "")) for key, text in rows]
    first = {}
    for key, words in texts:
        for k in range(len(words) - 12):
            first[tuple(words[k : k + 13])] = min(key, first.get(tuple(words[k : k + 13]), key))
    expected = []
    for key, words in texts:
        gone = {x for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < key for x in range(k, k + 13)}
        expected.append((None if key == LONG_MAX else key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = repeats.remove_repeats(docs, join=" ", into="r", block_bytes=2000).select("doc_id", "r.n_words", "r.n_removed", "text").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_near_duplicates(docs, rows):
    sets = []
    for key, text in rows:
        words = re.findall(WORD, lower(text))
        sets.append((key, {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((k for (k, _), h in zip(sets, group) if h == g and k is not None), default=None) for g in group}
    expected = [(key, len(x), least[g], least[g] is None or key == least[g]) for (key, x), g in zip(sets, group)]
    got = near_duplicates.near_duplicates(docs, shingle=4).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_near_duplicates_of_one_original_that_differ_from_each_other(spark):
    base = [f"w{k}" for k in range(400)]
    edited = lambda n: [f"{n}x" if (k * 7 + n * 13) % 50 == 0 else w for k, w in enumerate(base)]
    texts = [(n, " ".join(base if n == 50 else edited(n))) for n in range(80)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component for r in found.collect()} == {0}


def test_near_duplicates_among_many_texts_of_one_template(spark):
    """Pairs of a similarity just over 0.8, whose texts are just under it to all others."""
    template = [f"t{k}" for k in range(350)]
    texts = []
    for pair in range(150):
        shared = [f"p{pair}-{k}" for k in range(12)]
        texts += [(2 * pair + x, " ".join(template + shared + [f"o{pair}-{x}-{k}" for k in range(38)])) for x in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component for r in found.collect()} == {key: key - key % 2 for key, _ in texts}


def test_decontamination(spark, docs, rows):
    passage = rows[-3][1]
    bench = spark.createDataFrame([(1, passage), (2, "Mathe"), (3, None), (None, "quite unrelated text")], "item_id long, text string")
    items = {"1": re.findall(r"[^\W_]+|[^\x00-\x7F]+", passage)}
    for block in (1 << 20, 200):
        found = decontaminate.find_passages(docs, bench, block_bytes=block).collect()
        whole = next(r for r in found if r.doc_id is None).found
        assert whole.n_hit == whole.n_words and "1" in whole["items"] and items
        assert all(r.found.n_hit == 0 for r in found if not (r.text or "").strip())
    kept = decontaminate.drop_documents(docs, bench)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 0
    assert decontaminate.find_passages(decontaminate.drop_spans(docs, bench), bench).where("array_contains(found.items, '1')").count() == 0


def test_quality(spark, docs, rows):
    def measures(text):
        words = re.findall(WORD, text or "")
        seen = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {x for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for x in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), len(words) < 10 or 5 * len(again) > len(words)

    more = docs.union(docs.limit(1).withColumn("doc_id", F.lit(99).cast("long")).withColumn("text", F.lit("a b c d e f a b c d e\na b\na b\n# x y z 1 2 3")))
    added = [(99, "a b c d e f a b c d e\na b\na b\n# x y z 1 2 3")]
    ratios = quality.fit_log_ratios(more, more.where("doc_id < 20"))
    got = quality.judge(more, ratios).select("doc_id", "quality.*").collect()
    assert sorted(str(tuple(r)[:7]) for r in got) == sorted(str((key, *measures(text))) for key, text in rows + added)
    assert all(r.kept == (not r.base_failed and r.score >= quality.THRESHOLD) for r in got if r.score is not None)
    plan = quality.judge(more, ratios)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_archives(spark, docs, rows, scratch):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://x/\r\ny").alias("url"), F.concat("text", F.lit("\r\n\r\nWARC/1.1\r\n")).alias("html"))
    warc.write_archives(warc.find_revisits(pages), f"{scratch}/a")
    back = warc.read_archives(spark, f"{scratch}/a")
    body = lambda text: "" if text is None else text + "\r\n\r\nWARC/1.1\r\n"
    assert sorted((r.record_id or "", r.payload) for r in warc.restore_payloads(back).collect()) == sorted((str(k) if k is not None else "", body(t)) for k, t in rows)
    least = {}
    for key, text in rows:
        if key is not None:
            least[body(text)] = min(key, least.get(body(text), key))
    expected = {(str(k), str(least[body(t)]) if least[body(t)] != k else None) for k, t in rows if k is not None}
    assert {(r.record_id, r.refers_to) for r in back.collect() if r.record_id} == expected
    warc.merge_archives(spark, f"{scratch}/a", f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").count() == len(rows)


def test_token_files(spark, docs, rows, scratch):
    description = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(description)
    token_files.write_tokens(docs, f"{scratch}/t", description, end=2, part_bytes=3000)
    found = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.key for r in found] == sorted((k for k, _ in rows), key=lambda k: -1 if k is None else k)
    expected = [(k, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for k, t in rows]
    assert sorted(map(str, ((r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in found))) == sorted(map(str, expected))


def test_codec_and_counts(docs, rows):
    words, plain = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
    for description in (words, plain):
        library = Tokenizer.from_str(description)
        got = codec.encode_and_decode(docs, description).select("doc_id", "tokens.*").collect()
        ids = [(k, library.encode(t or "", add_special_tokens=False).ids) for k, t in rows]
        expected = [(k, x, library.decode(x, skip_special_tokens=False)) for k, x in ids]
        assert sorted(str((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded)) for r in got) == sorted(map(str, expected))
    counted = token_counts.count_tokens(docs, plain).collect()
    assert sorted(map(str, map(tuple, counted))) == sorted(str((k, len((t or "").encode()), len(x))) for (k, t), (_, x) in zip(rows, ids))


def test_merge_machines_agree_with_merging_at_once():
    draw = random.Random(2)
    merges = Merges(tokenizer_file("word_bpe_49k.json"))
    encoder, counter = Encoder(merges), Counter(merges)
    for n in [1, 2, 7, 40, 400] * 40:
        symbols = merges.word("".join(draw.choice("etaoinshé日a") for _ in range(n)).encode())
        tokens = merges.merge(list(symbols))
        assert list(encoder.stream(iter(symbols))) == tokens and counter.count(symbols) == len(tokens)
    words = ["".join(draw.choice("etaoinshé日a") for _ in range(n)).encode() for n in [1, 400, 0, 7, 40, 2] * 20]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_words(words)] == [merges.merge(merges.word(x)) if x else [] for x in words]
    assert encoder.encode_words([]) == []


def test_words_of_any_length_are_encoded_as_their_symbols_arrive(monkeypatch):
    merges, taken, stream = Merges(tokenizer_file("word_bpe_49k.json")), [], Encoder.stream
    monkeypatch.setattr(Encoder, "stream", lambda self, symbols: stream(self, (taken.append(x) or x for x in symbols)))
    for word in (b"a", b"mathematics", b"unrelated-" * 30):
        taken.clear()
        symbols = merges.word(word)
        assert Encoder(merges).encode([*symbols]) == merges.merge([*symbols])
        assert taken == symbols


def test_language_model(docs, rows):
    learn = F.col("doc_id") % 3 > 0
    got = language_model.score_documents(docs, learn, block_bytes=2000).collect()
    texts = [(k, [*re.findall(WORD, lower(t)), None]) for k, t in rows]
    counts = collections.Counter(w for k, words in texts if k is not None and k % 3 for w in words)
    n, v = sum(counts.values()), len(counts)
    base = lambda words: round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), 6)
    expected = [(k, len(words), sum(w in counts for w in words), n, base(words)) for k, words in texts]
    assert sorted(str((*tuple(r)[:4], round(r.base_score, 6))) for r in got) == sorted(map(str, expected))
    assert all(r.score < 0 for r in got)


def test_language_model_deals_out_the_texts_once(spark, docs, monkeypatch):
    plans = {}

    def planned(df, purpose):
        found = written(df, purpose)
        plans[purpose] = df.select("*")._jdf.queryExecution().executedPlan().toString()
        return found

    monkeypatch.setattr(language_model, "written", planned)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    scored = language_model.score_documents(docs, F.lit(True), block_bytes=2000)
    assert set(plans) == {"word-counts", "word-classes"}
    for plan in plans.values():  # both passes read the kept texts, and neither shuffles them again
        assert "InMemoryTableScan" in plan and not re.search(r"hashpartitioning\(block__.*ENSURE_REQUIREMENTS", plan)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
    assert scored.count() == docs.count()


def test_language_model_learns_an_order_that_frequencies_miss():
    counts = np.zeros((4, 4, 4))
    for k in range(4):
        counts[k, (k + 1) % 4, (k + 2) % 4] = 1000
    chances = np.exp(language_model.train(counts))
    assert np.allclose(chances.sum(axis=2), 1)
    assert min(chances[k, (k + 1) % 4, (k + 2) % 4] for k in range(4)) > 0.8


def test_language_model_knows_which_rare_words_go_together(spark):
    draw = random.Random(4)
    some = lambda letter: [f"{letter}{draw.randrange(60)}" for _ in range(30)]
    texts = [" ".join(some("x") + some("y")) for _ in range(400)]
    halves = some("x"), some("y")
    mixed = [word for pair in zip(*halves) for word in pair]
    texts += [" ".join(halves[0] + halves[1]), " ".join(mixed)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = {r.doc_id: r for r in language_model.score_documents(frame, F.col("doc_id") < 400, frequent=4).where("doc_id >= 400").collect()}
    assert round(scored[400].base_score, 6) == round(scored[401].base_score, 6)
    assert scored[400].score > scored[401].score + 3 and scored[400].score > scored[400].base_score + 3


def test_neighbours_are_exact_and_tell_labels_apart(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMMON", 40)
    draw = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{x}" for x in draw.zipf(1.3, 60) % 500) for _ in range(300)], pa.large_string())
    words = np.unique(neighbours.split_words(texts, lower=True).hashes())
    text, term, count = neighbours.term_counts(texts, words)
    index = neighbours.Index(text, term, count, 300, words, draw.random(len(words)) + 0.1)
    dense = np.zeros((300, len(words)))
    dense[text, term] = (1 + np.log(count)) * index.value[term]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    monkeypatch.setattr(neighbours, "TOGETHER", 7)
    for row, (near, cosine) in enumerate(index.nearest_of(text, term, dense[text, term], 300, 8)):
        assert np.allclose(cosine, np.sort(dense @ dense[row])[::-1][:8]) and near[0] == row
    rows = [(k, " ".join(f"w{x}" for x in draw.integers(0, 300, 40)) + (" rude nasty" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    frame = spark.createDataFrame([*rows, (None, None, 0)], "doc_id long, text string, bad int")
    scored = neighbours.score_by_neighbours(frame.drop("bad"), frame.where("doc_id % 5 > 0"), "bad").join(frame, "doc_id").collect()
    assert all((r.score >= 0.5) == bool(r.bad) for r in scored)


def test_empty_tables(spark, docs, scratch):
    none, plain = docs.limit(0), tokenizer_file("byte_bpe_50k.json")
    assert repeats.remove_repeats(none).count() == near_duplicates.near_duplicates(none).count() == 0
    assert decontaminate.find_passages(docs, none.withColumn("item_id", F.lit(1))).where("found.n_hit > 0").count() == 0
    assert quality.keep_good(none, none).count() == token_counts.count_tokens(none, plain).count() == codec.encode_and_decode(none, plain).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0
    assert neighbours.score_by_neighbours(docs, none.withColumn("bad", F.lit(1)), "bad").where("score <> 0").count() == 0
    token_files.write_tokens(none, f"{scratch}/t", plain, end=2)
    assert token_files.read_tokens(spark, f"{scratch}/t").count() == 0
    warc.write_archives(warc.find_revisits(none.withColumn("url", F.lit("u")), "doc_id", "url", "text"), f"{scratch}/w")
    assert warc.read_archives(spark, f"{scratch}/w").count() == 0
