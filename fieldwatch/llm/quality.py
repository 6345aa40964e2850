"""Quality rules for documents, in DataFrame functions only.

Length and repetition rules reject a document outright. The others are judged by how
much likelier their hashed word n-grams are in trusted documents than in the corpus as a
whole: the mean log ratio of two multinomials, compared with a fixed threshold.

Arrays that a lambda function indexes are first passed through a generator (``_fixed``):
Spark would otherwise put their defining expression into the lambda and compute them
again for each element.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that word n-grams are hashed into.
BUCKETS = 10_000
#: Mean log ratio from which a document is kept: 0 is a typical document of the corpus.
THRESHOLD = -0.05
#: Trusted documents that the target multinomial is fitted to, at most.
TRUSTED_ROWS = 20_000
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACE = r"[ \t\n\x0b\x0c\r]+"
WORD = r"[^ \t\n\x0b\x0c\r]"
#: Prefix of the columns used on the way, so that they clash with none of the input's.
_OWN = "quality__"


def _fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, each computed exactly once for a row."""
    row = F.struct(*(value.alias(_OWN + name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def _own(name: str) -> Column:
    return F.col(_OWN + name)


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the words of each text, cut at ASCII white space; null has none."""
    return _fixed(docs, words=F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), ""))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add the number of words in windows of five that a text holds twice or more.

    Window hashes are sorted to find the repeated ones, then their positions are sorted to
    measure what they cover, so the cost of any text is n log n.
    """
    size, words = REPEAT_WINDOW, _own("words")
    at = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    docs = _fixed(docs, windows=F.transform(starts, at))
    windows = _own("windows")
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    docs = _fixed(docs, sorted=F.when(repeats, F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    ordered = _own("sorted")
    same = lambda x, i: (x["x"] == F.get(ordered, i + 1)["x"]) | (x["x"] == F.get(ordered, i - 1)["x"])
    twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    docs = _fixed(docs, twice=F.sort_array(F.transform(twice, lambda x: x["i"])))
    found = _own("twice")
    gaps = F.transform(found, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(found, i + 1) - x, F.lit(size))))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.withColumn(_OWN + "repeated", F.coalesce(total, F.lit(0).cast("long")))


def _bucket(buckets: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def _pairs() -> Column:
    """Each word with the next one of its text, which is null after the last."""
    words = _own("words")
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                   buckets: int = BUCKETS, trusted_rows: int = TRUSTED_ROWS) -> list[float]:
    """Log of trusted over corpus probability for each n-gram bucket, with add-one smoothing.

    The corpus multinomial counts all of ``docs``. The target multinomial counts those whose
    key is in ``trusted``; of more than ``trusted_rows`` distinct keys, those with the
    smallest hashes are taken, which keeps the broadcast list bounded.
    """
    chosen = trusted.select(F.col(key).alias(_OWN + "key")).where(F.col(_OWN + "key").isNotNull()).distinct()
    chosen = chosen.orderBy(F.xxhash64(_OWN + "key"), _OWN + "key").limit(trusted_rows).withColumn(_OWN + "good", F.lit(1))
    marked = docs.select(F.col(key).alias(_OWN + "key"), F.col(text).alias(_OWN + "text")).join(F.broadcast(chosen), _OWN + "key", "left")
    pairs = with_words(marked, _OWN + "text").select(_OWN + "good", F.inline(_pairs()).alias("word", "next"))
    pair = F.when(F.col("next").isNotNull(), _bucket(buckets, F.col("word"), F.col("next")))
    grams = pairs.select(_OWN + "good", F.explode(F.array(_bucket(buckets, F.col("word")), pair)).alias("bucket"))
    counts = grams.where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("all"), F.count(_OWN + "good").alias("good")).collect()
    total = sum(r["all"] for r in counts) + buckets
    good = sum(r["good"] for r in counts) + buckets
    ratios = [math.log(total / good)] * buckets
    for r in counts:
        ratios[r["bucket"]] = math.log((r["good"] + 1) / good) - math.log((r["all"] + 1) / total)
    return ratios


def judge(docs: DataFrame, ratios: list[float], text: str = "text", into: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``into`` of measures and the verdict of every text.

    ``base_failed`` marks fewer than ten words, or over a fifth of the words in repeated
    five-word windows. ``kept`` is false for those, and else tells whether ``score``, the
    mean log ratio of the text's n-grams, reaches ``threshold``. A null text has no words
    and, like an empty one, no score. A column of ``docs`` called ``into`` is replaced.
    """
    given = docs.drop(into)
    body = F.coalesce(F.col(text), F.lit(""))
    df = _repeated_words(with_words(given, text))
    words, n = _own("words"), F.size(_own("words")).cast("long")
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    ratio = lambda *parts: F.get(table, _bucket(len(ratios), *parts))
    alone = F.aggregate(words, F.lit(0.0), lambda a, w: a + ratio(w))
    after = F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda w, i: ratio(F.get(words, i), w))
    total = alone + F.aggregate(after, F.lit(0.0), lambda a, x: a + x)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    df = _fixed(df, total=total, lines=lines)
    failed = (n < 10) | (F.lit(100) * _own("repeated") > F.lit(20) * n)
    score = F.when(n > 0, _own("total") / (F.lit(2) * n - 1))
    return df.select(
        *(F.col(f"`{name}`") for name in given.columns),
        F.struct(
            n.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
            (F.size(_own("lines")) - F.size(F.array_distinct(_own("lines")))).cast("long").alias("n_dup_lines"),
            _own("repeated").alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & F.coalesce(score >= threshold, F.lit(False))).alias("kept"),
            score.alias("score"),
        ).alias(into),
    )


def keep_good(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    into = "quality" + "_" * (1 + max(map(len, docs.columns)))
    return judge(docs, fit_log_ratios(docs, trusted, key, text), text, into).where(F.col(f"{into}.kept")).drop(into)
