"""Groups of near-identical documents by one-permutation MinHash.

Each document's set of word shingles is hashed once and split into bins; the smallest hash
of each bin is its signature, and empty bins borrow from bins drawn at random (optimal
densification). Documents that agree on a band of the signature share a bucket. A bucket's
members are first compared with one of them only, its hub: the member that shares most
buckets with others. Of an original and its edited copies, that is the original, so a large
group is linked by as many pairs as it has members.

Where a bucket's members are still in several groups, every link between two groups is then
found by an exact join on the rarest shingles of the full sets. Similar sets share one of
these, while documents that only have a template in common don't. Every pair is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.components import components
from fieldwatch.llm.store import written
from fieldwatch.llm.words import mix, slices, split_words, windows

SHINGLE = 5
PERCENT = 80
#: 32 bands of 4 bins: two sets with a similarity of 0.8 share a bucket but for 1 in 10 million.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Rows without a key get one from here on.
NO_KEY = 1 << 62
_TRIES = np.random.default_rng(7).integers(0, BINS, (4096, BINS))


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    codes, counts = words.hashes(), words.counts
    hashes, at = windows(codes, words.first, size)
    bounds = np.searchsorted(at, words.first)
    for row, count in enumerate(counts):
        if count >= size or not count:
            yield np.unique(hashes[bounds[row] : bounds[row + 1]])
        else:
            low = words.first[row]
            yield windows(codes[low : low + count], np.array([0, count]), int(count))[0]


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a sorted set that isn't empty, without empty bins."""
    edges = np.searchsorted(found, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
    full = np.diff(np.append(edges, len(found))) > 0
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for tries in range(0, len(_TRIES), 64):
        if not len(empty):
            break
        drawn = _TRIES[tries : tries + 64, empty]
        hit = full[drawn]
        done = hit.any(axis=0)
        source[empty[done]] = drawn[hit.argmax(axis=0)[done], np.flatnonzero(done)]
        empty = empty[~done]
    source[empty] = np.argmax(full)
    return found[edges[source]]


def _sketcher(text: str, size: int, sets: bool) -> Callable:
    """Arrow batches (key, text) to keys with sketches, or with the full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.array([3, 5, 7, 11], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in slices(batches, text):
            found = list(shingles(batch[text], size))
            if sets:
                yield pa.RecordBatch.from_arrays([batch[0], pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["node", "shingles"])
                continue
            prints = [[mix(x ^ np.uint64(salt)).sum().astype(np.int64) for x in found] for salt in (1, 2)]
            bands = [None] * len(found)
            for row, x in enumerate(found):
                if len(x):
                    rows = (mix(signature(x)).reshape(BANDS, ROWS) * powers).sum(axis=1)
                    bands[row] = mix(rows + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            columns = [batch[0], pa.array([len(x) for x in found], pa.int64()), *(pa.array(x, pa.int64()) for x in prints), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "f1", "f2", "bands"])

    return run


def _open(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members (bucket, node, n, g) of buckets that hold several groups g, with the bucket's size.

    Only there can another comparison link two groups.
    """
    members = members.select("bucket", "node", "n")
    if groups is None:
        members = members.withColumn("g", F.col("node"))
    else:
        members = members.join(groups, "node", "left").withColumn("g", F.coalesce("component", "node")).drop("component")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("g").alias("low"), F.max("g").alias("high"))
    several = written(sizes.where("low < high").select("bucket", "size"), "buckets")
    return written(members.join(several, "bucket"), "bucket-members")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (node, hub) to confirm: each member of a bucket with its hub."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    central = F.max(F.struct("weight", (-F.col("node")).alias("order"), "n", "g")).alias("top")
    hubs = members.join(weights, "node").groupBy("bucket").agg(central)
    hubs = written(hubs.select("bucket", (-F.col("top.order")).alias("hub"), F.col("top.n").alias("hub_n"), F.col("top.g").alias("hub_g")), "hubs")
    close = F.lit(100) * F.least("n", "hub_n") >= F.lit(PERCENT) * F.greatest("n", "hub_n")
    pairs = members.join(hubs, "bucket").where(F.col("g") != F.col("hub_g")).where(close)
    return written(pairs.select("node", "hub").distinct(), "candidates")


def _missing(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (node, hub) to confirm: all that can be similar among members of different groups.

    Each set is put in one order for all: shingles found in a single group, then the others,
    rarest first. ``rest`` counts a set's shingles from one of them on. The first shingle that
    two sets share has in both a ``rest`` of their whole overlap or more, so a similar pair
    meets at a shingle where that suffices: among the first ninth of the smaller set, and the
    first fifth of the larger one.
    """
    spread = sets.join(written(members.select("node", "g").distinct(), "open"), "node").select("node", "g", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = spread.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("g").alias("low"), F.max("g").alias("high"))
    common = written(counts.where("low < high").select("shingle", "uses"), "common-shingles")
    ordered = written(spread.join(common, "shingle"), "shared-shingles").groupBy("node", "g", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    marks = ordered.select("node", "g", "n", F.size("shared").alias("m"), F.posexplode("shared").alias("at", "x")).select("node", "g", "n", (F.col("m") - F.col("at")).alias("rest"), "x.shingle")
    marks = written(marks.where(F.lit(100) * F.col("rest") >= F.lit(PERCENT) * F.col("n")), "rare-shingles")
    # Members of a shingle's largest group meet only those of other groups, not each other.
    main = marks.groupBy("shingle", "g").count().groupBy("shingle").agg(F.max_by("g", "count").alias("main"), F.min("g").alias("low"), F.max("g").alias("high"))
    marks = written(marks.join(written(main.where("low < high").select("shingle", "main"), "main-groups"), "shingle"), "meeting-shingles")
    inside = F.col("g") == F.col("main")
    small = marks.where(F.lit(100 + PERCENT) * F.col("rest") >= F.lit(2 * PERCENT) * F.col("n")).select("shingle", inside.alias("side"), "node", "g", "n", "rest")
    sides = F.explode(F.when(inside, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    large = marks.select("shingle", sides.alias("side"), F.col("node").alias("hub"), F.col("g").alias("hub_g"), F.col("n").alias("hub_n"), F.col("rest").alias("hub_rest"))
    enough = F.lit(100 + PERCENT) * F.least("rest", "hub_rest") >= F.lit(PERCENT) * (F.col("n") + F.col("hub_n"))
    pairs = small.join(large, ["shingle", "side"]).where("g <> hub_g and n <= hub_n").where(enough)
    return written(pairs.select("node", "hub").distinct(), "candidates")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row for each of ``docs``: key, n_shingles, component, kept.

    Words are split at ASCII white space after lower-casing A-Z. Documents are linked when
    the sets of their ``shingle``-word sequences have a similarity of 0.8 or more; a shorter
    text is one sequence, and a text without words, or null, is linked with nothing.
    ``component`` is the smallest key that links lead to, and ``kept`` marks the document
    with that key. Rows that share a key count as one document. Keys are integers below
    2**62; a row without one never names a component, and is kept if its own has no name.
    """
    stand_in = F.lit(NO_KEY) + F.pmod(F.xxhash64(text), F.lit(NO_KEY))
    source = docs.select(F.coalesce(F.col(key).cast("long"), stand_in).alias("key"), F.col(text).alias("text"))
    rows = written(source.mapInArrow(_sketcher("text", shingle, False), "key long, n long, f1 long, f2 long, bands array<long>"), "sketches")
    # Equal sets are one node, however many documents have them.
    nodes = rows.where("n > 0").groupBy("f1", "f2").agg(F.min("key").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    nodes = written(nodes, "nodes")
    members = _open(nodes.select("node", "n", F.explode("bands").alias("bucket")), None)
    sets = written(source.join(written(members.select("node").distinct(), "wanted"), F.col("key") == F.col("node"), "left_semi")
                   .mapInArrow(_sketcher("text", shingle, True), "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        full = pairs.join(sets, "node").join(hub_sets, "hub").withColumn("shared", F.size(F.array_intersect("shingles", "hub_shingles")))
        similar = F.lit(100) * F.col("shared") >= F.lit(PERCENT) * (F.size("shingles") + F.size("hub_shingles") - F.col("shared"))
        return written(full.where(similar).select("node", "hub"), "confirmed")

    links = confirmed(_candidates(members))
    groups = written(components(links), "components")
    missing = confirmed(_missing(_open(members, groups), sets))
    if not missing.isEmpty():
        groups = written(components(links.union(missing)), "components")
    named = nodes.select("f1", "f2", "node")
    named = named.join(groups, "node", "left").select("f1", "f2", F.coalesce("component", "node").alias("node"))
    out = rows.drop("bands").join(written(named, "groups"), ["f1", "f2"], "left")
    named_only = lambda column: F.when(column < NO_KEY, column)
    component = named_only(F.when(F.col("n") > 0, F.col("node")).otherwise(F.col("key")))
    return out.select(named_only(F.col("key")).alias(key), F.col("n").alias("n_shingles"), component.alias("component")).withColumn(
        "kept", F.col("component").isNull() | F.col(key).eqNullSafe(F.col("component"))
    )
