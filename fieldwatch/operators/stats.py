"""Statistics per group: exact and approximate quantiles, distinct counts, correlation.

Exact quantiles
---------------
Spark's ``median`` / ``percentile`` aggregate gathers every distinct value of a group in
one task's buffer, which a hot group (a third of all rows) cannot afford. The exact
quantile here is a distributed selection instead:

1. One aggregate counts each group and finds its least and greatest value; the two
   adjacent ranks that make up the quantile follow from the count.
2. A group whose range holds at most ``finish_rows`` rows is settled at once: those
   rows (a proven bound) are ranked exactly with a window.
3. Otherwise a pass splits the group's range into ``buckets`` equal-width buckets and
   counts rows per (group, bucket) with each bucket's least and greatest value. Only
   these small histograms are shuffled, after a partial aggregate in every task. The
   buckets holding the two ranks become the next range, narrowed to values that
   actually occur; a range holding one distinct value settles the group.

Each pass reads only the group and value columns and joins a state of one row per
open group (broadcast after its size is checked). The number of passes grows with
log(rows) / log(buckets): one histogram pass for tens of millions of rows per group,
two or three at hundreds of billions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.operators.reports import normalize_zero
from fieldwatch.session import checkpoint_root


def exact_quantile(
    df: DataFrame,
    keys: list[str],
    value: str,
    q: float = 0.5,
    name: str = "quantile",
    buckets: int = 2048,
    finish_rows: int = 100_000,
    max_passes: int = 64,
    broadcast_limit: int = 1_000_000,
) -> DataFrame:
    """Exact interpolated ``q`` quantile of ``value`` per group of ``keys``.

    For the median (``q = 0.5``) this is the middle value for an odd count and the
    mean of the two middle values for an even one. Null values are ignored; NaN sorts
    above every number, as in Spark.

    The state is one row per open group: the two adjacent ranks (0-based) that make up
    the quantile, the value range [lo, hi] known to hold both, the rows below lo and
    the rows inside the range. It is joined to the data by broadcast once its row
    count is checked against ``broadcast_limit`` (a shuffle join otherwise).
    """
    data = df.select(*keys, normalize_zero(value).alias("_v")).where(F.col("_v").isNotNull())
    top, bottom = F.lit(float("inf")), F.lit(float("-inf"))
    finite_v = F.when((F.col("_v") > bottom) & (F.col("_v") < top), F.col("_v"))
    counts = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_v") == bottom).alias("lowest"),
        F.count(finite_v).alias("finite"),
        F.count_if(F.col("_v") == top).alias("highest"),
        F.min(finite_v).alias("lo"),
        F.max(finite_v).alias("hi"),
    )
    pos = (F.col("n") - F.lit(1)) * F.lit(float(q))
    ranked = counts.select(
        *keys,
        "n",
        "lowest",
        "finite",
        "highest",
        F.floor(pos).cast("long").alias("r_lo"),
        F.ceil(pos).cast("long").alias("r_hi"),
        "lo",
        "hi",
    )
    checkpoint_root(df.sparkSession)
    # In order come -Infinity, finite values, Infinity and NaN. Only two finite values need
    # the search below; else the ranks fall on a known value or on the end of the finite ones.
    begin, end = F.col("lowest"), F.col("lowest") + F.col("finite")

    def at(rank: str, finite: str) -> Column:
        known = F.when(F.col(rank) < begin, bottom).when(F.col(rank) < end, F.col(finite))
        return known.when(F.col(rank) < end + F.col("highest"), top).otherwise(F.lit(float("nan")))

    searched = (F.col("r_lo") >= begin) & (F.col("r_hi") < end)
    known_result = ranked.where(~searched).select(*keys, "n", at("r_lo", "hi").alias("a"), at("r_hi", "lo").alias("b"))
    state = ranked.where(searched).select(
        *keys, "n", "r_lo", "r_hi", "lo", "hi", begin.cast("long").alias("below"), F.col("finite").alias("c")
    )

    def against(small: DataFrame) -> DataFrame:
        side = F.broadcast(small) if small.count() <= broadcast_limit else small
        return data.join(side, keys).where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))

    settled: DataFrame = known_result.checkpoint(eager=True)
    for _ in range(max_passes):
        state = state.checkpoint(eager=True)
        single = F.col("lo") == F.col("hi")
        done_now = state.where(single).select(
            *keys, "n", F.col("lo").alias("a"), F.col("lo").alias("b")
        )
        small = state.where(~single & (F.col("c") <= finish_rows))
        if not small.isEmpty():
            rows = against(small)
            position = (
                F.col("below") + F.row_number().over(Window.partitionBy(*keys).orderBy("_v")) - F.lit(1)
            )
            ranked = rows.withColumn("_pos", position)
            picked = ranked.groupBy(*keys, "n").agg(
                F.max(F.when(F.col("_pos") == F.col("r_lo"), F.col("_v"))).alias("a"),
                F.max(F.when(F.col("_pos") == F.col("r_hi"), F.col("_v"))).alias("b"),
            )
            done_now = done_now.unionByName(picked)
        done_now = done_now.checkpoint(eager=True)
        settled = settled.unionByName(done_now)
        open_state = state.where(~single & (F.col("c") > finish_rows)).drop("c")
        if open_state.isEmpty():
            break
        # halves, so that the widest range still has a finite width
        width = F.col("hi") / 2 - F.col("lo") / 2
        raw_b = F.floor((F.col("_v") / 2 - F.col("lo") / 2) / width * F.lit(float(buckets)))
        bucket = F.when(width > 0, F.least(raw_b, F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
        hist = against(open_state).groupBy(*keys, "n", "r_lo", "r_hi", "below", bucket.alias("bk")).agg(
            F.count(F.lit(1)).alias("cnt"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
        )
        w = Window.partitionBy(*keys).orderBy("bk").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("start", F.col("below") + F.sum("cnt").over(w) - F.col("cnt"))
        holds_lo = (F.col("start") <= F.col("r_lo")) & (F.col("r_lo") < F.col("start") + F.col("cnt"))
        holds_hi = (F.col("start") <= F.col("r_hi")) & (F.col("r_hi") < F.col("start") + F.col("cnt"))
        # the buckets from the one holding r_lo to the one holding r_hi (adjacent ranks)
        first = hist.where(holds_lo).select(*keys, F.col("bk").alias("_b0"))
        last = hist.where(holds_hi).select(*keys, F.col("bk").alias("_b1"))
        span = hist.join(first, keys).join(last, keys).where(F.col("bk").between(F.col("_b0"), F.col("_b1")))
        state = span.groupBy(*keys, "n", "r_lo", "r_hi").agg(
            F.min("bmin").alias("lo"),
            F.max("bmax").alias("hi"),
            F.min("start").alias("below"),
            F.sum("cnt").alias("c"),
        )
    else:
        raise RuntimeError("exact_quantile did not converge")
    frac = pos - F.floor(pos)
    if q == 0.5:
        result = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((F.col("a") + F.col("b")) / F.lit(2.0))
    else:
        result = F.col("a") + (F.col("b") - F.col("a")) * frac
    return settled.select(*keys, result.alias(name))


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (see ``exact_quantile``)."""
    return exact_quantile(df, keys, value, 0.5, name)


def approx_quantiles(
    df: DataFrame, keys: list[str], value: str, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group, one row per (group, quantile).

    ``percentile_approx`` keeps a Greenwald-Khanna summary of bounded size per group and
    merges summaries across tasks, so a hot group never gathers its values in one place.
    Its rank error is at most n / ``accuracy``.
    """
    qs = [float(x) for x in quantiles]
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(normalize_zero(value), qs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("quantile"), F.col("_values").alias("value"))
    return agg.select(*keys, F.inline(pairs))


def approx_median(df: DataFrame, keys: list[str], value: str, name: str = "median", accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group, with rank error at most n / ``accuracy``."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(normalize_zero(value), 0.5, accuracy).alias(name)
    )


def approx_distinct(
    df: DataFrame,
    keys: list[str],
    items: list[Column],
    name: str,
    lg_config_k: int = 16,
    exact_below: int = 1_000,
) -> DataFrame:
    """Estimated distinct count of ``items`` per group, exact for small counts.

    A DataSketches HLL sketch (``hll_sketch_agg``) per group is built in each task and
    merged across tasks; with ``lg_config_k = 16`` its relative standard error is about
    0.4 %. Several item columns are first combined into one 64-bit hash. Groups whose
    estimate is below ``exact_below`` are then counted exactly: their rows are reduced
    to distinct (group, item) pairs in a partial aggregate, so the exact pass moves at
    most groups x ``exact_below`` rows per task. The estimates (one row per group) are
    cached and checked first: when no group is small, the data is read once.
    """
    item = F.xxhash64(*items) if len(items) > 1 else items[0]
    est = df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_config_k)).alias("_est"),
        F.count(F.lit(1)).alias("rows"),
    ).cache()
    small = est.where(F.col("_est") < exact_below).select(*keys)
    if small.isEmpty():
        return est.select(*keys, F.col("_est").cast("long").alias(name), "rows")
    exact = (
        df.join(small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(F.struct(*items)).alias("_exact"))
    )
    out = est.join(exact, keys, "left")
    return out.select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(name), "rows"
    )


def pearson(a: str, b: str) -> Column:
    """Pearson correlation that is null, not an error, for a constant column."""
    return F.try_divide(
        F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)
    )


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for each pair of ``columns``, one row per pair.

    All pairs come from one aggregate pass (moments are merged across tasks); r is null
    when either column has zero variance or there are fewer than two rows.
    """
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.covar_pop(a, b).alias(f"_cov{i}"),
            F.stddev_pop(a).alias(f"_sa{i}"),
            F.stddev_pop(b).alias(f"_sb{i}"),
        ]
    moments = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = F.col(f"_sa{i}") * F.col(f"_sb{i}")
        r = F.when((F.col("_n") >= 2) & (denom > 0), F.col(f"_cov{i}") / denom)
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
    return moments.select(F.inline(F.array(*rows)))


def weighted_correlations(groups: DataFrame, weight: str, columns: list[str], within: dict[str, str]) -> DataFrame:
    """Pearson r for each pair of ``columns`` over rows that are already summed up in groups.

    Each of ``groups`` stands for ``weight`` rows with these means. Where a column varies inside the
    groups, ``within`` names the column with its variance there; of two such columns, r can't be
    told. The result is that of ``correlations`` over the rows.
    """
    share = lambda x: F.sum(F.col(weight) * x) / F.sum(weight)
    means = groups.agg(*(share(F.col(c)).alias(c) for c in columns), F.sum(weight).alias("n")).first()
    apart = {c: F.col(c) - F.lit(means[c]) for c in columns}
    variance = {c: share(apart[c] * apart[c] + (F.col(within[c]) if c in within else 0.0)) for c in columns}
    pairs = [(a, b) for k, a in enumerate(columns) for b in columns[k + 1 :]]
    moments = groups.agg(*(F.struct(share(apart[a] * apart[b]).alias("cov"), F.sqrt(variance[a] * variance[b]).alias("room")).alias(f"{k}") for k, (a, b) in enumerate(pairs)))
    known = F.lit((means["n"] or 0) >= 2)
    return moments.select(F.inline(F.array(*(
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.when(known & (F.col(f"`{k}`.room") > 0), F.col(f"`{k}`.cov") / F.col(f"`{k}`.room")).alias("r"))
        for k, (a, b) in enumerate(pairs)
    ))))
