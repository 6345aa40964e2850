"""Quantiles, distinct counts, hotspots and forecasts against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fieldwatch.operators import clusters, forecast, stats
from tests.conftest import assert_rows_equal


def _skewed_rows(n=20000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(("hot", 50.0))  # a third of all rows share one key and one value
        elif i % 3 == 1:
            rows.append(("hot", rng.uniform(-1, 250)))
        else:
            rows.append((rng.choice(["a", "b", " a", "c"]), round(rng.uniform(0, 100), rng.choice([0, 1, 14]))))
    rows += [("single", 7.0), ("pair", 1.0), ("pair", -0.0), ("zeros", 0.0), ("zeros", -0.0), ("zeros", 0.0)]
    return rows


def test_exact_median_matches_numpy_with_many_passes(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "animalType string, injuryIndex double")
    got = stats.exact_quantile(df, ["animalType"], "injuryIndex", 0.5, "m", buckets=4, finish_rows=50).collect()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v + 0.0)
    want = [(k, float(np.median(v))) for k, v in groups.items()]
    assert_rows_equal([tuple(r) for r in got], want, rel=0, abs_tol=1e-12)


def test_approx_quantiles_rank_error(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "animalType string, injuryIndex double")
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    got = stats.approx_quantiles(df, ["animalType"], "injuryIndex", qs).collect()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v + 0.0)
    for r in got:
        vals = sorted(groups[r.animalType])
        n = len(vals)
        lo = sum(1 for v in vals if v < r.value)
        hi = sum(1 for v in vals if v <= r.value)
        target = r.quantile * n
        slack = max(1.0, 0.001 * n)
        assert r.value in vals
        assert lo - slack <= target <= hi + slack, (r, lo, hi, target)


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    rng = random.Random(5)
    rows = [("small", float(i % 37), 0.0) for i in range(5000)]
    rows += [("big", rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30000)]
    rows += [("zero", 0.0, 0.0), ("zero", -0.0, -0.0)]
    df = spark.createDataFrame(rows, "animalType string, latitude double, longitude double")
    from fieldwatch.operators.reports import normalize_zero

    got = {
        r.animalType: (r.positions, r.rows)
        for r in stats.approx_distinct(
            df, ["animalType"], [normalize_zero("latitude"), normalize_zero("longitude")], "positions"
        ).collect()
    }
    assert got["small"] == (37, 5000)
    assert got["zero"] == (1, 2)
    exact = len({(a, b) for k, a, b in rows if k == "big"})
    assert abs(got["big"][0] - exact) <= 0.02 * exact
    assert got["big"][1] == 30000


def test_correlations_null_for_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 3.0), (3.0, 5.0, 2.0)], "latitude double, longitude double, injuryIndex double")
    got = {(r.column_a, r.column_b): r.r for r in stats.correlations(df, ["latitude", "longitude", "injuryIndex"]).collect()}
    assert got[("latitude", "longitude")] is None
    assert math.isclose(got[("latitude", "injuryIndex")], float(np.corrcoef([1, 2, 3], [1, 3, 2])[0, 1]))


def _union_find_clusters(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a, b in cells:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                other = (a + da, b + db)
                if other in parent:
                    parent[find(other)] = find((a, b))
    groups = {}
    for c in cells:
        groups.setdefault(find(c), set()).add(c)
    return sorted(sorted(g) for g in groups.values())


def test_hotspots_match_union_find(spark):
    rng = random.Random(11)
    rows = []
    # a made-up ring of busy squares, a diagonal chain, a hot camera and background noise
    for a in range(10, 15):
        for b in (20, 24):
            rows += [(a + 0.5, b + 0.5, 10.0)] * 30
    for k in range(6):
        rows += [(-30 + k + 0.2, 40 + k + 0.2, 90.0)] * 25
    rows += [(47.21875, -1.53125, 50.0)] * 400
    rows += [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(0, 100)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "latitude double, longitude double, injuryIndex double")
    cells = clusters.cell_counts(df, 1.0)
    dense = clusters.dense_cells(cells, 5, 2.0)
    dense_keys = [(r.lat_cell, r.lon_cell) for r in dense.collect()]
    labels = clusters.connected_labels(dense).collect()
    by_label = {}
    for r in labels:
        by_label.setdefault(r.label, set()).add((r.lat_cell, r.lon_cell))
    assert sorted(sorted(g) for g in by_label.values()) == _union_find_clusters(dense_keys)
    summary = clusters.hotspot_clusters(df).collect()
    assert summary[0].sightings == 400 and summary[0].cells == 1
    assert sum(r.sightings for r in summary) <= len(rows)


def test_forecast_matches_numpy_polyfit(spark):
    base = 1717200000  # 2024-06-01
    rng = random.Random(2)
    rows = []
    for d in range(40):
        for _ in range(rng.randint(0, 2) + d // 8):
            rows.append(("Dog", 10.0, 10.0, base + d * 86400 + rng.randint(0, 86399), 20 + d + rng.uniform(-3, 3)))
    rows.append(("Dog", 10.0, 10.0, 0, 99.0))  # a zero clock, left out of the fit
    df = spark.createDataFrame(rows, "animalType string, latitude double, longitude double, timestamp long, injuryIndex double")
    got = forecast.trend_forecast(df, horizon=3).orderBy("date").collect()
    kept = [r for r in rows if r[3] > 0]
    days = [(r[3] // 86400) for r in kept]
    d0, d1 = min(days), max(days)
    xs = np.arange(d1 - d0 + 1)
    counts = np.bincount(np.array(days) - d0, minlength=len(xs))
    cb, ca = np.polyfit(xs, counts, 1)
    ib, ia = np.polyfit(np.array(days) - d0, [r[4] for r in kept], 1)
    assert len(got) == 3
    for i, r in enumerate(got):
        x = len(xs) + i
        assert math.isclose(r.expected_sightings, max(0.0, ca + cb * x), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.expected_injury, ia + ib * x, rel_tol=1e-9)
        assert r.area == "NE"


def test_exact_median_on_empty_input(spark):
    df = spark.createDataFrame([], "animalType string, injuryIndex double")
    assert stats.exact_median(df, ["animalType"], "injuryIndex").count() == 0
    df2 = spark.createDataFrame([("a", None)], "animalType string, injuryIndex double")
    assert stats.exact_median(df2.where(F.col("injuryIndex").isNotNull()), ["animalType"], "injuryIndex").count() == 0


def test_hotspot_members_add_up_to_clusters(spark, data_root):
    import os

    from fieldwatch.plans import lake

    root = os.path.join(data_root, "sf0.01")
    members = lake.hotspot_members(spark, root).collect()
    summary = {r.cluster: r for r in lake.density_hotspot_clusters(spark, root).collect()}
    per = {}
    for m in members:
        cells, n = per.get(m.cluster, (0, 0))
        per[m.cluster] = (cells + 1, n + m.sightings)
        assert m.south == float(m.lat_cell) and m.west == float(m.lon_cell)
    assert per == {k: (r.cells, r.sightings) for k, r in summary.items()}


def test_long_chain_of_squares_is_one_hotspot(spark):
    # a made-up winding road of busy squares, 400 squares long
    cells = []
    lat, lon = 0, 0
    for i in range(400):
        cells.append((lat, lon))
        if (i // 40) % 2 == 0:
            lon += 1
        else:
            lat += 1
    df = spark.createDataFrame([(a, b, 10) for a, b in cells], "lat_cell int, lon_cell int, n long")
    labels = clusters.connected_labels(df).collect()
    assert len(labels) == 400 and len({r.label for r in labels}) == 1


def test_forecast_reads_clocks_of_any_unit(spark):
    """Made-up sightings: the same ones by clocks in seconds and in mixed units, and two unreadable times."""
    start = 1_700_000_000
    rows = [("Dog", 1.0, 1.0, float(k % 5), start + k * 40_000) for k in range(30)]
    mixed = [(*r[:4], r[4] * (1, 1_000, 1_000_000)[k % 3]) for k, r in enumerate(rows)]
    schema = "animalType string, latitude double, longitude double, injuryIndex double, timestamp long"
    run = lambda x: sorted(map(tuple, forecast.trend_forecast(spark.createDataFrame(x, schema), F.lit("all")).collect()))
    plain, other = run(rows), run([*mixed, ("Dog", 1.0, 1.0, 9.0, -5), ("Dog", 1.0, 1.0, 9.0, None)])
    assert [r[:3] + r[5:6] for r in plain] == [r[:3] + r[5:6] for r in other]
    assert all(abs(a - b) < 1e-9 for x, y in zip(plain, other) for a, b in zip(x[3:5], y[3:5]))
    assert {r[6] for r in plain} == {0} and {r[6] for r in other} == {2}
