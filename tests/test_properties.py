"""Property tests: reports on generated rows, including NaN, -0.0, nulls and hot keys."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldwatch.operators import reports, stats, temporal

coord = st.one_of(
    st.sampled_from([0.0, -0.0, 47.21875, -1.53125, 90.0, -90.0, float("nan")]),
    st.floats(min_value=-200, max_value=200, allow_nan=False),
)
score = st.one_of(
    st.sampled_from([0.0, 19.75, 20.0, 50.0, 50.5, 51.0, 80.0, 80.25, -1.0, 250.0, float("nan")]),
    st.floats(min_value=-5, max_value=260, allow_nan=False),
)
# made-up type names, including variants that must stay distinct
kind = st.sampled_from(["Dog", "dog", " Dog", "Cat", "Cat​", "Ｃａｔ", ""])
row = st.tuples(st.integers(min_value=0, max_value=2_000_000_000), coord, coord, score, kind)
SCHEMA = "timestamp long, latitude double, longitude double, injuryIndex double, animalType string"


def _ge0(x):
    return x is not None and (math.isnan(x) or x >= 0)


def _lt0(x):
    return x is not None and not math.isnan(x) and x < 0


def quadrant(lat, lon):
    ge, lt = _ge0, _lt0
    if ge(lat) and ge(lon):
        return "NE"
    if ge(lat) and lt(lon):
        return "NW"
    if lt(lat) and ge(lon):
        return "SE"
    return "SW"


def severity(x):
    if x is None or math.isnan(x):
        return "Critical"
    if x < 20:
        return "Low"
    if 20 <= x <= 50:
        return "Medium"
    if 51 <= x <= 80:
        return "High"
    return "Critical"


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=60))
def test_counts_partition_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    n = len(rows)
    by_q = {r.quadrant: r["count"] for r in reports.count_by_quadrant(df).collect()}
    want_q = {}
    for _, lat, lon, _, _ in rows:
        q = quadrant(lat, lon)
        want_q[q] = want_q.get(q, 0) + 1
    assert by_q == want_q
    by_s = {r.severityCategory: r["count"] for r in reports.count_by_severity(df).collect()}
    want_s = {}
    for *_, x, _ in rows:
        want_s[severity(x)] = want_s.get(severity(x), 0) + 1
    assert by_s == want_s
    assert sum(r["count"] for r in reports.count_by_type(df).collect()) == n
    assert sum(r["count"] for r in reports.density(df).collect()) == n
    assert sum(r["count"] for r in temporal.count_by_hour(df).collect()) == n
    shares = [r.percent for r in reports.type_share(df).collect()]
    if n:
        assert math.isclose(sum(shares), 100.0, rel_tol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(kind, st.floats(min_value=-5, max_value=260, allow_nan=False)), min_size=1, max_size=80))
def test_exact_median_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "animalType string, injuryIndex double")
    got = {r.animalType: r.m for r in stats.exact_quantile(df, ["animalType"], "injuryIndex", 0.5, "m", buckets=3, finish_rows=4).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v + 0.0)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert math.isclose(got[k], want, rel_tol=0, abs_tol=1e-12), (k, vals)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(kind, st.one_of(st.just(float("nan")), st.floats(min_value=-5, max_value=260, allow_nan=False))), min_size=1, max_size=60))
def test_exact_median_with_nan_sorted_last(spark, rows):
    df = spark.createDataFrame(rows, "animalType string, injuryIndex double")
    got = {r.animalType: r.m for r in stats.exact_quantile(df, ["animalType"], "injuryIndex", 0.5, "m", buckets=3, finish_rows=4).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v + 0.0)
    for k, vals in groups.items():
        vals.sort(key=lambda x: (math.isnan(x), x))
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        if math.isnan(want):
            assert math.isnan(got[k]), (k, vals, got[k])
        else:
            assert math.isclose(got[k], want, rel_tol=0, abs_tol=1e-12), (k, vals, got[k])
