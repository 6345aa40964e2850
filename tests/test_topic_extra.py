"""Remaining topic and lake queries against brute force on the shipped tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from fieldwatch.plans import jobs, lake, topic
from tests.test_bookkeeping import valid_records
from tests.test_messages import brute_force

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_ids_within_bound(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    ids = collections.defaultdict(set)
    records = collections.Counter()
    for (p, _), f in valid_records(root).items():
        ids[p].add(f[0])
        records[p] += 1
    got = {r.partition: (r.records, r.ids) for r in topic.approx_distinct_ids(spark, root).collect()}
    assert set(got) == set(ids)
    for p, (n, est) in got.items():
        exact = len(ids[p])
        assert n == records[p]
        assert est == exact if exact < 100 else abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_rank_bound(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    scores = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(root, "sighting_lake.parquet")).to_pylist():
        scores[r["animalType"]].append(r["injuryIndex"] + 0.0)
    for r in lake.approx_median_injury_by_type(spark, root).collect():
        vals = sorted(scores[r.animalType])
        n = len(vals)
        lo = sum(1 for v in vals if v < r.medianInjuryIndex)
        hi = sum(1 for v in vals if v <= r.medianInjuryIndex)
        slack = max(1.0, 0.001 * n)
        assert r.medianInjuryIndex in vals
        assert lo - slack <= n / 2 <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_summary(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    raw = brute_force(os.path.join(root, "sensor_messages.parquet"))
    per_day = collections.defaultdict(list)
    for key, f in valid_records(root).items():
        arrived = raw[key]["timestamp"]
        arrived = arrived.astimezone(dt.timezone.utc) if arrived.tzinfo else arrived.replace(tzinfo=dt.timezone.utc)
        lag = int(arrived.timestamp() // 1) - f[1]
        per_day[arrived.date()].append(lag)
    want = sorted(
        (d, len(v), sum(1 for x in v if x > 3600), sum(1 for x in v if x < -60), max(v)) for d, v in per_day.items()
    )
    got = sorted(tuple(r) for r in topic.arrival_lag_summary(spark, root).collect())
    assert got == want


def test_deliver_alerts_records_one_outcome_per_alert(spark, data_root):
    root = os.path.join(data_root, "odd")
    valid = valid_records(root)
    want = sorted((p, o) for (p, o), f in valid.items() if f[4] > 80)
    out = jobs.deliver_alerts(spark, root).collect()
    assert sorted((r.partition, r.offset) for r in out) == want
    assert {r.status for r in out} <= {"sent", "failed"}
    assert all((r.status == "sent") == (r.error is None) for r in out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_deciles_rank_bound(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    scores = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(root, "sighting_lake.parquet")).to_pylist():
        scores[r["animalType"]].append(r["injuryIndex"] + 0.0)
    rows = lake.injury_deciles_by_type(spark, root).collect()
    assert len(rows) == 9 * len(scores)
    last = {}
    for r in sorted(rows, key=lambda r: (r.animalType, r.quantile)):
        vals = sorted(scores[r.animalType])
        n = len(vals)
        lo = sum(1 for v in vals if v < r.value)
        hi = sum(1 for v in vals if v <= r.value)
        slack = max(1.0, 0.001 * n)
        assert r.value in vals
        assert lo - slack <= r.quantile * n <= hi + slack, (r, lo, hi)
        assert r.value >= last.get(r.animalType, float("-inf"))
        last[r.animalType] = r.value
