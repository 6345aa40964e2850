"""Clean observations, forecast backtest and replay audit against plain versions."""

from __future__ import annotations

import collections
import os
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwatch.operators import forecast
from fieldwatch.plans import jobs, lake
from fieldwatch.schema import ANIMAL_TYPES, OBSERVATION
from tests.conftest import assert_rows_equal
from tests.test_bookkeeping import rows_of
from tests.test_messages import brute_force, classify

FIELDS = OBSERVATION.fieldNames()
FOLDERS = ["sf0.01", "odd"]


def topic_records(root):
    return {**brute_force(os.path.join(root, "sensor_messages.parquet")), **brute_force(os.path.join(root, "gateway_messages.parquet"))}


def cleaned(row):
    sighting, time, lat, lon, score, kind = row
    time = time // 1000 if 946684800000 <= time < 4102444800000 else time
    kind = unicodedata.normalize("NFKC", kind)
    while kind.strip().strip("​") != kind:
        kind = kind.strip().strip("​")
    kind = next((name for name in ANIMAL_TYPES if name.lower() == kind.lower()), kind)
    inside = abs(lat) <= 90 and abs(lon) <= 180 and 0 <= score <= 100 and 946684800 <= time < 4102444800
    return (sighting, time, lat + 0.0, lon + 0.0, score + 0.0, kind), inside


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_observations(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = [tuple(r[name] for name in FIELDS) for r in rows_of(root, "sighting_lake")]
    rows += [fields for r in topic_records(root).values() for reason, fields in [classify(r["value"])] if reason is None]
    best = {}
    for row, inside in map(cleaned, rows):
        if inside:
            best[row[0]] = min(row, best.get(row[0], row))
    assert_rows_equal([tuple(r) for r in jobs.clean_observations(spark, root).collect()], [*best.values()], rel=0, abs_tol=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_backtest(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    counts = collections.defaultdict(collections.Counter)
    for r in rows_of(root, "sighting_lake"):
        unit = next((u for u in (1, 1000) if 946684800 * u <= r["timestamp"] < 4102444800 * u), None)
        if unit:
            counts[r["animalType"]][r["timestamp"] // unit // 86400] += 1
    first = min(min(c) for c in counts.values())
    size = max(max(c) for c in counts.values()) - first + 1
    want = []
    for kind, days in counts.items():
        series = [days[first + k] for k in range(size)]
        trend, repeat, starts = [], [], [*range(28, size - 6, 7)]
        for start in starts:
            slope, level = np.polyfit(range(start), series[:start], 1)
            trend += [abs(level + slope * k - series[k]) for k in range(start, start + 7)]
            repeat += [abs(series[k - 7] - series[k]) for k in range(start, start + 7)]
        want.append((kind, len(starts), float(np.mean(trend)), float(np.mean(repeat))))
    assert_rows_equal([tuple(r) for r in lake.forecast_backtest(spark, root).collect()], want, rel=1e-6)


def test_backtest_of_short_or_empty_tables(spark):
    obs = spark.createDataFrame([("a", 10**9 + k * 86400, 0.0, 0.0, 1.0, "Cat") for k in range(34)], OBSERVATION)
    assert [tuple(r) for r in forecast.forecast_backtest(obs).collect()] == [("Cat", 0, None, None)]
    assert forecast.forecast_backtest(obs.limit(0)).count() == 0
    assert forecast.forecast_backtest(obs.withColumn("timestamp", F.lit(5).cast("long"))).count() == 0
