"""Earlier sightings near alerts, against comparing every alert with every sighting."""

from __future__ import annotations

import math
import os
import random

from fieldwatch.operators.nearby import alert_earlier_sightings
from fieldwatch.schema import OBSERVATION
from tests.conftest import assert_rows_equal


def distance(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    inner = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(inner)))


def placed(row):
    return None not in row[1:4] and row[5] is not None and abs(row[2]) <= 90 and abs(row[3]) <= 180


def expected_rows(rows):
    seen = {tuple(x + 0.0 if isinstance(x, float) else x for x in row): row for row in map(tuple, rows)}
    kinds = {}
    for row in filter(placed, seen):
        kinds.setdefault(row[5], []).append(row)
    out = []
    for row in seen:
        if row[4] is not None and row[4] > 80:
            near = [x[1] for x in kinds.get(row[5], []) if 1 <= row[1] - x[1] <= 604800 and distance(*row[2:4], *x[2:4]) <= 50] if placed(row) else []
            out.append((*row, len(near), max(near, default=None)))
    return out


def test_poles_meridian_busy_camera_and_odd_rows(spark):
    # made-up sightings
    draw = random.Random(5)
    spots = [(89.9, 0.0), (89.9, 180.0), (10.0, 179.9), (10.0, -179.9), (10.0, 179.5), (-90.0, 7.0), (0.0, 0.0), (0.3, -0.3), (91.0, 0.0)]
    rows = []
    for n in range(1500):
        lat, lon = (47.2, -1.5) if n % 2 else draw.choice(spots)
        time = draw.choice([604800 * draw.randint(-2, 3), draw.randint(-10**6, 2 * 10**6)])
        rows.append((f"id{n}", time, lat, lon, draw.choice([10.0, 80.0, 81.0]), draw.choice(["Dog", "Cat"])))
    rows += rows[:100] + [
        ("least", -(2**63), 0.0, 0.0, 90.0, "Dog"), ("greatest", 2**63 - 1, 0.0, -0.0, 90.0, "Dog"), ("before", 2**63 - 2, 0.0, 0.0, 1.0, "Dog"),
        ("no time", None, 0.0, 0.0, 90.0, "Dog"), ("no place", 5, None, 0.0, 90.0, "Dog"), ("no type", 5, 0.0, 0.0, 90.0, None), (None, 5, 0.0, 0.0, None, "Dog"),
    ]
    got = alert_earlier_sightings(spark.createDataFrame(rows, OBSERVATION).repartition(5))
    assert_rows_equal([tuple(r) for r in got.collect()], expected_rows(rows), rel=0, abs_tol=0)
    assert alert_earlier_sightings(spark.createDataFrame([], OBSERVATION)).count() == 0


def test_earlier_sightings_of_the_archive(spark, data_root):
    lake = spark.read.parquet(os.path.join(data_root, "sf0.001", "sighting_lake.parquet")).select(OBSERVATION.fieldNames())
    expected = expected_rows(lake.collect())
    assert any(row[6] for row in expected)
    assert_rows_equal([tuple(r) for r in alert_earlier_sightings(lake).collect()], expected, rel=0, abs_tol=0)
