"""Alert incidents against a plain pass over each position's alerts."""

from __future__ import annotations

import collections
import os
import random

from fieldwatch.operators.incidents import alert_incidents
from fieldwatch.schema import OBSERVATION
from tests.conftest import assert_rows_equal

FIELDS = OBSERVATION.fieldNames()


def expected_incidents(rows, gap=3600):
    places = collections.defaultdict(list)
    for sighting, time, lat, lon, score, kind in rows:
        if score > 80:
            places[lat + 0.0, lon + 0.0, kind].append((time, sighting, score))
    out = []
    for place, alerts in places.items():
        alerts.sort()
        runs = [[alerts[0]]]
        for before, alert in zip(alerts, alerts[1:]):
            if alert[0] - before[0] > gap:
                runs.append([])
            runs[-1].append(alert)
        out += [(*place, run[0][0], run[-1][0], len({x[1] for x in run}), max(x[2] for x in run)) for run in runs]
    return out


def test_half_of_all_alerts_at_one_position(spark):
    # made-up sightings: one busy camera, other positions, copies, steps of exactly an hour, odd clocks
    draw = random.Random(3)
    rows = []
    for n in range(4000):
        lat, lon = (47.5, -0.0) if n % 2 else (float(draw.randint(0, 9)), 0.0)
        time = draw.choice([3600 * draw.randint(-30, 400), draw.randint(0, 900_000), 1_700_000_000_000 + draw.randint(0, 10**5)])
        rows.append((f"id{draw.randint(0, 2500)}", time, lat, lon, draw.choice([79.5, 80.0, 80.5, 99.0, float("nan")]), draw.choice(["Dog", "dog "])))
    rows += rows[:200] + [("end", 2**63 - 1, 1.0, 1.0, 90.0, "Cat"), ("start", -(2**63), 1.0, 1.0, 90.0, "Cat")]
    got = alert_incidents(spark.createDataFrame(rows, OBSERVATION).repartition(7))
    assert_rows_equal([tuple(r) for r in got.collect()], expected_incidents(rows), rel=0, abs_tol=0)
    assert alert_incidents(spark.createDataFrame([], OBSERVATION)).count() == 0


def test_incidents_of_the_archive(spark, data_root):
    for name in ("sf0.01", "odd"):
        lake = spark.read.parquet(os.path.join(data_root, name, "sighting_lake.parquet")).select(FIELDS)
        expected = expected_incidents([tuple(r) for r in lake.collect()])
        assert_rows_equal([tuple(r) for r in alert_incidents(lake).collect()], expected, rel=0, abs_tol=0)
