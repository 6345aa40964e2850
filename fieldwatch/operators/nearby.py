"""What was seen near each alert before it, so that rescuers can locate the animal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.classify import is_alert
from fieldwatch.operators.reports import normalize_zero
from fieldwatch.schema import OBSERVATION_FIELDS

EARTH_RADIUS_KM = 6371.0
WEEK = 7 * 24 * 3600
PLACE = ("animalType", "latitude", "longitude")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    inner = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def _in_space() -> tuple[Column, Column, Column]:
    """A position as kilometres from the centre of the earth, where neither poles nor the 180th meridian are borders."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return tuple(EARTH_RADIUS_KM * x for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def _slot(within: int) -> Column:
    """Number of the stretch of ``within`` seconds that holds a timestamp, rounding down."""
    return F.expr(f"timestamp div {within} - if(timestamp < 0 and timestamp % {within} != 0, 1, 0)")


def _count_earlier(within: int):
    """Counts, for each alert time of a position, the sightings of a near position in one stretch of time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, (same, asked, times, counts) in enumerate(zip(*(batch[c] for c in ("same", "asked", "times", "counts")))):
                asked, times = (x.values.to_numpy() for x in (asked, times))
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy())])
                if same.as_py():  # the alert's own stretch: all that is earlier
                    low, high = np.zeros(len(asked), np.int64), np.searchsorted(times, asked)
                else:  # the one before it: all that is not too old
                    oldest = np.maximum(asked, np.iinfo(np.int64).min + within) - within
                    low, high = np.searchsorted(times, oldest), np.full(len(asked), len(times))
                some = np.flatnonzero(high > low)
                found.append((asked[some], (sums[high] - sums[low])[some], times[high[some] - 1]))
                rows.append(np.full(len(some), row))
            if not rows:
                continue
            take = pa.array(np.concatenate(rows))
            columns = [batch[c].take(take) for c in PLACE] + [pa.array(np.concatenate(x)) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, [*PLACE, "timestamp", "n", "last"])

    return run


def alert_earlier_sightings(obs: DataFrame, within: int = WEEK, radius_km: float = 50.0) -> DataFrame:
    """One row for each alert: its six fields, ``earlier`` and ``lastSeen``.

    ``earlier`` counts the sightings of the same animal type, alerting or not, that are 1 to
    ``within`` seconds older and at most ``radius_km`` away; ``lastSeen`` is the newest time among
    them. Repeated rows are one sighting. A row without a type, time or possible position is near
    nothing: as an alert it has ``earlier`` 0.

    Each position's times are folded into one sorted list for each stretch of ``within`` seconds,
    which holds at most ``within`` entries however busy a camera is. Lists of near positions meet by
    the cubes of space around them, and each alert time is looked up by binary search, so the
    sightings of a busy place are never paired with its alerts.
    """
    fields = [normalize_zero(c).alias(c) if c in ("latitude", "longitude", "injuryIndex") else F.col(c) for c in OBSERVATION_FIELDS]
    seen = obs.select(*fields).distinct()
    alerts = seen.where(is_alert())
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("animalType").isNotNull()
    edge = 2 * radius_km * 1.001  # a ball around a position touches at most two cubes in each direction

    at_times = seen.where(possible & F.col("timestamp").isNotNull()).groupBy(*PLACE, "timestamp").agg(
        F.count("*").alias("n"), F.max(is_alert()).alias("asks")
    )
    lists = at_times.groupBy(*PLACE, _slot(within).alias("slot")).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "n"))).alias("seen"),
        F.sort_array(F.collect_list(F.when(F.col("asks"), F.col("timestamp")))).alias("asked"),
    )
    cube = F.struct(*(F.floor(x / edge).alias(axis) for axis, x in zip("xyz", _in_space())))
    held = lists.select(
        F.col("animalType").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("slot").alias("slot_"),
        cube.alias("cube_"), F.col("seen.timestamp").alias("times"), F.col("seen.n").alias("counts"),
    )
    near = lists.where(F.size("asked") > 0).select(*PLACE, "slot", "asked", F.explode(F.array(F.lit(True), F.lit(False))).alias("same"))
    for axis, x in zip("xyz", _in_space()):
        sides = F.array_distinct(F.array(F.floor((x - edge / 2) / edge), F.floor((x + edge / 2) / edge)))
        near = near.select("*", F.explode(sides).alias(axis))
    near = near.withColumn("cube", F.struct("x", "y", "z")).withColumn("slot", F.col("slot") - F.when(F.col("same"), 0).otherwise(1))
    pairs = near.join(held, (F.col("animalType") == F.col("kind")) & (F.col("slot") == F.col("slot_")) & (F.col("cube") == F.col("cube_")))
    pairs = pairs.where(distance_km(*map(F.col, ("latitude", "longitude", "lat", "lon"))) <= radius_km)
    counted = pairs.select(*PLACE, "same", "asked", "times", "counts").mapInArrow(
        _count_earlier(within), "animalType string, latitude double, longitude double, timestamp long, n long, last long"
    ).groupBy(*PLACE, "timestamp").agg(F.sum("n").alias("earlier"), F.max("last").alias("lastSeen"))
    return alerts.join(counted, [*PLACE, "timestamp"], "left").select(
        *OBSERVATION_FIELDS, F.coalesce("earlier", F.lit(0)).alias("earlier"), "lastSeen"
    )
