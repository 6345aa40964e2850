"""Alerts of one place and animal type that follow each other closely, as one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.classify import is_alert
from fieldwatch.operators.reports import normalize_zero

PLACE = ("latitude", "longitude", "animalType")


def alert_incidents(obs: DataFrame, gap: int = 3600) -> DataFrame:
    """One row for each run of alerts at a position and type with steps of at most ``gap`` seconds.

    Columns: latitude, longitude, animalType, firstTimestamp, lastTimestamp, alerts (distinct ids)
    and maxInjuryIndex. Rows without a timestamp are left out.

    Time is cut into slots of ``gap`` seconds. Two alerts in one slot are always close enough, so
    a slot of a position is never split between incidents, and incidents are joined from slots by
    comparing the end of one with the beginning of the next. A fixed camera that sends a large
    share of all alerts is folded into one row for each slot before its slots meet.
    """
    time = F.col("timestamp")
    alerts = obs.where(is_alert() & time.isNotNull()).select(
        normalize_zero("latitude").alias("latitude"), normalize_zero("longitude").alias("longitude"), "animalType",
        F.coalesce(F.try_subtract(time, F.pmod(time, F.lit(gap))), time).alias("slot"),
        "timestamp", "id", "injuryIndex",
    )
    by_id = alerts.groupBy(*PLACE, "slot", "id").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("injuryIndex").alias("highest")
    )
    slots = alerts.groupBy(*PLACE, "slot").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    order = Window.partitionBy(*PLACE).orderBy("slot")
    step = F.try_subtract("first", F.lag("last").over(order))  # null for the first slot and beyond 64 bits
    begins = F.when(~F.coalesce(step <= gap, F.lit(False)), F.col("first"))
    slots = slots.withColumn("begins", begins).select(
        *(F.col(c).alias(f"{c}_") for c in (*PLACE, "slot")),
        F.last("begins", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("firstTimestamp"),
    )
    joined = by_id.join(slots, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in (*PLACE, "slot")])
    ids = joined.groupBy(*PLACE, "firstTimestamp", "id").agg(F.max("last").alias("last"), F.max("highest").alias("highest"))
    return ids.groupBy(*PLACE, "firstTimestamp").agg(
        F.max("last").alias("lastTimestamp"), F.count("*").alias("alerts"), F.max("highest").alias("maxInjuryIndex")
    )
