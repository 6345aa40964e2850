"""Time reports: counts by UTC hour, weekday, date and season.

Event time is the observation's ``timestamp`` in epoch seconds. The calendar parts
come from integer arithmetic (``fieldwatch.functions.timeparts``), so they are UTC
whatever the session time zone, and millisecond values sent by a faulty clock land in
far-future years instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.classify import is_alert, season
from fieldwatch.functions.timeparts import iso_weekday, utc_date, utc_hour, utc_month


def _count(obs: DataFrame, *keys) -> DataFrame:
    return obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_by_hour(obs: DataFrame) -> DataFrame:
    """Rows per UTC hour of day (0-23)."""
    return _count(obs, utc_hour("timestamp").alias("hour"))


def count_by_weekday(obs: DataFrame) -> DataFrame:
    """Rows per ISO day of week, Monday = 1."""
    return _count(obs, iso_weekday("timestamp").alias("weekday"))


def count_by_day_hour(obs: DataFrame) -> DataFrame:
    """Rows per UTC calendar date and hour."""
    return _count(obs, utc_date("timestamp").alias("date"), utc_hour("timestamp").alias("hour"))


def with_season(obs: DataFrame) -> DataFrame:
    """Add the northern meteorological season of the UTC event month."""
    return obs.withColumn("season", season(utc_month("timestamp")))


def count_by_season(obs: DataFrame) -> DataFrame:
    """Rows per season."""
    return _count(obs, season(utc_month("timestamp")).alias("season"))


def injury_by_season(obs: DataFrame) -> DataFrame:
    """Mean, minimum and maximum injury score per season."""
    return obs.groupBy(season(utc_month("timestamp")).alias("season")).agg(
        F.avg("injuryIndex").alias("avgInjuryIndex"),
        F.min("injuryIndex").alias("minInjuryIndex"),
        F.max("injuryIndex").alias("maxInjuryIndex"),
    )


def count_by_type_season(obs: DataFrame) -> DataFrame:
    """Rows per animal type and season."""
    return _count(obs, "animalType", season(utc_month("timestamp")).alias("season"))


def daily_counts_by_type(obs: DataFrame) -> DataFrame:
    """Rows per UTC date and animal type, for trend charts."""
    return _count(obs, utc_date("timestamp").alias("date"), "animalType")


def alerts_per_day_by_type(obs: DataFrame) -> DataFrame:
    """Alerting rows and their highest score per UTC date and animal type.

    The alert filter runs before the shuffle, so only alerting rows are aggregated.
    """
    alerts = obs.where(is_alert())
    return alerts.groupBy(utc_date("timestamp").alias("date"), "animalType").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("injuryIndex").alias("maxInjuryIndex")
    )


def time_bounds(obs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Least and greatest event timestamp and row count, overall or per ``by`` group."""
    aggs = [
        F.min("timestamp").alias("firstTimestamp"),
        F.max("timestamp").alias("lastTimestamp"),
        F.count(F.lit(1)).alias("count"),
    ]
    return obs.groupBy(*by).agg(*aggs) if by else obs.agg(*aggs)


def hourly_summary(obs: DataFrame) -> DataFrame:
    """Counts and scores by animal type and hour, from which every report on time can be made.

    ``timestamp`` is the hour's beginning, so the calendar functions apply to it.
    """
    hour = (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600))).alias("timestamp")
    return obs.groupBy("animalType", hour).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(is_alert()).alias("alerts"), F.count("injuryIndex").alias("scores"),
        F.sum("injuryIndex").alias("total"), F.min("injuryIndex").alias("least"), F.max("injuryIndex").alias("greatest"),
    )


def reports_by_time(hours: DataFrame) -> dict[str, DataFrame]:
    """Seven reports from an ``hourly_summary``, by name."""
    hour, day, part = utc_hour("timestamp").alias("hour"), utc_date("timestamp").alias("date"), season(utc_month("timestamp")).alias("season")
    count = lambda *keys: hours.groupBy(*keys).agg(F.sum("count").alias("count")).orderBy(*range(1, len(keys) + 1))
    return {
        "timeAnalysis": count(hour),
        "incidentsByDayOfWeek": count(iso_weekday("timestamp").alias("weekday")),
        "hourlyDailyData": count(day, hour),
        "seasonalData": count(part),
        "seasonalAnalysis": hours.groupBy(part).agg(
            F.try_divide(F.sum("total"), F.sum("scores")).alias("avgInjuryIndex"),
            F.min("least").alias("minInjuryIndex"), F.max("greatest").alias("maxInjuryIndex"),
        ),
        "animalSeasonData": count("animalType", part),
        "highSeverity": hours.groupBy("animalType").agg(
            F.sum("count").alias("rows"), F.sum("alerts").alias("alerts"),
            F.try_divide(F.sum("alerts").cast("double"), F.sum("count")).alias("alert_rate"),
        ),
    }
