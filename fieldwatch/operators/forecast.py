"""Trend forecast of daily sightings and injury scores per animal type and area.

For every (animal type, area) the job fits two least-squares lines over the
observation window, both from aggregate moments only, so no series is ever gathered
in one task:

* daily sightings against day number, with days without sightings counted as zero.
  The day sums of a dense daily series over [first_day, last_day] have closed forms,
  and the sum of day x count is simply the sum of the rows' day numbers.
* injury score against day number over the individual sightings.

Each line is then evaluated on the ``horizon`` days after the window. Counts are
floored at zero. Clocks that count milliseconds or microseconds are read as such. A time
outside the years 2000 to 2099 in all three units has no place in the window; such rows are
counted in the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.classify import quadrant
from fieldwatch.functions.timeparts import epoch_day
from fieldwatch.operators.quality import END_EVENT_SECONDS, MIN_EVENT_SECONDS


def _slope(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> Column:
    return F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)


def _event_seconds(units: tuple[int, ...] = (1, 1_000, 1_000_000)) -> Column:
    """The event time in seconds, whichever unit its clock counts in; null if none fits."""
    time = F.col("timestamp")
    fits = lambda unit: (time >= MIN_EVENT_SECONDS * unit) & (time < END_EVENT_SECONDS * unit)
    return F.coalesce(*(F.when(fits(unit), F.floor(time / unit)) for unit in units))


def trend_forecast(obs: DataFrame, area: Column | None = None, horizon: int = 7) -> DataFrame:
    """Expected daily sightings and mean injury score for the next ``horizon`` days.

    ``area`` labels each observation's area (the hemisphere quadrant by default).
    Columns: animalType, area, date, expected_sightings, expected_injury, history_days,
    unread_times (rows of ``obs`` whose time can't be read, the same in every row).
    """
    area = quadrant() if area is None else area
    timed = obs.select("animalType", area.alias("area"), _event_seconds().alias("seconds"), "injuryIndex")
    timed = timed.select("animalType", "area", epoch_day("seconds").alias("day"), "injuryIndex")
    plausible = timed.where(F.col("day").isNotNull())
    window = timed.agg(F.min("day").alias("d0"), F.max("day").alias("d1"), F.count_if(F.col("day").isNull()).alias("unread")).first()
    if window is None or window["d0"] is None:
        return plausible.sparkSession.createDataFrame(
            [], "animalType string, area string, date date, expected_sightings double, "
            "expected_injury double, history_days bigint, unread_times bigint"
        )
    d0, d1 = int(window["d0"]), int(window["d1"])
    days = d1 - d0 + 1
    # x = day - d0 over the dense window 0 .. days-1
    sum_x = days * (days - 1) / 2.0
    sum_xx = (days - 1) * days * (2 * days - 1) / 6.0
    x = (F.col("day") - F.lit(d0)).cast("double")
    y = F.col("injuryIndex")
    moments = plausible.groupBy("animalType", "area").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.sum(x).alias("sum_day"),
        F.sum(x * x).alias("sum_day2"),
        F.sum(y).alias("sum_y"),
        F.sum(x * y).alias("sum_xy"),
        F.count(y).cast("double").alias("n_y"),
    )
    n = F.lit(float(days))
    count_slope = _slope(n, F.lit(sum_x), F.col("rows"), F.lit(sum_xx), F.col("sum_day"))
    count_icept = (F.col("rows") - F.coalesce(count_slope, F.lit(0.0)) * F.lit(sum_x)) / n
    injury_slope = _slope(F.col("n_y"), F.col("sum_day"), F.col("sum_y"), F.col("sum_day2"), F.col("sum_xy"))
    injury_icept = F.try_divide(
        F.col("sum_y") - F.coalesce(injury_slope, F.lit(0.0)) * F.col("sum_day"), F.col("n_y")
    )
    fitted = moments.select(
        "animalType", "area",
        F.coalesce(count_slope, F.lit(0.0)).alias("cb"), count_icept.alias("ca"),
        F.coalesce(injury_slope, F.lit(0.0)).alias("ib"), injury_icept.alias("ia"),
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(days), F.lit(days + horizon - 1))).alias("step"))
    step = F.col("step").cast("double")
    return ahead.select(
        "animalType",
        "area",
        F.date_from_unix_date((F.lit(d0) + F.col("step")).cast("int")).alias("date"),
        F.greatest(F.col("ca") + F.col("cb") * step, F.lit(0.0)).alias("expected_sightings"),
        (F.col("ia") + F.col("ib") * step).alias("expected_injury"),
        F.lit(days).cast("long").alias("history_days"),
        F.lit(window["unread"]).cast("long").alias("unread_times"),
    )


def backtest_errors(counts: np.ndarray, begin: int = 28) -> tuple[int, float | None, float | None]:
    """Test weeks in a series of daily counts, and the mean errors of the trend and of repeating a week.

    The trend of a week is the least-squares line through all days before it.
    """
    starts = np.arange(begin, len(counts) - 6, 7)
    if not len(starts):
        return 0, None, None
    day = np.arange(len(counts), dtype=float)
    before = lambda x: np.concatenate([[0.0], np.cumsum(x)])[starts]
    n, sum_day, sum_count = starts.astype(float), before(day), before(counts)
    slope = (n * before(day * counts) - sum_day * sum_count) / (n * before(day * day) - sum_day**2)
    level = (sum_count - slope * sum_day) / n
    days = starts[:, None] + np.arange(7)
    trend = level[:, None] + slope[:, None] * days
    return len(starts), float(np.abs(trend - counts[days]).mean()), float(np.abs(counts[days - 7] - counts[days]).mean())


def forecast_backtest(obs: DataFrame) -> DataFrame:
    """How well trend and repetition foretell the daily sightings of each animal type on past weeks.

    One row for each type: weeks (number of test weeks), trendError and repeatError, the mean absolute
    errors over all days of these weeks. Days are counted from the first to the last one of the
    table; clocks in seconds or milliseconds count, rows with any other time don't. A task holds the
    daily counts of one type, so at most a number for each day of a century.
    """
    day = epoch_day(_event_seconds((1, 1_000))).alias("day")
    daily = obs.select("animalType", day).where("day is not null").groupBy("animalType", "day").agg(F.count("*").alias("n"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def test(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        counts[group["day"].to_numpy() - first] = group["n"]
        return pd.DataFrame([(group["animalType"].iloc[0], *backtest_errors(counts))], columns=["animalType", "weeks", "trendError", "repeatError"])

    return daily.groupBy("animalType").applyInPandas(test, "animalType string, weeks long, trendError double, repeatError double")
