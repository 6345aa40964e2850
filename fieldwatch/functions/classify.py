"""Column expressions that label observations.

All are plain Catalyst expressions, so they run inside whole-stage code generation and
work unchanged on batch and streaming DataFrames.

Spark orders NaN above every number and treats -0.0 as equal to 0.0, which is exactly
the rule the quadrant labels need: a NaN or -0.0 coordinate counts as ">= 0", and a
null coordinate falls through to the last branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwatch.schema import ALERT_THRESHOLD


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quadrant(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Hemisphere quadrant: NE, NW, SE, or SW (which also takes null coordinates)."""
    lat, lon = _col(lat), _col(lon)
    return (
        F.when((lat >= 0) & (lon >= 0), F.lit("NE"))
        .when((lat >= 0) & (lon < 0), F.lit("NW"))
        .when((lat < 0) & (lon >= 0), F.lit("SE"))
        .otherwise(F.lit("SW"))
    )


def severity(score: str | Column = "injuryIndex", contiguous: bool = False) -> Column:
    """Severity band of an injury score.

    Low below 20, Medium from 20 to 50, High from 51 to 80 (bounds included), Critical
    otherwise. The original band rule leaves scores strictly between 50 and 51 in
    Critical; ``contiguous=True`` closes that gap so High covers (50, 80]. Null and NaN
    scores are Critical either way.
    """
    x = _col(score)
    high = ((x > 50) if contiguous else (x >= 51)) & (x <= 80)
    return (
        F.when(x < 20, F.lit("Low"))
        .when((x >= 20) & (x <= 50), F.lit("Medium"))
        .when(high, F.lit("High"))
        .otherwise(F.lit("Critical"))
    )


def is_alert(score: str | Column = "injuryIndex", threshold: float = ALERT_THRESHOLD) -> Column:
    """True when a score is strictly above the threshold; false for NaN, null for null.

    Spark SQL orders NaN above every number, so the NaN guard is required for the
    comparison to behave like an IEEE one. The plain comparison is kept so that a
    filter on it is pushed down into the Parquet scan; filters and ``count_if`` both
    treat null as not alerting.
    """
    x = _col(score)
    return (x > F.lit(threshold)) & ~F.isnan(x)


def alert_flag(score: str | Column = "injuryIndex", threshold: float = ALERT_THRESHOLD) -> Column:
    """``is_alert`` as a column value: never null."""
    return F.coalesce(is_alert(score, threshold), F.lit(False))


def season(month: Column) -> Column:
    """Northern meteorological season of a calendar month (1-12)."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def grid_cell(coord: str | Column, cell: float = 10.0) -> Column:
    """Index of the ``cell``-degree band holding a coordinate: floor(coord / cell).

    Null when the index does not fit an int (a corrupt coordinate), instead of failing
    the job under ANSI mode.
    """
    return F.floor(_col(coord) / F.lit(float(cell))).try_cast("int")
