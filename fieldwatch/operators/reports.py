"""Lake reports: counts, sums, means, shares and rankings over observations.

Every report is a grouped aggregate, so Spark plans a partial (map-side) aggregate
before the shuffle and a final one after it. A hot key (one fixed camera, or Dog
holding a third of all rows) is therefore folded into one partial row per task before
anything moves, and the shuffle carries at most groups x tasks rows.

Orderings are total: each report sorts by its measure and then by its group keys, so
ties come out in a repeatable order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.classify import is_alert, quadrant, severity
from fieldwatch.functions.text import alert_message, two_decimals


def normalize_zero(c: str | Column) -> Column:
    """Map -0.0 to 0.0 so both compare and hash as one value."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x == F.lit(0.0), F.lit(0.0)).otherwise(x)


def with_quadrant(obs: DataFrame) -> DataFrame:
    """Add the hemisphere quadrant of each observation."""
    return obs.withColumn("quadrant", quadrant())


def with_severity(obs: DataFrame, contiguous: bool = False, name: str = "severityCategory") -> DataFrame:
    """Add the severity band of each observation's injury score."""
    return obs.withColumn(name, severity(contiguous=contiguous))


def filter_alerts(obs: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Observations whose score is strictly above ``threshold`` (NaN never alerts)."""
    return obs.where(is_alert(threshold=threshold))


def with_alert_message(obs: DataFrame) -> DataFrame:
    """Add the chat text of each alert."""
    return obs.withColumn("message", alert_message())


def sort_report(report: DataFrame, measure: str, keys: list[str], ascending: bool = False) -> DataFrame:
    """Sort by one measure, then by the group keys ascending for repeatable ties."""
    m = F.col(measure).asc() if ascending else F.col(measure).desc()
    return report.orderBy(m, *[F.col(k).asc() for k in keys])


def count_by_type(obs: DataFrame) -> DataFrame:
    """Rows per animal type (exact text)."""
    return obs.groupBy("animalType").agg(F.count(F.lit(1)).alias("count"))


def avg_injury_by_type(obs: DataFrame) -> DataFrame:
    """Mean injury score per animal type, highest first."""
    report = obs.groupBy("animalType").agg(F.avg("injuryIndex").alias("avgInjuryIndex"))
    return sort_report(report, "avgInjuryIndex", ["animalType"])


def avg_injury_labels(obs: DataFrame) -> DataFrame:
    """Mean injury score per type with a two-decimal text label for charts."""
    report = obs.groupBy("animalType").agg(F.avg("injuryIndex").alias("avgInjuryIndex"))
    report = report.withColumn("label", two_decimals("avgInjuryIndex"))
    return sort_report(report, "avgInjuryIndex", ["animalType"])


def count_by_quadrant(obs: DataFrame) -> DataFrame:
    """Rows per hemisphere quadrant, largest first."""
    report = obs.groupBy(quadrant().alias("quadrant")).agg(F.count(F.lit(1)).alias("count"))
    return sort_report(report, "count", ["quadrant"])


def total_injury_by_type(obs: DataFrame) -> DataFrame:
    """Sum of injury scores per animal type."""
    return obs.groupBy("animalType").agg(F.sum("injuryIndex").alias("totalInjuryIndex"))


def top_types(obs: DataFrame, k: int = 3, ascending: bool = False) -> DataFrame:
    """The ``k`` types with the largest total score.

    Ties at the cut are decided by animal type ascending. Spark plans the sorted limit
    as a top-k (``TakeOrderedAndProject``): each task keeps k rows, so no global sort
    happens. With ``ascending=True`` the same k rows are re-ordered smallest first and
    ranked 1 upward, the order a bar chart draws them in; it is not a bottom-k.
    """
    totals = total_injury_by_type(obs)
    top = totals.orderBy(F.col("totalInjuryIndex").desc(), F.col("animalType").asc()).limit(k)
    if not ascending:
        return top
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("totalInjuryIndex").asc(), F.col("animalType").asc())
        ).cast("int"),
    )
    return ranked.select("rank", "animalType", "totalInjuryIndex").orderBy("rank")


def density(obs: DataFrame) -> DataFrame:
    """Rows per exact (latitude, longitude, animal type), largest first.

    Positions are compared as exact doubles; Spark normalises -0.0 to 0.0 in grouping
    keys. The report has about one row per distinct position, so the final sort is a
    range-partitioned distributed sort rather than a single-task one.
    """
    report = obs.groupBy("latitude", "longitude", "animalType").agg(F.count(F.lit(1)).alias("count"))
    return sort_report(report, "count", ["latitude", "longitude", "animalType"])


def count_by_severity(obs: DataFrame, contiguous: bool = False) -> DataFrame:
    """Rows per severity band (original band rule unless ``contiguous``)."""
    return obs.groupBy(severity(contiguous=contiguous).alias("severityCategory")).agg(
        F.count(F.lit(1)).alias("count")
    )


def with_share(report: DataFrame, value: str = "count", name: str = "percent") -> DataFrame:
    """Add each row's percentage of the column total.

    The total is a separate aggregate, summed in every task before it is gathered, so the report may
    have any number of rows.
    """
    total = report.agg(F.sum(value)).scalar()
    return report.withColumn(name, F.try_divide(F.col(value) * F.lit(100.0), total))


def type_share(obs: DataFrame) -> DataFrame:
    """Each animal type's row count and percentage of all rows."""
    return with_share(count_by_type(obs))


def severity_share(obs: DataFrame, contiguous: bool = False) -> DataFrame:
    """Each severity band's row count and percentage of all rows."""
    return with_share(count_by_severity(obs, contiguous))


def quadrant_share(obs: DataFrame) -> DataFrame:
    """Each quadrant's row count and percentage of all rows."""
    return with_share(count_by_quadrant(obs))


def classify_sightings(obs: DataFrame) -> DataFrame:
    """Label every observation with its quadrant and both severity bands."""
    return obs.select(
        "id",
        "latitude",
        "longitude",
        "injuryIndex",
        quadrant().alias("quadrant"),
        severity().alias("severityCategory"),
        severity(contiguous=True).alias("severityContiguous"),
    )


def type_quadrant_severity_summary(obs: DataFrame) -> DataFrame:
    """Row count and score sum per (type, quadrant, severity band).

    This small cube is the shared basis of the lake reports: counts per type, per
    quadrant and per band, and sums per type, all roll up from it, so a report run can
    scan the lake once.
    """
    return obs.groupBy(
        "animalType", quadrant().alias("quadrant"), severity().alias("severityCategory")
    ).agg(F.count(F.lit(1)).alias("count"), F.sum("injuryIndex").alias("totalInjuryIndex"))


def high_severity_by_type(obs: DataFrame) -> DataFrame:
    """Row count, alerting rows and alert rate per animal type."""
    report = obs.groupBy("animalType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_alert()).alias("alerts"),
    )
    return report.withColumn("alert_rate", F.try_divide(F.col("alerts").cast("double"), F.col("rows")))


def alert_rate_by_quadrant(obs: DataFrame) -> DataFrame:
    """Row count, alerting rows and alert rate per quadrant."""
    report = obs.groupBy(quadrant().alias("quadrant")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_alert()).alias("alerts"),
    )
    return report.withColumn("alert_rate", F.try_divide(F.col("alerts").cast("double"), F.col("rows")))
