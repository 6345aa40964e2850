"""Jobs over the archived lake of a data folder, one function per report.

Each function takes a SparkSession and the folder holding the tables and returns the
report as a DataFrame. All of them read the whole lake, repeats included: the lake is
the record of what was archived, and every archived row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.operators import clusters, forecast, geo, incidents, nearby, reports, stats, temporal
from fieldwatch.sources.tables import read_lake_table


def lake(spark: SparkSession, root: str) -> DataFrame:
    """The six observation fields of every lake row."""
    return read_lake_table(spark, root).select(
        "id", "timestamp", "latitude", "longitude", "injuryIndex", "animalType"
    )


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Archived sightings per animal type."""
    return reports.count_by_type(lake(spark, root))


def avg_injury_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean injury score per animal type, highest first."""
    return reports.avg_injury_by_type(lake(spark, root))


def avg_injury_labels(spark: SparkSession, root: str) -> DataFrame:
    """Mean injury score per type with a two-decimal chart label."""
    return reports.avg_injury_labels(lake(spark, root))


def count_by_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Archived sightings per hemisphere quadrant, largest first."""
    return reports.count_by_quadrant(lake(spark, root))


def total_injury_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Sum of injury scores per animal type."""
    return reports.total_injury_by_type(lake(spark, root))


def top_three_types_by_total_injury(spark: SparkSession, root: str) -> DataFrame:
    """The three animal types with the largest total injury score."""
    return reports.top_types(lake(spark, root), 3)


def top_three_types_ascending(spark: SparkSession, root: str) -> DataFrame:
    """The same three types, re-ordered smallest total first for a bar chart."""
    return reports.top_types(lake(spark, root), 3, ascending=True)


def density_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per exact position and animal type, largest first."""
    return reports.density(lake(spark, root))


def count_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per severity band, with the original band rule."""
    return reports.count_by_severity(lake(spark, root))


def count_by_severity_contiguous(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per severity band, with the gap between 50 and 51 closed."""
    return reports.count_by_severity(lake(spark, root), contiguous=True)


def type_share(spark: SparkSession, root: str) -> DataFrame:
    """Each animal type's count and percentage of all sightings."""
    return reports.type_share(lake(spark, root))


def severity_share(spark: SparkSession, root: str) -> DataFrame:
    """Each severity band's count and percentage of all sightings."""
    return reports.severity_share(lake(spark, root))


def quadrant_share(spark: SparkSession, root: str) -> DataFrame:
    """Each quadrant's count and percentage of all sightings."""
    return reports.quadrant_share(lake(spark, root))


def sightings_classified(spark: SparkSession, root: str) -> DataFrame:
    """Every sighting with its quadrant and both severity bands."""
    return reports.classify_sightings(lake(spark, root))


def type_quadrant_severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and score sum per type, quadrant and severity band."""
    return reports.type_quadrant_severity_summary(lake(spark, root))


def high_severity_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Number and rate of alerting sightings per animal type."""
    return reports.high_severity_by_type(lake(spark, root))


def alert_rate_by_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Share of alerting sightings per quadrant."""
    return reports.alert_rate_by_quadrant(lake(spark, root))


def count_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per UTC hour of day."""
    return temporal.count_by_hour(lake(spark, root))


def count_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per ISO day of week."""
    return temporal.count_by_weekday(lake(spark, root))


def count_by_day_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per UTC date and hour."""
    return temporal.count_by_day_hour(lake(spark, root))


def count_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per northern meteorological season."""
    return temporal.count_by_season(lake(spark, root))


def injury_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum injury score per season."""
    return temporal.injury_by_season(lake(spark, root))


def count_by_type_season(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per animal type and season."""
    return temporal.count_by_type_season(lake(spark, root))


def daily_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per UTC date and animal type."""
    return temporal.daily_counts_by_type(lake(spark, root))


def alerts_per_day_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Alerting sightings and their highest score per UTC date and type."""
    return temporal.alerts_per_day_by_type(lake(spark, root))


def time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest event timestamp and row count of the lake."""
    return temporal.time_bounds(lake(spark, root))


def count_by_grid(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per 10-degree square."""
    return geo.count_by_grid(lake(spark, root))


def location_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean injury score per exact position."""
    return geo.location_summary(lake(spark, root))


def grid_hotspots_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest 10-degree squares and their share of all sightings."""
    return geo.grid_hotspots(lake(spark, root), 10)


def median_injury_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact median injury score per animal type (distributed selection)."""
    return stats.exact_median(lake(spark, root), ["animalType"], "injuryIndex", "medianInjuryIndex")


def approx_median_injury_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median injury score per type, rank error at most 0.01 % of rows."""
    return stats.approx_median(lake(spark, root), ["animalType"], "injuryIndex", "medianInjuryIndex")


def injury_deciles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of the injury score per animal type."""
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return stats.approx_quantiles(lake(spark, root), ["animalType"], "injuryIndex", deciles)


def approx_distinct_positions_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct positions and exact row count per animal type."""
    obs = lake(spark, root)
    return stats.approx_distinct(
        obs,
        ["animalType"],
        [reports.normalize_zero("latitude").alias("lat"), reports.normalize_zero("longitude").alias("lon")],
        "positions",
    )


def correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between each pair of latitude, longitude and injury score."""
    return stats.correlations(lake(spark, root), ["latitude", "longitude", "injuryIndex"])



def density_hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of dense one-degree squares, for rescue planning."""
    return clusters.hotspot_clusters(lake(spark, root))


def hotspot_members(spark: SparkSession, root: str) -> DataFrame:
    """The one-degree squares of every hotspot, for maps."""
    return clusters.hotspot_members(lake(spark, root))


def injury_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trend forecast of sightings and injury scores per type and quadrant."""
    return forecast.trend_forecast(lake(spark, root))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the same position and type with at most an hour between them, as incidents."""
    return incidents.alert_incidents(lake(spark, root))


def alert_earlier_sightings(spark: SparkSession, root: str) -> DataFrame:
    """For each alert, how often and when such an animal was seen nearby in the week before."""
    return nearby.alert_earlier_sightings(lake(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the trend forecast and of repeating the week before, per animal type, on past weeks."""
    return forecast.forecast_backtest(lake(spark, root))
