"""Spatial reports: grid squares, exact positions and hotspot ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.classify import grid_cell
from fieldwatch.operators.reports import with_share
from fieldwatch.operators.stats import weighted_correlations


def count_by_grid(obs: DataFrame, cell: float = 10.0) -> DataFrame:
    """Rows per ``cell``-degree square: floor(lat / cell), floor(lon / cell).

    Out-of-range positions fall in cells outside the usual range and are kept.
    """
    return obs.groupBy(
        grid_cell("latitude", cell).alias("lat_cell"), grid_cell("longitude", cell).alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("count"))


def location_summary(obs: DataFrame) -> DataFrame:
    """Row count and mean injury score per exact position.

    A fixed camera may report a large share of all rows from one position; the
    partial aggregate folds its rows inside each task before the shuffle.
    """
    return obs.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("count"), F.avg("injuryIndex").alias("avgInjuryIndex")
    )


def grid_hotspots(obs: DataFrame, k: int = 10, cell: float = 10.0) -> DataFrame:
    """The ``k`` grid squares with the most rows, ranked, with their share of all rows.

    All squares are counted for the share; only the ``k`` chosen ones are gathered to be ranked.
    """
    grid = count_by_grid(obs, cell)
    order = F.col("count").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()
    top = with_share(grid).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "lat_cell", "lon_cell", "count", "percent").orderBy("rank")


def position_summary(obs: DataFrame) -> DataFrame:
    """Counts and scores by exact position, from which every report on places can be made."""
    score = F.col("injuryIndex")
    return obs.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("count"), F.avg(score).alias("avgInjuryIndex"), F.var_pop(score).alias("variance")
    )


def reports_by_place(places: DataFrame) -> dict[str, DataFrame]:
    """Three reports from a ``position_summary``, by name."""
    cells = [grid_cell("latitude").alias("lat_cell"), grid_cell("longitude").alias("lon_cell")]
    return {
        "incidentsByGeoArea": places.groupBy(*cells).agg(F.sum("count").alias("count")),
        "locationData": places.select("latitude", "longitude", "count", "avgInjuryIndex"),
        "correlations": weighted_correlations(
            places.where("avgInjuryIndex is not null"), "count", ["latitude", "longitude", "avgInjuryIndex"], {"avgInjuryIndex": "variance"}
        ).replace("avgInjuryIndex", "injuryIndex", ["column_a", "column_b"]),
    }
