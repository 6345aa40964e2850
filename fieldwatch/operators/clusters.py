"""Spatial hotspots: dense grid cells joined into connected clusters.

1. Positions are binned into ``cell``-degree squares and counted (a partial
   aggregate, so one busy camera costs one row per task).
2. A square is *dense* when it holds at least ``min_count`` sightings and at least
   ``factor`` times the mean count of occupied squares.
3. Dense squares that touch (including diagonally) form one hotspot. Components are
   found by label propagation: every square takes the smallest label among itself and
   its eight neighbours until no label changes. Each round is a join and an aggregate
   over the dense squares only, whose number is bounded by the grid (64,800 one-degree
   squares on the globe, plus any out-of-range ones), and the label table is
   checkpointed between rounds to keep the plan short.
4. Hotspots are summarised from the squares' sums: sightings, centre of mass,
   bounding box, mean injury score and share of all sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.classify import grid_cell
from fieldwatch.session import checkpoint_root


def cell_counts(obs: DataFrame, cell: float) -> DataFrame:
    """Sightings and coordinate / score sums per grid square."""
    return obs.groupBy(
        grid_cell("latitude", cell).alias("lat_cell"), grid_cell("longitude", cell).alias("lon_cell")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("latitude").alias("sum_lat"),
        F.sum("longitude").alias("sum_lon"),
        F.sum("injuryIndex").alias("sum_injury"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
    )


def dense_cells(cells: DataFrame, min_count: int, factor: float) -> DataFrame:
    """Squares holding at least ``min_count`` and ``factor`` x the mean occupancy.

    The mean is one scalar from a global aggregate, compared as a literal, so the
    filter runs in every task instead of gathering the squares into one.
    """
    mean = cells.agg(F.avg("n")).first()[0] or 0.0
    return cells.where((F.col("n") >= min_count) & (F.col("n") >= F.lit(float(mean) * float(factor))))


def connected_labels(dense: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(lat_cell, lon_cell, label): the smallest cell key of each 8-connected component.

    Each round takes the smallest label among a square and its eight neighbours, then
    jumps: a square whose label names another square takes that square's label too.
    The jump halves the distance to the component's smallest key, so long chains of
    squares settle in a number of rounds logarithmic in their length.
    """
    checkpoint_root(dense.sparkSession)
    key = F.col("lat_cell").cast("long") * F.lit(1 << 32) + (F.col("lon_cell").cast("long") + F.lit(1 << 31))
    cells = dense.select("lat_cell", "lon_cell").checkpoint(eager=True)
    labels = cells.withColumn("label", key).checkpoint(eager=True)
    offsets = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    for _ in range(max_rounds):
        spread = labels.select(F.explode(offsets).alias("o"), "lat_cell", "lon_cell", "label").select(
            (F.col("lat_cell") + F.col("o.da")).alias("lat_cell"),
            (F.col("lon_cell") + F.col("o.db")).alias("lon_cell"),
            "label",
        )
        nearest = spread.join(cells, ["lat_cell", "lon_cell"], "left_semi").groupBy("lat_cell", "lon_cell").agg(
            F.min("label").alias("label")
        )
        by_key = nearest.select(key.alias("_key"), F.col("label").alias("_via"))
        jumped = nearest.join(by_key, F.col("label") == F.col("_key"), "left").select(
            "lat_cell", "lon_cell", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label")
        )
        proposed = jumped.checkpoint(eager=True)
        changed = proposed.join(labels.withColumnRenamed("label", "_old"), ["lat_cell", "lon_cell"]).where(
            F.col("label") < F.col("_old")
        )
        if changed.isEmpty():
            return proposed
        labels = proposed
    raise RuntimeError("hotspot labels did not converge")


def hotspot_members(obs: DataFrame, cell: float = 1.0, min_count: int = 5, factor: float = 2.0) -> DataFrame:
    """The grid squares of every hotspot, for maps.

    Columns: cluster (numbered as ``hotspot_clusters`` numbers them), lat_cell,
    lon_cell, the square's south-west corner in degrees, and its sightings.
    """
    cells = cell_counts(obs, cell).cache()
    labels = connected_labels(dense_cells(cells, min_count, factor))
    members = labels.join(cells, ["lat_cell", "lon_cell"])
    sizes = members.groupBy("label").agg(F.sum("n").alias("_size"))
    order = Window.orderBy(F.col("_size").desc(), F.col("label").asc())
    numbered = sizes.withColumn("cluster", F.row_number().over(order).cast("int"))
    return (
        members.join(numbered, "label")
        .select(
            "cluster",
            "lat_cell",
            "lon_cell",
            (F.col("lat_cell") * F.lit(float(cell))).alias("south"),
            (F.col("lon_cell") * F.lit(float(cell))).alias("west"),
            F.col("n").alias("sightings"),
        )
        .orderBy("cluster", "lat_cell", "lon_cell")
    )


def hotspot_clusters(obs: DataFrame, cell: float = 1.0, min_count: int = 5, factor: float = 2.0) -> DataFrame:
    """One row per hotspot, largest first, with its squares, size, centre and extent."""
    cells = cell_counts(obs, cell).cache()
    total = cells.agg(F.sum("n")).first()[0] or 0
    dense = dense_cells(cells, min_count, factor)
    labels = connected_labels(dense)
    members = labels.join(cells, ["lat_cell", "lon_cell"])
    clusters = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("n").alias("sightings"),
        (F.sum("sum_lat") / F.sum("n")).alias("center_latitude"),
        (F.sum("sum_lon") / F.sum("n")).alias("center_longitude"),
        F.min("min_lat").alias("min_latitude"),
        F.max("max_lat").alias("max_latitude"),
        F.min("min_lon").alias("min_longitude"),
        F.max("max_lon").alias("max_longitude"),
        (F.sum("sum_injury") / F.sum("n")).alias("avgInjuryIndex"),
    )
    ranked = clusters.withColumn(
        "cluster", F.row_number().over(Window.orderBy(F.col("sightings").desc(), F.col("label").asc())).cast("int")
    ).withColumn("percent", F.try_divide(F.col("sightings") * F.lit(100.0), F.lit(float(total))))
    return ranked.select(
        "cluster", "cells", "sightings", "percent", "center_latitude", "center_longitude",
        "min_latitude", "max_latitude", "min_longitude", "max_longitude", "avgInjuryIndex",
    ).orderBy("cluster")

