"""Spatiotemporal clustering of storm warnings into storm systems."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    sequence,
    struct,
    when,
)

from barograph.analytics.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    find_adjacent_cells,
    assign_grid_cells,
)
from barograph.functions import geo
from barograph.functions.advisories import STORM_LIMIT
from barograph.functions.times import HOUR, period_index, period_start
from barograph.operators.components import connected_components
from barograph.operators.joins import null_safe_join
from barograph.sources.workspace import materialize


def find_storm_systems(
    readings: DataFrame, cities: DataFrame, distance_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster storm warnings into systems and return the extent of each.

    A storm cell is a (city, hour) pair with a storm warning. Storm cells are adjacent if they are
    at most one hour and ``distance_km`` apart, and each connected component is a storm system.

    The grid is sized so that all cities in a grid cell are within ``distance_km`` of each other.
    A run of consecutive storm hours in one grid cell is therefore already connected and collapses
    to a single graph node, however many cities and hours it covers.
    """
    city_points = assign_grid_cells(cities, geo.chord_km(distance_km) / math.sqrt(3))
    storm_cells = (
        readings.filter(col("pressure_mb") < STORM_LIMIT)
        .groupBy("location", period_index("timestamp", HOUR).alias("hour"))
        .agg(F.min("pressure_mb").alias("pressure"))
        .join(city_points, "location")
    )
    storm_cells = materialize(
        null_safe_join(
            storm_cells, _sessionize_storm_cells(storm_cells), ["box", "hour"]
        )
    )
    systems = connected_components(
        storm_cells, _build_adjacency_edges(storm_cells, distance_km)
    )
    first_cell = F.min(struct("hour", "location"))
    return (
        systems.groupBy("component")
        .agg(
            period_start(first_cell["hour"], HOUR).alias("first_hour"),
            first_cell["location"].alias("first_location"),
            period_start(F.max("hour"), HOUR).alias("last_hour"),
            count("*").alias("cells"),
            count_distinct("location").alias("locations"),
            F.min("pressure").alias("min_pressure"),
        )
        .drop("component")
    )


def _sessionize_storm_cells(storm_cells: DataFrame) -> DataFrame:
    """Assign each grid cell and storm hour a ``node`` ID: the cell and its run's first hour."""
    grid_cell_window = Window.partitionBy("box").orderBy("hour")
    is_run_start = ~lag("hour").over(grid_cell_window).eqNullSafe(col("hour") - 1)
    return (
        storm_cells.select("box", "hour")
        .distinct()
        .withColumn("opened", when(is_run_start, col("hour")))
        .withColumn("opened", F.max("opened").over(grid_cell_window))
        .select("box", "hour", struct("box", "opened").alias("node"))
    )


def _build_adjacency_edges(storm_cells: DataFrame, distance_km: float) -> DataFrame:
    """Build edges between adjacent nodes in different grid cells.

    A semi join checks whether a nearby grid cell has any adjacent storm cell, which avoids
    materializing city pairs.
    """
    forward_offsets = [offset for offset in geo.neighbour_cell_offsets(2) if offset > 0]
    candidates = null_safe_join(
        storm_cells, find_adjacent_cells(storm_cells, forward_offsets), ["box"]
    ).select(
        col("node").alias("source"),
        col("point").alias("own_point"),
        "other_box",
        explode(sequence(col("hour") - 1, col("hour") + 1)).alias("other_hour"),
    )
    is_adjacent = (
        (col("other_box") == col("box"))
        & (col("other_hour") == col("hour"))
        & geo.is_within(col("own_point"), col("point"), distance_km)
    )
    matched = candidates.join(
        storm_cells.select("box", "hour", "point"), is_adjacent, "left_semi"
    )
    targets = storm_cells.select(
        col("box").alias("other_box"),
        col("hour").alias("other_hour"),
        col("node").alias("target"),
    )
    return null_safe_join(matched, targets.distinct(), ["other_box", "other_hour"])
