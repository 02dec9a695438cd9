"""Temperature comparisons between neighbouring cities."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    least,
    lit,
    median,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from barograph.analytics.summaries import hourly_temperatures
from barograph.functions import geo
from barograph.operators.joins import null_safe_join

NEIGHBOUR_RADIUS_KM = 100.0

# Larger regions replicate fewer cities across boundaries but produce more candidate pairs per city.
_CELLS_PER_REGION_SIDE = 8

# Means with a smaller range differ only by rounding error, so their correlation is undefined.
_MIN_SPAN = 1e-9


def assign_grid_cells(cities: DataFrame, cell_size_km: float) -> DataFrame:
    """Return the ``point`` and grid cell (``box``) of each city with valid coordinates."""
    city_points = cities.filter(geo.has_coordinates()).select(
        "location", geo.point().alias("point")
    )
    return city_points.withColumn("box", geo.box(col("point"), cell_size_km))


def find_adjacent_cells(points: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Pair each occupied cell (``box``) with every occupied ``other_box`` at the given offsets."""
    occupied_cells = points.select("box").distinct()
    return (
        occupied_cells.withColumn("step", explode(lit(list(offsets))))
        .select("box", (col("box") + col("step")).alias("other_box"))
        .join(
            occupied_cells.withColumnRenamed("box", "other_box"),
            "other_box",
            "left_semi",
        )
    )


def neighbour_differences(
    readings: DataFrame,
    cities: DataFrame,
    distance_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compute the difference between each city's hourly temperature and its neighbours' median.

    The spatial self-join is partitioned by region and hour, and the medians reuse that
    partitioning without another shuffle. Regions are much wider than the search radius, so most
    hourly means go only to their home region. The rest are also replicated to each region where
    their city has a neighbour. Replicas contribute to that neighbour's median but get no matches
    of their own.
    """
    cell_size_km = geo.chord_km(distance_km)
    region_size_km = _CELLS_PER_REGION_SIDE * cell_size_km
    city_regions = _replicate_to_regions(
        assign_grid_cells(cities, cell_size_km), region_size_km, distance_km
    )
    join_columns = ("hour_start", "region", "x", "y", "z")
    hourly_means = (
        hourly_temperatures(readings)
        # The region mapping grows with the number of cities, so avoid broadcasting it.
        .join(
            city_regions.select("location", "point.*", "region").hint("merge"),
            "location",
        )
        # The self-join would filter nulls on one side only. Identical sides reuse one shuffle.
        .filter(reduce(and_, (col(name).isNotNull() for name in join_columns)))
        # Set the partition count, or Spark would size tasks by input and ignore the join fan-out.
        .repartition(
            _get_shuffle_partitions(readings.sparkSession), "hour_start", "region"
        )
    )
    own_point, other_point = (
        struct(f"{side}.x", f"{side}.y", f"{side}.z") for side in ("own", "other")
    )
    is_home_region = col("own.region") == geo.box(own_point, region_size_km)
    is_neighbour = (
        (col("own.hour_start") == col("other.hour_start"))
        & (col("own.region") == col("other.region"))
        & geo.is_within(own_point, other_point, distance_km)
        & (col("own.location") != col("other.location"))
    )
    return (
        hourly_means.alias("own")
        .join(hourly_means.alias("other"), is_neighbour & is_home_region, "left")
        .groupBy(
            "own.hour_start",
            "own.region",
            geo.box(own_point, cell_size_km),
            "own.location",
        )
        .agg(
            F.max("own.avg_temp").alias("avg_temp"),
            count("other.avg_temp").alias("neighbours"),
            median("other.avg_temp").alias("neighbour_median"),
        )
        .filter(col("neighbours") >= max(min_neighbours, 1))
        .select("location", "hour_start", "avg_temp", "neighbours", "neighbour_median")
        .withColumn("difference", col("avg_temp") - col("neighbour_median"))
    )


def _replicate_to_regions(
    city_points: DataFrame, region_size_km: float, distance_km: float
) -> DataFrame:
    """Replicate each city to every ``region`` that contains it or one of its neighbours."""
    candidates = city_points.select(
        col("box").alias("other_box"),
        col("point").alias("other_point"),
        geo.box(col("point"), region_size_km).alias("region"),
    )
    city_regions = (
        null_safe_join(
            city_points,
            find_adjacent_cells(city_points, geo.neighbour_cell_offsets(1)),
            ["box"],
        )
        .join(candidates, "other_box")
        .filter(geo.is_within(col("point"), col("other_point"), distance_km))
        .select("location", "region")
        .distinct()
    )
    return city_points.join(city_regions, "location")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def province_correlations(
    readings: DataFrame, cities: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly temperatures for each city pair in a province.

    The output is inherently quadratic, with one row per pair. The join runs on hourly means,
    partitioned by province and hour, and per-pair moments are partially aggregated before the
    next shuffle.
    """
    provinces = cities.filter(col("province").isNotNull()).select(
        "location", "province"
    )
    hourly_means = hourly_temperatures(readings).join(provinces, "location")
    left, right = (
        hourly_means.withColumnsRenamed(
            {"location": f"location_{side}", "avg_temp": side}
        )
        for side in ("a", "b")
    )
    both_vary = least(F.max("a") - F.min("a"), F.max("b") - F.min("b")) >= _MIN_SPAN
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        left.join(right, ["province", "hour_start"])
        .filter(col("location_a") < col("location_b"))
        .groupBy("location_a", "location_b", "province")
        .agg(
            count("*").alias("shared_hours"),
            when(both_vary, pearson).alias("correlation"),
            avg(col("a") - col("b")).alias("mean_difference"),
        )
        .filter(col("shared_hours") >= min_hours)
    )
