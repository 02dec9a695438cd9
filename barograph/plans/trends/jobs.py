"""Trend analysis jobs: changes over time and patterns across nearby cities."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analytics import changes, neighbours
from barograph.analytics.storms import find_storm_systems
from barograph.sources.tables import Tables


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's three-hour pressure change, an early indicator of storms."""
    return changes.pressure_changes(Tables(spark, data_dir).readings())


def rolling_temperature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature z-scores against each city's previous 24 hours."""
    return changes.temperature_z_scores(Tables(spark, data_dir).readings())


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with nearby cities to detect faulty feeds."""
    tables = Tables(spark, data_dir)
    return neighbours.neighbour_differences(tables.readings(), tables.cities())


def city_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature correlations between cities in the same province."""
    tables = Tables(spark, data_dir)
    return neighbours.province_correlations(tables.readings(), tables.cities())


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster storm warnings adjacent in space and time, and report each system's extent."""
    tables = Tables(spark, data_dir)
    return find_storm_systems(tables.readings(), tables.cities())
