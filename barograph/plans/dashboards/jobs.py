"""Jobs that compute current and per-view dashboard panels and prepare series for charts."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analytics import charts, views
from barograph.functions.numbers import nan_to_null
from barograph.operators.alerts import detect_advisories
from barograph.operators.joins import filter_by_cities
from barograph.operators.latest import (
    condition_banner,
    last_condition_per_city,
    latest_per_city,
)
from barograph.schemas import DASHBOARD_VIEW
from barograph.sources.tables import Tables
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import job_folder


def archive_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the advisories triggered by each watchlist city's latest archived reading.

    A dashboard can show these until the live view receives its first messages.
    """
    tables = Tables(spark, data_dir)
    return detect_advisories(
        filter_by_cities(latest_per_city(tables.readings()), tables.watchlist())
    )


def archive_condition_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the condition banner for watchlist cities using only the archive."""
    tables = Tables(spark, data_dir)
    latest_conditions = last_condition_per_city(tables.readings())
    return condition_banner(filter_by_cities(latest_conditions, tables.watchlist()))


def view_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each view's latest-readings panel as of the time it was opened."""
    tables = Tables(spark, data_dir)
    return views.snapshots(tables.dashboard_views(), tables.readings())


def view_condition_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing condition for each view's cities as of the time it was opened."""
    tables = Tables(spark, data_dir)
    return views.condition_banners(tables.dashboard_views(), tables.readings())


def view_history_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each view's metric over its range and cities, writing invalid views to a report."""
    tables = Tables(spark, data_dir)
    path = f"{job_folder(spark, output_dir)}/unanswerable_views"
    report = VersionedTable(spark, path, f"{DASHBOARD_VIEW}, problem string")
    report.replace(views.unanswerable_views(tables.dashboard_views()))
    return views.history_summaries(tables.dashboard_views(), tables.readings())


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's series to a common hourly grid for point-by-point comparison."""
    return charts.resample(Tables(spark, data_dir).readings())


def downsample_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most four points per six hours, preserving its peaks."""
    return charts.downsample(Tables(spark, data_dir).readings())


def sample_history(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 200 weighted readings per city, so that high-volume cities do not dominate."""
    temperatures = (
        Tables(spark, data_dir)
        .readings()
        .select("reading_id", "location", "timestamp", "temperature_c")
        .withColumn("temperature_c", nan_to_null("temperature_c"))
    )
    return charts.sample_per_city(temperatures, seed=seed)


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each city's temperature with a half-life of one hour, for trend lines."""
    return charts.temperature_trend(Tables(spark, data_dir).readings())
