"""Daily summaries, rankings and weather condition history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barograph.analytics import conditions, summaries
from barograph.plans.timeline import NOW
from barograph.sources.tables import Tables


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city's weather per local calendar day."""
    tables = Tables(spark, data_dir)
    return summaries.local_day_summary(tables.readings(), tables.cities())


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily weather and alert volume at city, province and overall level."""
    tables = Tables(spark, data_dir)
    return summaries.regional_rollup(tables.readings(), tables.cities())


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest, coldest, windiest and lowest-pressure cities."""
    return summaries.daily_extremes(Tables(spark, data_dir).readings())


def heat_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's daily heat index and how often it exceeds the advisory threshold."""
    return summaries.daily_heat_index(Tables(spark, data_dir).readings())


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per city and metric, for setting city-specific thresholds."""
    return summaries.metric_quantiles(Tables(spark, data_dir).readings())


def condition_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each condition text in the archive to its class and icon, and count its occurrences."""
    return conditions.condition_catalogue(Tables(spark, data_dir).readings())


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's readings into weather spells, such as periods of continuous rain."""
    return conditions.sessionize_weather(Tables(spark, data_dir).readings())


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly transition probabilities between weather classes for each city."""
    return conditions.class_transitions(Tables(spark, data_dir).readings())


def prevailing_condition_timeline(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Recompute the watchlist's condition banner for every hour of the last 30 days."""
    tables = Tables(spark, data_dir)
    return conditions.banner_timeline(tables.readings(), tables.watchlist(), now)
