"""Multivariate outlier scores for readings, relative to each city's metric distribution."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, when

from barograph.functions.numbers import is_finite
from barograph.models.covariance import covariance_aggregates, covariance_entry, sweep
from barograph.operators.joins import null_safe_join
from barograph.operators.projection import drop_missing_locations
from barograph.schemas import METRICS

# A correlation determinant below this value means the metrics are collinear.
_SINGULARITY_TOLERANCE = 1e-9


def fit_metric_profiles(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute each city's means and inverse covariance. ``is_sound`` flags a valid inverse."""
    min_range = least(*(F.max(metric) - F.min(metric) for metric in METRICS))
    moments = (
        _filter_complete_readings(readings)
        .groupBy("location")
        .agg(
            count("*").alias("reading_count"),
            (min_range > 0).alias("all_vary"),
            *(avg(metric).alias(f"mean_{metric}") for metric in METRICS),
            *covariance_aggregates(METRICS),
        )
        .filter(col("reading_count") >= min_readings)
    )
    is_invertible = col("all_vary") & (col("independence") >= _SINGULARITY_TOLERANCE)
    return sweep(moments, METRICS, pivots=METRICS).withColumn("is_sound", is_invertible)


def score_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each complete reading's squared Mahalanobis distance from its city's profile.

    Cities without a profile are dropped. Scores are null if the covariance matrix is singular.
    """
    centered = {metric: col(metric) - col(f"mean_{metric}") for metric in METRICS}
    squared_distance = sum(
        -covariance_entry(x, y) * centered[x] * centered[y] * (1 if x == y else 2)
        for x, y in combinations_with_replacement(METRICS, 2)
    )
    bessel_correction = 1 - 1 / col("reading_count")
    return null_safe_join(
        _filter_complete_readings(readings), profiles, ["location"]
    ).select(
        "reading_id",
        "location",
        "timestamp",
        when(col("is_sound"), squared_distance * bessel_correction).alias("score"),
    )


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    return drop_missing_locations(readings).filter(is_finite(*METRICS))
