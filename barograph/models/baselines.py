"""Sigma-clipped baseline mean and standard deviation per city and metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, when

from barograph.functions.numbers import is_finite
from barograph.operators.joins import null_safe_join
from barograph.operators.projection import (
    drop_missing_locations,
    unpivot_metrics,
    union_by_name,
)
from barograph.sources.workspace import Scratch, materialize

_KEYS = ("location", "metric")


def fit_baselines(
    readings: DataFrame,
    num_stddevs: float = 3.0,
    max_iterations: int = 10,
    min_values: int = 10,
) -> DataFrame:
    """Fit the mean and standard deviation, iteratively removing outliers beyond ``num_stddevs``.

    The readings are scanned once and aggregated into counts per distinct value. A group's inliers
    always form a contiguous range, so each iteration only narrows one range per group and skips
    groups that have converged. ``rounds`` counts the iterations that removed outliers.
    """
    values = unpivot_metrics(drop_missing_locations(readings), ["location"]).filter(
        is_finite("value")
    )
    with Scratch(readings.sparkSession) as scratch:
        counts = scratch.materialize(values.groupBy(*_KEYS, "value").count())
        return materialize(
            _fit_sigma_clipped(counts, num_stddevs, max_iterations, min_values, scratch)
        )


def _fit_sigma_clipped(
    counts: DataFrame,
    num_stddevs: float,
    max_iterations: int,
    min_values: int,
    scratch: Scratch,
) -> DataFrame:
    ranges = (
        counts.groupBy(*_KEYS)
        .agg(
            F.sum("count").alias("value_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter(col("value_count") >= min_values)
    )
    mean = col("baseline_mean")
    max_deviation = col("baseline_stddev") * num_stddevs
    low = greatest("low", mean - max_deviation)
    high = least("high", mean + max_deviation)
    has_outliers = (low > col("low")) | (high < col("high"))

    # Compute moments about the point in the range closest to zero. This removes a common offset
    # (e.g. in pressures) and, unlike the previous mean, is not skewed by extreme outliers.
    shift = least(greatest("low", lit(0.0)), "high")
    in_range = col("value").between(col("low"), col("high"))
    moments = _weighted_moments(shift)

    results = []
    for iteration in range(max_iterations + 1):
        inliers = (
            null_safe_join(counts, ranges, _KEYS)
            .filter(in_range)
            .groupBy(*_KEYS, "value_count")
        )
        fitted = scratch.materialize(
            inliers.agg(*moments, lit(iteration).alias("rounds"))
        )
        ranges = fitted.filter(has_outliers).withColumns({"low": low, "high": high})
        if iteration == max_iterations or ranges.isEmpty():
            results.append(fitted)
            break
        results.append(fitted.filter(~has_outliers))
    return union_by_name(results).select(
        *_KEYS, "value_count", "kept", "rounds", "baseline_mean", "baseline_stddev"
    )


def _weighted_moments(shift: Column) -> list[Column]:
    """Return size, range, mean and sample standard deviation aggregates, weighted by ``count``."""
    weight = col("count")
    offset = col("value") - shift
    total_weight = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    sum_squares = greatest(
        F.sum(weight * offset * offset) - offset_sum * offset_sum / total_weight,
        lit(0.0),
    )
    low, high = F.min("value"), F.max("value")
    return [
        total_weight.alias("kept"),
        low.alias("low"),
        high.alias("high"),
        when(low < high, F.max(shift) + offset_sum / total_weight)
        .otherwise(low)
        .alias("baseline_mean"),
        when(low < high, sqrt(sum_squares / (total_weight - 1)))
        .otherwise(0.0)
        .alias("baseline_stddev"),
    ]
