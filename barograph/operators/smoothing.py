"""Exponential smoothing of irregular time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
)

from barograph.functions.times import elapsed, floor_time
from barograph.operators.slices import SLICE_COLUMN, slice_series

# Weights double every half-life, so they reset in each block to avoid overflowing a double.
_HALF_LIVES_PER_BLOCK = 256
_LEVELS = (
    f"array<struct<{SLICE_COLUMN} int, _block timestamp, "
    "first_level double, last_at timestamp, last_level double>>"
)


def smooth_exponentially(
    df: DataFrame, keys: Sequence[str], value_col: str, half_life: timedelta
) -> DataFrame:
    """Return the mean ``value`` and its ``smoothed`` level per series and ``timestamp``.

    The smoothing factor at each point is ``1 - 0.5 ** (elapsed time / half_life)``. The recurrence
    unrolls to a cumulative sum with growing weights, computed independently for each segment
    (slice and block) of a series. Only a segment's initial level depends on earlier segments, and
    it is propagated using one row per segment. ``keys`` must not be null.
    """
    segment_keys = [*keys, SLICE_COLUMN, "_block"]
    points = (
        slice_series(df, keys, ["timestamp"])
        .rows.fillna({SLICE_COLUMN: 0})
        .groupBy(*keys, SLICE_COLUMN, "timestamp")
        .agg(avg(value_col).alias("value"))
        .withColumn(
            "_block", floor_time("timestamp", half_life * _HALF_LIVES_PER_BLOCK)
        )
        .withColumn("_weight", F.pow(2.0, elapsed("_block", "timestamp", half_life)))
    )
    window = Window.partitionBy(*segment_keys).orderBy("timestamp")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight_delta = col("_weight") - lag("_weight").over(window)
    points = points.withColumn("_pull", col("value") * weight_delta).withColumns(
        {
            "_from_rest": coalesce(F.sum("_pull").over(cumulative_window), lit(0.0))
            / col("_weight"),
            "_first_share": first("_weight").over(cumulative_window) / col("_weight"),
        }
    )
    smoothed = col("_from_rest") + col("_first_share") * col("first_level")
    return points.join(
        _first_levels(points, keys, half_life), segment_keys, "left"
    ).select(*keys, "timestamp", "value", smoothed.alias("smoothed"))


def _first_levels(
    points: DataFrame, keys: Sequence[str], half_life: timedelta
) -> DataFrame:
    """Compute the smoothed level at the first point of each segment."""
    segments = points.groupBy(*keys, SLICE_COLUMN, "_block").agg(
        struct(
            F.min("timestamp").alias("first_at"),
            min_by("value", "timestamp").alias("first_value"),
            F.max("timestamp").alias("last_at"),
            max_by("_from_rest", "timestamp").alias("from_rest"),
            F.min("_first_share").alias("first_share"),
            SLICE_COLUMN,
            "_block",
        ).alias("piece")
    )

    def append_level(levels: Column, segment: Column) -> Column:
        previous = try_element_at(levels, lit(-1))
        decay = F.pow(0.5, elapsed(previous["last_at"], segment["first_at"], half_life))
        weighted_avg = (
            decay * previous["last_level"] + (1 - decay) * segment["first_value"]
        )
        first_level = coalesce(weighted_avg, segment["first_value"])
        level = struct(
            segment[SLICE_COLUMN].alias(SLICE_COLUMN),
            segment["_block"].alias("_block"),
            first_level.alias("first_level"),
            segment["last_at"].alias("last_at"),
            (segment["from_rest"] + segment["first_share"] * first_level).alias(
                "last_level"
            ),
        )
        return array_append(levels, level)

    segment_levels = aggregate(
        sort_array(collect_list("piece")), array().cast(_LEVELS), append_level
    )
    return (
        segments.groupBy(*keys)
        .agg(segment_levels.alias("levels"))
        .select(*keys, inline("levels"))
        .drop("last_at", "last_level")
    )
