"""Time series resampling, downsampling, sampling and smoothing for charts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    last,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barograph.functions.numbers import is_not_missing
from barograph.functions.times import (
    HOUR,
    elapsed,
    floor_time,
    period_index,
    period_start,
    shift_time,
)
from barograph.operators.projection import drop_missing_locations, replace_nan_metrics
from barograph.operators.smoothing import smooth_exponentially
from barograph.schemas import METRICS

# Fill gaps in chunks of this many grid points, so an outlier timestamp cannot create a huge array.
_GRID_CHUNK_SIZE = 256
# Pre-aggregate in batches of this many rows (about 25 MB), so a hot key need not fit in one task.
_BATCH_ROWS = 2**18


def resample(
    readings: DataFrame, step: timedelta = HOUR, bridge: timedelta = 3 * HOUR
) -> DataFrame:
    """Resample each city's metrics at every ``step`` boundary between their first and last point.

    ``method`` indicates whether a value was ``observed``, ``interpolated`` between points at most
    ``bridge`` apart, or falls in a ``gap``. Only the first and last point of a step can be adjacent
    to a grid time, so the rest are dropped before a city's series is shuffled to a single task.
    Each point then generates the grid times since the previous point.

    Pre-aggregation batches by row position, so a retried task must see its rows in the same order,
    as it does with file sources. Materialize the readings first if they come from a shuffle.
    """
    city_window = Window.partitionBy("location").orderBy("timestamp")
    timestamp_window = Window.partitionBy("location", "timestamp")
    means = {
        metric: try_divide(
            F.sum(metric).over(timestamp_window),
            F.sum(f"{metric}_count").over(timestamp_window),
        )
        for metric in METRICS
    }
    points = (
        _aggregate_boundary_points(
            replace_nan_metrics(drop_missing_locations(readings)), step
        )
        .repartition("location")
        .withColumns(means)
        .withColumn(
            "metrics",
            array(*(_with_previous_point(metric, city_window) for metric in METRICS)),
        )
        .withColumn("step", period_index("timestamp", step))
        .select("location", "timestamp", "step", inline("metrics"))
        .withColumn("from_step", coalesce(period_index("before_at", step) + 1, "step"))
        .filter(col("value").isNotNull() & (col("from_step") <= col("step")))
    )
    chunk_end = least(col("chunk") + (_GRID_CHUNK_SIZE - 1), "step")
    grid = (
        points.withColumn(
            "chunk", explode(sequence("from_step", "step", lit(_GRID_CHUNK_SIZE)))
        )
        .withColumn("index", explode(sequence("chunk", chunk_end)))
        .withColumn("grid_time", period_start(col("index"), step))
    )
    is_observed = col("grid_time") == col("timestamp")
    can_interpolate = col("timestamp") <= shift_time("before_at", bridge)
    fraction = elapsed("before_at", "grid_time") / elapsed("before_at", "timestamp")
    interpolated = col("before_value") + (col("value") - col("before_value")) * fraction
    return grid.filter(is_observed | col("before_at").isNotNull()).select(
        "location",
        "metric",
        "grid_time",
        when(is_observed, col("value"))
        .when(can_interpolate, interpolated)
        .alias("value"),
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("gap")
        .alias("method"),
    )


def _aggregate_boundary_points(readings: DataFrame, step: timedelta) -> DataFrame:
    """Sum and count each metric at its first and last non-null timestamps per city and step.

    Each batch of consecutive rows is aggregated independently, which spreads a skewed step or a
    heavily duplicated reading across tasks. A timestamp may therefore have several partial
    aggregates to merge. Values at the first and last timestamps of the whole step are preserved
    regardless of batch boundaries.
    """
    batch_id = floor(monotonically_increasing_id() / _BATCH_ROWS)
    keys = ["location", "step", "batch"]
    step_window = Window.partitionBy(*keys)
    timestamp_window = Window.partitionBy(*keys, "timestamp").orderBy("timestamp")
    totals = (
        readings.filter(col("timestamp").isNotNull())
        .withColumns({"step": period_index("timestamp", step), "batch": batch_id})
        # Both windows share one shuffle and one sort.
        .repartition(*keys)
        .withColumn("copy", row_number().over(timestamp_window))
        .withColumns(
            {
                f"{metric}_count": count(metric).over(timestamp_window)
                for metric in METRICS
            }
        )
        .withColumns(
            {metric: F.sum(metric).over(timestamp_window) for metric in METRICS}
        )
        .filter(col("copy") == 1)
    )
    boundaries = [
        agg(_timestamp_if_not_null(metric)).over(step_window)
        for metric in METRICS
        for agg in (F.min, F.max)
    ]
    return totals.withColumn("is_outer", col("timestamp").isin(boundaries)).filter(
        "is_outer"
    )


def _timestamp_if_not_null(metric: str) -> Column:
    return when(col(metric).isNotNull(), col("timestamp"))


def _with_previous_point(metric: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return struct(
        lit(metric).alias("metric"),
        col(metric).alias("value"),
        F.max(_timestamp_if_not_null(metric)).over(preceding_window).alias("before_at"),
        last(metric, ignorenulls=True).over(preceding_window).alias("before_value"),
    )


def downsample(readings: DataFrame, bucket_width: timedelta = 6 * HOUR) -> DataFrame:
    """Return the first, last, minimum and maximum reading per city, metric and time bucket.

    With one bucket per pixel column, these four points render the same line as the full series
    (M4 aggregation, Jugel et al., 2014).
    """
    return (
        drop_missing_locations(readings)
        .groupBy(
            floor_time("timestamp", bucket_width).alias("bucket_start"), "location"
        )
        .agg(*(_m4_points(metric).alias(metric) for metric in METRICS))
        .unpivot(["location", "bucket_start"], list(METRICS), "metric", "points")
        .select("metric", "location", "bucket_start", inline("points"))
        .filter(col("reading_id").isNotNull())
        .select(
            "metric", "reading_id", "location", "bucket_start", "timestamp", "value"
        )
    )


def _m4_points(metric: str) -> Column:
    value = col(metric)
    point = struct("timestamp", "reading_id", value.alias("value"))
    has_value = is_not_missing(metric)
    min_point, max_point = (
        F.min(when(has_value, struct(sort_key.alias("rank"), point.alias("point"))))[
            "point"
        ]
        for sort_key in (value, -value)
    )
    first_point = F.min(when(has_value, point))
    last_point = F.max(when(has_value, point))
    return array_distinct(array(first_point, last_point, min_point, max_point))


def sample_per_city(readings: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` readings per city and add each row's sampling ``weight``.

    The readings with the lowest ID hashes are selected, so the sample depends on the seed but not
    on input order. Spark keeps only ``size`` rows per city in each task before the shuffle.
    """
    readings = drop_missing_locations(readings)
    hash_window = Window.partitionBy("location").orderBy(
        xxhash64(lit(seed), "reading_id"), "reading_id"
    )
    ranked = readings.withColumn("_draw", row_number().over(hash_window))
    sampled = ranked.filter(col("_draw") <= size)
    weights = readings.groupBy("location").agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "location").select(*readings.columns, "weight")


def temperature_trend(readings: DataFrame, half_life: timedelta = HOUR) -> DataFrame:
    """Return the temperature and its exponential moving average per city and distinct timestamp."""
    valid_readings = drop_missing_locations(readings).filter(
        is_not_missing("temperature_c")
    )
    return smooth_exponentially(
        valid_readings, ["location"], "temperature_c", half_life
    )
