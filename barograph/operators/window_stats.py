"""Per-city statistics over sliding time windows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    sequence,
    stddev_samp,
    window,
)

from barograph.functions.times import (
    DAY,
    MINUTE,
    timestamp_or_now,
    to_interval_string,
    period_index,
    period_start,
    shift_time,
)
from barograph.operators.projection import replace_nan_metrics
from barograph.operators.slices import SLICE_COLUMN, slice_series

# The stored statistics, as (output column, aggregate function, input metric).
STATISTICS = (
    ("avg_temp", avg, "temperature_c"),
    ("max_temp", F.max, "temperature_c"),
    ("min_temp", F.min, "temperature_c"),
    ("temp_stddev", stddev_samp, "temperature_c"),
    ("avg_humidity", avg, "humidity"),
    ("max_humidity", F.max, "humidity"),
    ("min_humidity", F.min, "humidity"),
    ("avg_pressure", avg, "pressure_mb"),
    ("max_pressure", F.max, "pressure_mb"),
    ("min_pressure", F.min, "pressure_mb"),
    ("avg_wind", avg, "wind_kph"),
)

# The watermark starts at 1970 and would drop earlier events, so streams shift event time forward.
_EVENT_TIME_OFFSET = 2000 * 365 * DAY
# A task can aggregate and sort this many windows in memory, without spilling.
_WINDOWS_PER_TASK = 500_000
# Window spans are sized so that about one in this many readings is replicated to a second span.
_READINGS_PER_COPY = 15


@dataclass(frozen=True)
class Windowing:
    """Sliding window configuration: duration, slide interval and watermark delay for late data."""

    size: timedelta = 5 * MINUTE
    slide: timedelta = MINUTE
    lateness: timedelta = 10 * MINUTE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.lateness < timedelta(0):
            raise ValueError("lateness cannot be negative")

    def windows(self, time: str = "timestamp") -> Column:
        """Return the sliding window column for ``time`` (start inclusive, end exclusive)."""
        return window(
            time, to_interval_string(self.size), to_interval_string(self.slide)
        )


STANDARD_WINDOWING = Windowing()


def statistics() -> list[Column]:
    """Return the per-window aggregates. ``reading_count`` includes readings without metrics."""
    metric_aggs = [
        agg_func(metric).alias(name) for name, agg_func, metric in STATISTICS
    ]
    return [*metric_aggs, count("*").alias("reading_count")]


def window_stats(
    readings: DataFrame,
    windowing: Windowing = STANDARD_WINDOWING,
    now: datetime | None = None,
    keys: Sequence[str] = ("location",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row of statistics per key and non-empty window, with a ``computed_at`` timestamp.

    In streaming mode, a window is final once any key reports an event time ``lateness`` past its
    end; its state is then evicted, and late readings count only towards windows that are still
    open. ``extra`` adds custom aggregates.

    Batch input is scanned eagerly to plan the partitioning, so ``materialize`` it if it is costly
    to compute. Batch output is range-partitioned by time, ready for a date-partitioned store.
    """
    aggregate_windows = (
        _aggregate_stream_windows if readings.isStreaming else _aggregate_batch_windows
    )
    stats_df = aggregate_windows(
        replace_nan_metrics(readings), windowing, keys, [*statistics(), *extra]
    )
    return stats_df.select(
        "window_start",
        shift_time("window_start", windowing.size).alias("window_end"),
        *stats_df.drop("window_start").columns,
        timestamp_or_now(now).alias("computed_at"),
    )


def _aggregate_stream_windows(
    readings: DataFrame,
    windowing: Windowing,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    time_offset = _EVENT_TIME_OFFSET // windowing.slide * windowing.slide
    return (
        readings.withColumn("_time", shift_time("timestamp", time_offset))
        .withWatermark("_time", to_interval_string(windowing.lateness))
        .groupBy(windowing.windows("_time"), *keys)
        .agg(*aggregates)
        .withColumn("window_start", shift_time("window.start", -time_offset))
        .drop("window")
    )


def _aggregate_batch_windows(
    readings: DataFrame,
    windowing: Windowing,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate batch windows, shuffling the readings rather than the window rows.

    Window rows are wider and usually more numerous. A key's readings for one span of consecutive
    windows are co-located in one task, which fully aggregates those windows. A skewed span, too
    large for one task, has few windows relative to its readings, so it is aggregated before its
    shuffle instead.
    """
    slide = windowing.slide
    windows_per_reading = math.ceil(windowing.size / windowing.slide)
    steps_per_span = max(1, _READINGS_PER_COPY * (windows_per_reading - 1))
    start_bounds = (shift_time("timestamp", slide - windowing.size), col("timestamp"))
    spans = sequence(
        *(period_index(bound, steps_per_span * slide) for bound in start_bounds)
    )
    first_step, last_step = (period_index(bound, slide) for bound in start_bounds)
    span_start = col("_span") * steps_per_span
    # Avoid ``F.window``: Spark would lose the output partitioning and add another shuffle.
    steps = sequence(
        greatest(first_step, span_start),
        least(last_step, span_start + steps_per_span - 1),
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("_step", explode(steps))
        return exploded_df.groupBy("_span", "_step", *keys).agg(*aggregates)

    partition_cols = ["_span", *keys]
    sliced = slice_series(
        readings.withColumn("_span", explode(spans)), partition_cols, ["timestamp"]
    )
    is_skewed = col(SLICE_COLUMN).isNotNull()
    num_partitions = max(
        1, math.ceil(readings.count() * windows_per_reading / _WINDOWS_PER_TASK)
    )
    non_skewed_df = sliced.rows.filter(~is_skewed).repartitionByRange(
        num_partitions, *partition_cols
    )
    # Sorting keeps each key's windows adjacent in the output, which improves compression.
    stats_df = aggregate_by_window(non_skewed_df.sortWithinPartitions(*partition_cols))
    if sliced.any_cut:
        stats_df = stats_df.union(
            aggregate_by_window(sliced.rows.filter(is_skewed)).repartitionByRange(
                "_step"
            )
        )
    window_start = period_start(col("_step"), slide)
    return stats_df.withColumn("window_start", window_start).drop("_span", "_step")
