"""Reshape and sort readings for charts and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from barograph.functions.numbers import nan_to_null
from barograph.operators.joins import Cities, filter_by_cities
from barograph.schemas import LONG_FORM, METRICS

DEFAULT_METRIC = "temperature_c"
FEED_SIZE = 200


def sort_by_time(df: DataFrame, newest_first: bool = False) -> DataFrame:
    """Sort by timestamp, breaking ties with a row hash to avoid skew from equal timestamps."""
    salted_df = df.withColumn("_spread", xxhash64(*df.columns))
    return salted_df.orderBy("timestamp", "_spread", ascending=not newest_first).drop(
        "_spread"
    )


def select_metric(
    readings: DataFrame, metric: str = DEFAULT_METRIC, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``timestamp``, ``location`` and one metric as ``value``, null where it is missing."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    return readings.select(
        *keep, "timestamp", "location", nan_to_null(metric).alias("value")
    )


def to_long_form(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each reading into four sensor-style records, using the city as ``sensor_id``."""
    metric_structs = [
        struct(
            lit(metric_type).alias("metric_type"),
            col(metric).alias("value"),
            lit(unit).alias("unit"),
        )
        for metric, (metric_type, unit) in LONG_FORM.items()
    ]
    sensor_id = col("location").alias("sensor_id")
    return readings.select(
        *keep, "timestamp", "location", sensor_id, inline(array(*metric_structs))
    )


def get_latest_readings(readings: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the latest ``size`` readings by time, then ``message_id``, using a per-task top-N."""
    return readings.orderBy(*_newest_first()).limit(size)


def get_recent_feed(
    readings: DataFrame, cities: Cities = None, size: int = FEED_SIZE
) -> DataFrame:
    """Add ``feed_rank`` to the latest ``size`` readings, then filter them to ``cities``."""
    rank = row_number().over(Window.orderBy(*_newest_first()))
    ranked_df = get_latest_readings(readings, size).withColumn("feed_rank", rank)
    return filter_by_cities(ranked_df, cities).orderBy("feed_rank")


def _newest_first() -> list[Column]:
    return [desc("timestamp"), desc("message_id")]
