"""Long-format sensor records, where each row holds one metric value from one sensor."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnull,
    stddev_samp,
    struct,
    when,
)

from barograph.functions.numbers import is_not_missing, nan_to_null
from barograph.functions.times import HOUR, MINUTE, floor_time
from barograph.operators.joins import null_safe_join
from barograph.operators.projection import drop_missing_locations
from barograph.schemas import LONG_FORM, METRICS


def measures(metric: str) -> Column:
    """Return true where a record has the standard type and unit for ``metric``."""
    metric_type, unit = LONG_FORM[metric]
    return (col("metric_type") == metric_type) & (col("unit") == unit)


def classify_measurements(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Validate records against the sensor registry. ``verdict`` is the first error, or ``ok``."""
    registry = sensors.select(
        "sensor_id", struct("metric_type", "unit").alias("expected")
    )
    required_cols = [
        col("timestamp"),
        nan_to_null("value"),
        col("metric_type"),
        col("sensor_id"),
    ]
    validation_status = (
        when(reduce(or_, map(isnull, required_cols)), "missing_field")
        .when(col("expected").isNull(), "unknown_sensor")
        .when(
            ~col("metric_type").eqNullSafe(col("expected.metric_type")), "wrong_metric"
        )
        .when(~col("unit").eqNullSafe(col("expected.unit")), "wrong_unit")
        .otherwise("ok")
    )
    joined = null_safe_join(measurements, registry, ["sensor_id"], "left")
    return joined.select(*measurements.columns, validation_status.alias("verdict"))


def count_verdicts(classified: DataFrame) -> DataFrame:
    """Return the record count and latest timestamp per sensor and ``verdict``."""
    return classified.groupBy("sensor_id", "verdict").agg(
        count("*").alias("records"), F.max("timestamp").alias("last_time")
    )


def sensor_stats(measurements: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Compute statistics per sensor, type, unit and window. Units are never mixed or converted."""
    value = nan_to_null("value")
    window_start = floor_time("timestamp", window_size).alias("window_start")
    return (
        measurements.filter(col("timestamp").isNotNull())
        .groupBy("sensor_id", "metric_type", "unit", window_start)
        .agg(
            avg(value).alias("avg_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            stddev_samp(value).alias("value_stddev"),
            count("*").alias("record_count"),
        )
    )


def to_wide_readings(
    measurements: DataFrame, window_size: timedelta = 15 * MINUTE
) -> DataFrame:
    """Pivot sensor records into one reading per city and window, so alert rules can be applied.

    Only standard types and units are used, and records are deduplicated before averaging.
    """
    is_standard = reduce(or_, map(measures, METRICS))
    return (
        drop_missing_locations(measurements)
        .filter(col("timestamp").isNotNull() & is_not_missing("value") & is_standard)
        .distinct()
        .groupBy("location", floor_time("timestamp", window_size).alias("timestamp"))
        .agg(
            *(
                avg(when(measures(metric), col("value"))).alias(metric)
                for metric in METRICS
            ),
            count_distinct("sensor_id").alias("sensor_count"),
        )
    )
