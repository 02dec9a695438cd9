"""Linear calibration of temperature sensors against the provider's readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from barograph.analytics.summaries import hourly_temperatures
from barograph.functions.numbers import is_finite
from barograph.functions.times import HOUR, floor_time
from barograph.operators.joins import null_safe_join
from barograph.operators.measurements import measures


def fit_sensor_corrections(
    measurements: DataFrame,
    sensors: DataFrame,
    readings: DataFrame,
    min_hours: int = 12,
    min_span: float = 0.01,
) -> DataFrame:
    """Fit a least-squares ``gain`` and ``bias`` from each sensor's hourly means to the provider's.

    Each sensor is compared with the readings for its registered location. Sensors with fewer than
    ``min_hours`` paired hours, or whose hourly means span at most ``min_span``, are excluded.
    """
    sensor_hourly = (
        measurements.filter(measures("temperature_c") & is_finite("value"))
        .groupBy("sensor_id", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(avg("value").alias("measured"))
        .join(sensors.select("sensor_id", "location"), "sensor_id")
    )
    provider_hourly = hourly_temperatures(readings.filter(is_finite("temperature_c")))
    x, y = col("measured"), col("avg_temp")
    gain = try_divide(covar_pop(x, y), var_pop(x))
    residual_variance = greatest(var_pop(y) - gain * covar_pop(x, y), lit(0.0))
    return (
        null_safe_join(sensor_hourly, provider_hourly, ["location", "hour_start"])
        .groupBy("sensor_id", "location")
        .agg(
            count("*").alias("paired_hours"),
            gain.alias("gain"),
            (avg(y) - gain * avg(x)).alias("bias"),
            sqrt(avg((y - x) * (y - x))).alias("rmse_before"),
            sqrt(residual_variance).alias("rmse_after"),
            (F.max(x) - F.min(x)).alias("span"),
        )
        .filter((col("paired_hours") >= min_hours) & (col("span") > min_span))
        .drop("span")
    )
