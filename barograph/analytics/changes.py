"""Compare readings with their city's recent history to detect anomalies fixed thresholds miss."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

from barograph.functions.numbers import is_not_missing
from barograph.functions.times import DAY, HOUR, to_micros, shift_time
from barograph.operators.asof import as_of_join, trailing_join
from barograph.operators.folds import MAX, MIN, MOMENTS
from barograph.operators.projection import drop_missing_locations


def pressure_changes(
    readings: DataFrame, lag: timedelta = 3 * HOUR, tolerance: timedelta = HOUR
) -> DataFrame:
    """Compute the pressure change since the city's latest reading at least ``lag`` earlier.

    The change is null if the matched reading is more than ``lag + tolerance`` earlier.
    """
    pressures = _series(readings, "pressure_mb")
    joined = as_of_join(
        pressures,
        pressures,
        ["location"],
        at=shift_time("timestamp", -lag),
        tiebreak=["reading_id"],
    )
    within_tolerance = col("match.timestamp") >= shift_time(
        "timestamp", -lag - tolerance
    )
    earlier_reading = when(within_tolerance, col("match"))
    return joined.select(
        *pressures.columns,
        earlier_reading["reading_id"].alias("earlier_id"),
        (col("pressure_mb") - earlier_reading["pressure_mb"]).alias("change_mb"),
    )


def temperature_z_scores(
    readings: DataFrame, baseline: timedelta = DAY, min_readings: int = 10
) -> DataFrame:
    """Compute each temperature's z-score against its city's trailing ``baseline`` window.

    The score is null if the baseline has fewer than ``min_readings`` readings or is constant.
    """
    temperatures = _series(readings, "temperature_c")
    value = col("temperature_c")
    with_baseline = trailing_join(
        temperatures,
        temperatures,
        ["location"],
        until=col("timestamp"),
        span_micros=lit(to_micros(baseline)),
        aggregates={
            "past": (MOMENTS, value),
            "lowest": (MIN, value),
            "highest": (MAX, value),
        },
    )
    count = col("past.count")
    mean = col("past.mean")
    has_valid_baseline = (count >= min_readings) & (col("lowest") < col("highest"))
    stddev = sqrt(try_divide("past.squares", count - 1))
    return with_baseline.select(
        *temperatures.columns,
        coalesce(count, lit(0)).alias("baseline_count"),
        mean.alias("baseline_mean"),
        when(has_valid_baseline, try_divide(value - mean, stddev)).alias("z_score"),
    )


def _series(readings: DataFrame, metric: str) -> DataFrame:
    valid_readings = drop_missing_locations(readings).filter(is_not_missing(metric))
    return valid_readings.select("reading_id", "location", "timestamp", metric)
