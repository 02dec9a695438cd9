"""Three-hour-ahead temperature forecasts for each city.

Most of the three-hour change comes from the daily cycle, which is fitted per city. A global
regression across all cities then learns the weight of that cycle and how strongly deviations
from the trailing mean revert.
"""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from barograph.analytics.summaries import hourly_temperatures
from barograph.functions.numbers import is_finite
from barograph.functions.times import HOUR, timestamp_literal, period_index, shift_time
from barograph.models.daily_cycle import fit_daily_cycles, regressors
from barograph.models.training import feature_vector, fit, preceding_hours
from barograph.sources import filesystem
from barograph.sources.workspace import materialize

HORIZON_HOURS = 3

_MIDNIGHT = datetime(2000, 1, 1, tzinfo=timezone.utc)
_LOOKBACK_HOURS = (2, 6, 24)
# Hourly means above this magnitude are treated as bad data and excluded from training.
_MAX_ABS_TEMP_C = 100


def aggregate_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Average finite temperatures per city and hour, as input for training and forecasting."""
    return hourly_temperatures(readings.filter(is_finite("temperature_c")))


@dataclass(frozen=True)
class TemperatureForecaster:
    """Per-city daily cycles plus a global regression. Uses only the cycles if that is ``None``."""

    cycles: DataFrame
    regression: LinearRegressionModel | None

    @classmethod
    def train(
        cls, hourly_temps: DataFrame, before: datetime
    ) -> "TemperatureForecaster":
        """Train on the hours from :func:`aggregate_hourly_temperatures` that end by ``before``."""
        history = hourly_temps.filter(
            (shift_time("hour_start", HOUR) <= timestamp_literal(before))
            & _is_plausible()
        )
        hourly_readings = history.withColumnsRenamed(
            {"hour_start": "timestamp", "avg_temp": "temperature_c"}
        )
        cycles = materialize(
            fit_daily_cycles(hourly_readings, _MIDNIGHT).select(
                "location", "cos_term", "sin_term"
            )
        )
        label = (col("actual") - col("avg_temp")).alias("label")
        examples = (
            _with_features(history, cycles)
            .select("features", label)
            .dropna(subset="label")
        )
        estimator = LinearRegression(regParam=1e-4, solver="normal")
        return cls(cycles, fit(estimator, materialize(examples), single_pass=True))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TemperatureForecaster":
        """Load a model written by :meth:`save`."""
        has_regression = filesystem.exists(spark, f"{path}/regression")
        regression = (
            LinearRegressionModel.load(f"{path}/regression") if has_regression else None
        )
        return cls(spark.read.parquet(f"{path}/cycles"), regression)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.cycles.write.parquet(f"{path}/cycles")
        if self.regression:
            self.regression.save(f"{path}/regression")

    def forecast(self, hourly_temps: DataFrame) -> DataFrame:
        """Return ``predicted`` from the data up to each hour, and ``actual`` where available."""
        features_df = _with_features(hourly_temps, self.cycles)
        if self.regression:
            predictions = self.regression.transform(features_df)
        else:
            predictions = features_df.withColumn("prediction", col("cycle_change"))
        return predictions.select(
            "location",
            "hour_start",
            col("avg_temp").alias("current_temp"),
            "actual",
            (col("avg_temp") + col("prediction")).alias("predicted"),
        )


def _is_plausible() -> Column:
    return F.abs("avg_temp") <= _MAX_ABS_TEMP_C


def _with_features(hourly_temps: DataFrame, cycles: DataFrame) -> DataFrame:
    def cycle_at(time: Column) -> Column:
        harmonics = regressors(time, _MIDNIGHT)
        cycle_value = sum(
            col(term) * harmonics[term] for term in ("cos_term", "sin_term")
        )
        return coalesce(cycle_value, lit(0.0))

    current_time = col("hour_start")
    target_time = shift_time("hour_start", HORIZON_HOURS * HOUR)
    target_window = (
        Window.partitionBy("location")
        .orderBy("hour")
        .rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
    )
    deviations = [
        col("level") - avg("level").over(preceding_hours(hours))
        for hours in _LOOKBACK_HOURS
    ]
    return (
        hourly_temps.join(cycles, "location", "left")
        .withColumns(
            {
                "hour": period_index(current_time, HOUR),
                "level": when(
                    _is_plausible(), col("avg_temp") - cycle_at(current_time)
                ),
                "cycle_change": cycle_at(target_time) - cycle_at(current_time),
            }
        )
        .withColumns(
            {
                "actual": F.max("avg_temp").over(target_window),
                "features": feature_vector(["cycle_change", *deviations]),
            }
        )
    )
