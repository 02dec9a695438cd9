"""Predict the probability that a city with no storm warning gets one within six hours."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log, tanh

from barograph.functions.advisories import STORM_LIMIT
from barograph.functions.numbers import is_not_missing, nan_to_null
from barograph.functions.times import (
    HOUR,
    timestamp_literal,
    period_index,
    period_start,
    shift_time,
)
from barograph.models.training import feature_vector, fit, preceding_hours
from barograph.operators.projection import drop_missing_locations

HORIZON_HOURS = 6


def build_storm_risk_examples(readings: DataFrame) -> DataFrame:
    """Build one example for each city and hour without a storm warning.

    ``features`` uses only data available by the end of the hour. ``actual`` indicates whether a
    warning followed within the horizon, and is null if the horizon has no pressure readings.
    """
    hourly_stats = (
        drop_missing_locations(readings)
        .filter(is_not_missing("pressure_mb"))
        .groupBy("location", period_index("timestamp", HOUR).alias("hour"))
        .agg(
            (F.min("pressure_mb") < STORM_LIMIT).alias("stormy"),
            avg("pressure_mb").alias("pressure"),
            avg(nan_to_null("wind_kph")).alias("wind"),
            avg(nan_to_null("humidity")).alias("humidity"),
            count("*").alias("readings"),
        )
    )
    city_window = Window.partitionBy("location").orderBy("hour")
    cumulative_window = city_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Additive smoothing of 0.5 per class gives a new city even prior odds.
    storm_odds = (count_if("stormy").over(cumulative_window) + 0.5) / (
        count_if(~col("stormy")).over(cumulative_window) + 0.5
    )
    features = [
        _bounded_feature(col("pressure") - STORM_LIMIT, scale=5),
        _bounded_feature(col("pressure") - STORM_LIMIT, scale=20),
        _bounded_feature(_deviation_from_trailing_mean("pressure", hours=3), scale=3),
        _bounded_feature(_deviation_from_trailing_mean("pressure", hours=12), scale=8),
        _bounded_feature(_deviation_from_trailing_mean("wind", hours=12), scale=15),
        _bounded_feature(_deviation_from_trailing_mean("humidity", hours=12), scale=15),
        log(storm_odds),
        # A higher polling rate makes a brief pressure drop more likely to be detected.
        log(F.sum("readings").over(city_window.rangeBetween(-72, Window.currentRow))),
    ]
    return (
        hourly_stats.select(
            "location",
            period_start(col("hour"), HOUR).alias("hour_start"),
            F.max("stormy")
            .over(city_window.rangeBetween(1, HORIZON_HOURS))
            .alias("actual"),
            feature_vector(features).alias("features"),
            "stormy",
        )
        .filter(~col("stormy"))
        .drop("stormy")
    )


def train_storm_risk(
    examples: DataFrame, before: datetime
) -> LogisticRegressionModel | None:
    """Train on the rows from :func:`build_storm_risk_examples` whose horizon ends by ``before``."""
    horizon_elapsed = shift_time(
        "hour_start", (HORIZON_HOURS + 1) * HOUR
    ) <= timestamp_literal(before)
    training_df = examples.filter(horizon_elapsed & col("actual").isNotNull()).select(
        "features", col("actual").cast("double").alias("label")
    )
    return fit(
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-3), training_df
    )


def predict_storm_risk(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace ``features`` with the predicted ``probability``, or 0.5 if there is no model."""
    if model is None:
        return examples.drop("features").withColumn("probability", lit(0.5))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(examples).select(
        *examples.drop("features").columns, probability
    )


def _deviation_from_trailing_mean(column: str, hours: int) -> Column:
    return col(column) - avg(column).over(preceding_hours(hours))


def _bounded_feature(value: Column, scale: float) -> Column:
    """Scale a value to [-1, 1] with tanh so that outliers cannot dominate the fit."""
    return nan_to_null(tanh(value / scale))
