"""Model training and inference jobs. Forecasts are returned only for the holdout period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from barograph.functions.times import to_utc, timestamp_literal
from barograph.models import climates, condition_classifier, outliers, storm_risk
from barograph.models.baselines import fit_baselines
from barograph.models.daily_cycle import fit_daily_cycles
from barograph.models.forecast import (
    TemperatureForecaster,
    aggregate_hourly_temperatures,
)
from barograph.plans.timeline import HOLDOUT_START, TREND_ORIGIN
from barograph.sources.tables import Tables
from barograph.sources.workspace import job_folder, materialize


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a three-hour forecaster, and return holdout forecasts with actual values."""
    hourly_df = materialize(
        aggregate_hourly_temperatures(Tables(spark, data_dir).readings())
    )
    model_path = (
        f"{job_folder(spark, output_dir)}/forecaster-{to_utc(None):%Y%m%dT%H%M%S%f}"
    )
    TemperatureForecaster.train(hourly_df, before=holdout_start).save(model_path)
    forecasts = TemperatureForecaster.load(spark, model_path).forecast(hourly_df)
    return _filter_holdout(forecasts, holdout_start)


def predict_storm_warning(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a storm warning within six hours for cities without one."""
    examples = materialize(
        storm_risk.build_storm_risk_examples(Tables(spark, data_dir).readings())
    )
    model = storm_risk.train_storm_risk(examples, before=holdout_start)
    return storm_risk.predict_storm_risk(
        _filter_holdout(examples, holdout_start), model
    )


def impute_condition_class(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the weather class for unlabelled readings and the holdout set."""
    readings = condition_classifier.prepare_classifier_input(
        Tables(spark, data_dir).readings()
    )
    is_holdout = col("timestamp") >= timestamp_literal(holdout_start)
    model = condition_classifier.train_classifier(readings.filter(~is_holdout))
    inference_df = readings.filter(is_holdout | col("actual_class").isNull())
    return condition_classifier.with_predicted_class(inference_df, model).select(
        "reading_id", "actual_class", "predicted_class"
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters by climate profile."""
    return climates.cluster_profiles(
        climates.build_climate_profiles(Tables(spark, data_dir).readings())
    )


def daily_cycle_model(
    spark: SparkSession, data_dir: str, origin: datetime = TREND_ORIGIN
) -> DataFrame:
    """Decompose each city's temperature into a trend and a daily cycle."""
    return fit_daily_cycles(Tables(spark, data_dir).readings(), origin)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's multivariate anomaly score against its city's metric profile."""
    readings = Tables(spark, data_dir).readings()
    return outliers.score_readings(readings, outliers.fit_metric_profiles(readings))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline level and spread per city and metric after clipping outliers."""
    return fit_baselines(Tables(spark, data_dir).readings())


def _filter_holdout(hourly_df: DataFrame, holdout_start: datetime) -> DataFrame:
    """Return the rows in the holdout period that have a non-null actual value."""
    return hourly_df.filter(
        (col("hour_start") >= timestamp_literal(holdout_start)) & isnotnull("actual")
    )
