"""Tests for resampling time series onto a regular grid. All cities and readings are synthetic."""

import math
from datetime import datetime

import pytest

from barograph.analytics import charts
from barograph.analytics.charts import resample
from barograph.functions.times import MINUTE
from barograph.plans.dashboards.jobs import resample_series
from barograph.plans.expected import load_expected_sql
from tests.builders import at, reading, readings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shuffles import shuffle_row_counts


@pytest.fixture(params=["whole batches", "tiny batches"])
def any_batches(request, monkeypatch):
    """Run with default and tiny batches to cover the multi-batch pre-aggregation used at scale."""
    if request.param == "tiny batches":
        monkeypatch.setattr(charts, "_BATCH_ROWS", 3)


def select_metric_series(resampled_df, metric="temperature_c"):
    return resampled_df.filter(resampled_df.metric == metric).select(
        "grid_time", "value", "method"
    )


def test_shuffles_all_readings_once_then_only_hourly_endpoints(spark):
    readings_df = readings(
        spark, *(reading(minutes) for minutes in range(0, 24 * 60, 10))
    ).coalesce(2)
    assert sorted(shuffle_row_counts(resample(readings_df))) == [24 * 2, 24 * 6]


@pytest.mark.parametrize(("minutes_apart", "kept_of_a_batch"), [(0, 1), (0.1, 2)])
def test_dense_readings_are_preaggregated_per_batch(
    spark, monkeypatch, minutes_apart, kept_of_a_batch
):
    monkeypatch.setattr(charts, "_BATCH_ROWS", 64)
    dense_df = readings(spark, *(reading(i * minutes_apart) for i in range(8 * 64)))
    assert (
        min(shuffle_row_counts(resample(dense_df.coalesce(1)))) == 8 * kept_of_a_batch
    )


@pytest.mark.usefixtures("any_batches")
def test_edge_case_readings_match_reference_sql(spark, awkward_tables):
    sql = load_expected_sql()["resample_series"]
    assert (
        assert_matches_sql(resample_series(spark, awkward_tables), sql, awkward_tables)
        > 0
    )


@pytest.mark.usefixtures("any_batches")
def test_values_with_same_timestamp_are_weighted_equally(spark):
    values = [10.0, 10.0, 10.0, None, math.nan, 50.0]
    readings_df = readings(
        spark,
        *(reading(0, temperature_c=value, reading_id=1) for value in values),
        reading(120, temperature_c=40.0),
    )
    assert_same_rows(
        select_metric_series(resample(readings_df.coalesce(1))),
        [
            (at(0), 20, "observed"),
            (at(60), 30, "interpolated"),
            (at(120), 40, "observed"),
        ],
    )


@pytest.mark.usefixtures("any_batches")
def test_each_metric_is_interpolated_from_its_nearest_valid_values(spark):
    readings_df = readings(
        spark,
        reading(10, temperature_c=99.0, humidity=99.0),
        reading(30, temperature_c=99.0, humidity=60.0),
        reading(50, temperature_c=10.0, humidity=None),
        reading(70, temperature_c=20.0, humidity=math.nan),
        reading(80, temperature_c=99.0, humidity=70.0),
        reading(110, temperature_c=99.0, humidity=99.0),
        reading(300, temperature_c=5.0, humidity=None),
    )
    resampled_df = resample(readings_df.coalesce(1))
    gaps = [(at(minutes), None, "gap") for minutes in (120, 180, 240)]
    assert_same_rows(
        select_metric_series(resampled_df),
        [(at(60), 15, "interpolated"), *gaps, (at(300), 5, "observed")],
    )
    assert_same_rows(
        select_metric_series(resampled_df, "humidity"), [(at(60), 66, "interpolated")]
    )


def test_resamples_with_custom_step_across_unix_epoch(spark):
    readings_df = readings(
        spark,
        reading(timestamp=datetime(1969, 12, 31, 23, 40), temperature_c=0.0),
        reading(timestamp=datetime(1970, 1, 1, 0, 10), temperature_c=30.0),
    )
    assert_same_rows(
        select_metric_series(
            resample(readings_df, step=15 * MINUTE, bridge=30 * MINUTE)
        ).drop("method"),
        [(datetime(1969, 12, 31, 23, 45), 5), (datetime(1970, 1, 1), 20)],
    )


def test_rows_missing_location_timestamp_or_all_metrics_are_dropped(spark):
    no_metrics_row = reading(
        temperature_c=None, humidity=math.nan, pressure_mb=None, wind_kph=None
    )
    readings_df = readings(
        spark, reading(location=None), reading(timestamp=None), no_metrics_row
    )
    assert resample(readings_df).isEmpty()
    assert resample(readings(spark)).isEmpty()


def test_empty_location_and_infinite_values_are_resampled(spark):
    points = [(0, math.inf), (60, math.inf), (60, -math.inf)]
    readings_df = readings(
        spark,
        *(reading(minutes, location="", wind_kph=wind) for minutes, wind in points),
    )
    assert_same_rows(
        select_metric_series(resample(readings_df), "wind_kph"),
        [(at(0), math.inf, "observed"), (at(60), math.nan, "observed")],
    )
