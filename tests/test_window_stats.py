"""Tests for batch window statistics. See ``test_ingest`` for the streaming tests."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barograph.functions.times import DAY, MINUTE
from barograph.operators.slices import SLICE_ROWS_SETTING
from barograph.operators.window_stats import Windowing, statistics, window_stats
from tests.builders import at, reading, readings, settings
from tests.comparison import assert_same_rows, collect_rows

QUARTER_HOUR = timedelta(minutes=15)
WINDOWS_PER_TASK = "barograph.operators.window_stats._WINDOWS_PER_TASK"


def test_reading_falls_in_five_end_exclusive_windows(spark):
    stats_df = window_stats(readings(spark, reading(timestamp=at(5, -1)), reading(5)))
    expected = [
        (at(start), at(start + 5), 1 if start in (0, 5) else 2) for start in range(6)
    ]
    assert_same_rows(
        stats_df.select("window_start", "window_end", "reading_count"), expected
    )


def test_missing_metrics_are_counted_but_not_averaged(spark):
    rows = [reading(temperature_c=value) for value in (10, 20, None, math.nan)]
    readings_df = readings(spark, *rows, reading(location=None))
    stats_df = window_stats(
        readings_df, Windowing(QUARTER_HOUR, QUARTER_HOUR), now=at(60)
    )
    columns = (
        "location",
        "avg_temp",
        "max_temp",
        "temp_stddev",
        "reading_count",
        "computed_at",
    )
    assert_same_rows(
        stats_df.select(*columns),
        [("Ashby", 15, 20, math.sqrt(50), 4, at(60)), (None, 30, 30, None, 1, at(60))],
    )


@pytest.mark.parametrize(("size", "slide"), [(5, 1), (25, 10), (7, 7), (3, 0.7)])
def test_window_stats_match_plain_groupby_on_skewed_keys(
    spark, monkeypatch, size, slide
):
    rows = [
        reading(
            timestamp=at(minute, -(minute % 2)) - offset,
            location=city,
            temperature_c=minute,
        )
        for minute in range(0, 400, 3)
        for city, offset in [
            ("Ashby", 0 * DAY),
            (None, 0 * DAY),
            ("Brill", 20_000 * DAY),
        ]
    ]
    readings_df = readings(spark, *rows, *[reading(61)] * 500, reading(timestamp=None))
    windowing = Windowing(size * MINUTE, slide * MINUTE)
    extra_agg = F.max("reading_id").alias("last")
    expected_df = readings_df.groupBy(windowing.windows(), "location").agg(
        *statistics(), extra_agg
    )
    monkeypatch.setattr(WINDOWS_PER_TASK, 200)
    with settings(spark, {SLICE_ROWS_SETTING: "100"}):
        stats_df = window_stats(readings_df, windowing, extra=[extra_agg]).drop(
            "computed_at"
        )
    assert_same_rows(
        stats_df, collect_rows(expected_df.select("window.*", *expected_df.columns[1:]))
    )


@pytest.mark.parametrize("cities", [20, 80])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, cities):
    rows = [
        reading(10 * n, location=f"City {city}")
        for n in range(50)
        for city in range(cities)
    ]
    monkeypatch.setattr(WINDOWS_PER_TASK, 1000)
    stats_df = window_stats(readings(spark, *rows))
    partition_sizes = [
        count for _, count in stats_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5 * len(rows)
    assert max(partition_sizes) <= 1500


def test_hot_key_duplicates_are_not_shuffled_to_one_task(spark, monkeypatch):
    readings_df = readings(spark, *[reading(30)] * 1000, reading(30, location="Brill"))
    original_repartition = type(readings_df).repartitionByRange
    shuffled_row_counts = []

    def count_and_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(readings_df), "repartitionByRange", count_and_repartition)
    with settings(spark, {SLICE_ROWS_SETTING: "100"}):
        stats_df = window_stats(readings_df).select("location", "reading_count")
    assert_same_rows(stats_df, [("Ashby", 1000), ("Brill", 1)] * 5)
    assert shuffled_row_counts == [1, 5]


def test_rejects_slide_larger_than_window_size():
    with pytest.raises(ValueError, match="slide"):
        Windowing(size=QUARTER_HOUR, slide=2 * QUARTER_HOUR)
