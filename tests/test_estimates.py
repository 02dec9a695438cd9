"""Tests that approximate aggregates and samples stay within error bounds of the exact results."""

import math
from collections import Counter

import pytest

from barograph.analytics.charts import sample_per_city
from barograph.plans.dashboards.jobs import sample_history
from barograph.plans.delivery.jobs import approx_active_cities, approx_delivery_delay
from barograph.plans.reports.jobs import approx_metric_quantiles
from barograph.sources.tables import Tables
from tests.comparison import assert_same_rows, run_reference_sql, collect_rows


def assert_near_quantiles(estimates, quantiles, sorted_values, rank_error):
    count = len(sorted_values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(1, math.floor((quantile - rank_error) * count))
        max_rank = min(count, math.ceil((quantile + rank_error) * count) + 1)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_metric_quantiles(spark, data_dir):
    sql = "SELECT location, metric, list(value ORDER BY value) FROM archive_values GROUP BY ALL"
    groups = {
        (location, metric): values
        for location, metric, values in run_reference_sql(data_dir, sql)
    }
    for location, metric, count, *estimates in collect_rows(
        approx_metric_quantiles(spark, data_dir)
    ):
        values = groups.pop((location, metric))
        assert count == len(values)
        assert_near_quantiles(estimates, (0.05, 0.5, 0.95), values, rank_error=0.01)
    assert not groups


def test_delivery_delays(spark, data_dir):
    sql = """
        SELECT date_trunc('hour', received_at),
               list_sort(list((epoch_us(received_at) - epoch_us(timestamp)) / 1e6))
        FROM streamed GROUP BY ALL
    """
    delays_by_hour = dict(run_reference_sql(data_dir, sql))
    for hour, count, late_count, *estimates in collect_rows(
        approx_delivery_delay(spark, data_dir)
    ):
        delays = delays_by_hour.pop(hour)
        assert (count, late_count) == (
            len(delays),
            sum(delay > 600 for delay in delays),
        )
        assert_near_quantiles(estimates, (0.5, 0.95, 0.99), delays, rank_error=0.005)
    assert not delays_by_hour


def test_active_cities(spark, data_dir):
    sql = """
        SELECT DISTINCT timestamp::DATE, count(*) OVER today,
               count(DISTINCT location) OVER today, count(DISTINCT alerting) OVER today,
               count(DISTINCT location) OVER lately, count(DISTINCT alerting) OVER lately
        FROM (SELECT *, if(alert_type IS NULL, NULL, location) AS alerting FROM archive_judged)
        WHERE location IS NOT NULL
        WINDOW today AS (PARTITION BY timestamp::DATE),
               lately AS (ORDER BY timestamp::DATE RANGE INTERVAL 6 DAY PRECEDING)
    """
    estimates = sorted(collect_rows(approx_active_cities(spark, data_dir)))
    for estimate, exact in zip(
        estimates, sorted(run_reference_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.02)


def test_each_city_is_sampled_uniformly_over_its_history(spark, data_dir):
    sql = """
        SELECT reading_id, location,
               ntile(2) OVER (PARTITION BY location ORDER BY timestamp, reading_id)
        FROM archive WHERE location IS NOT NULL
    """
    population = run_reference_sql(data_dir, sql)
    city_counts = Counter(location for _, location, _ in population)
    in_first_half = {reading_id: half == 1 for reading_id, _, half in population}

    sample = collect_rows(
        sample_history(spark, data_dir).select("reading_id", "location", "weight")
    )
    assert len({reading_id for reading_id, _, _ in sample}) == len(sample)
    assert Counter(row[1] for row in sample) == {
        city: min(200, n) for city, n in city_counts.items()
    }
    assert all(
        weight == max(1, city_counts[location] / 200) for _, location, weight in sample
    )
    first_half_flags = [
        in_first_half[reading_id]
        for reading_id, location, _ in sample
        if city_counts[location] > 200
    ]
    assert abs(
        sum(first_half_flags) / len(first_half_flags) - 0.5
    ) <= 0.01 + 2.5 / math.sqrt(len(first_half_flags))


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_tables):
    readings_df = (
        Tables(spark, awkward_tables).readings().select("reading_id", "location")
    )
    sample = collect_rows(sample_per_city(readings_df, size=5, seed=1))
    assert_same_rows(
        sample_per_city(readings_df.repartition(7), size=5, seed=1), sample
    )
    assert set(collect_rows(sample_per_city(readings_df, size=5, seed=2))) != set(
        sample
    )
