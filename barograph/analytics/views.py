"""Batch point-in-time queries for dashboard views, each with its own cities and open time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from barograph.functions.advisories import standard_advisories
from barograph.functions.numbers import is_not_missing, nan_to_null
from barograph.functions.times import MICROSECOND, to_micros, shift_time
from barograph.operators.asof import as_of_join, trailing_join
from barograph.operators.folds import MAX, MIN, SUM
from barograph.operators.history import TIME_RANGES
from barograph.operators.latest import most_common_condition
from barograph.operators.projection import drop_missing_locations
from barograph.operators.series import DEFAULT_METRIC
from barograph.schemas import METRICS
from barograph.sources.workspace import materialize

# Both bounds are inclusive, so each range is one microsecond longer than its nominal duration.
_RANGE_MICROS = {
    name: to_micros(duration + MICROSECOND) for name, duration in TIME_RANGES.items()
}
_STATISTICS = {"sum": SUM, "min": MIN, "max": MAX}


def snapshots(views: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest reading as of ``opened_at`` and its advisory count per view and city."""
    joined = as_of_join(
        _explode_selected_cities(views, _selected_metric().alias("metric")),
        drop_missing_locations(readings).select(
            "location", "timestamp", "reading_id", *METRICS
        ),
        ["location"],
        at=col("opened_at"),
        tiebreak=["reading_id"],
    )
    advisory_count = sum(
        when(advisory.holds, 1).otherwise(0) for advisory in standard_advisories()
    )
    return (
        joined.filter(col("match").isNotNull())
        .select("view_id", "location", "metric", "match.*")
        .select(
            "view_id",
            "location",
            "reading_id",
            "timestamp",
            "metric",
            _column_for_metric(nan_to_null).alias("value"),
            advisory_count.alias("advisories"),
        )
    )


def condition_banners(views: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the most common condition across each view's cities as of ``opened_at``."""
    conditions = drop_missing_locations(readings).filter(col("condition").isNotNull())
    votes = as_of_join(
        _explode_selected_cities(views),
        conditions.select("location", "timestamp", "reading_id", "condition"),
        ["location"],
        at=col("opened_at"),
        tiebreak=["reading_id"],
    ).select("view_id", "match.condition", lit(1).alias("votes"))
    all_view_votes = votes.unionByName(
        views.select("view_id"), allowMissingColumns=True
    )
    return most_common_condition(all_view_votes, ["view_id"])


def unanswerable_views(views: DataFrame) -> DataFrame:
    """Return views with an unknown range or metric, with the validation error in ``problem``."""
    return views.withColumn("problem", _view_validation_error()).filter(
        col("problem").isNotNull()
    )


def history_summaries(views: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the selected metric per view and city over complete readings in the time range."""
    span = coalesce(
        *(
            when(col("hist_range") == name, micros)
            for name, micros in _RANGE_MICROS.items()
        )
    )
    requests = _explode_selected_cities(
        views.filter(_view_validation_error().isNull()),
        _selected_metric().alias("metric"),
        span.alias("span"),
    ).withColumn("until", shift_time("opened_at", MICROSECOND))

    metric_aggs = {
        f"{name}_{metric}": (aggregator, col(f"{name}_{metric}"))
        for metric in METRICS
        for name, aggregator in _STATISTICS.items()
    }
    aggregated = trailing_join(
        requests,
        _aggregate_segments(requests, readings).withColumn(
            "span", explode(lit(list(_RANGE_MICROS.values())))
        ),
        ["location", "span"],
        until=col("until"),
        span_micros=col("span"),
        aggregates={"reading_count": (SUM, col("reading_count")), **metric_aggs},
    )

    def select_statistic(statistic: str) -> Column:
        return _column_for_metric(lambda metric: col(f"{statistic}_{metric}"))

    return aggregated.filter(col("reading_count") > 0).select(
        "view_id",
        "location",
        "metric",
        "reading_count",
        try_divide(select_statistic("sum"), "reading_count").alias("avg_value"),
        select_statistic("min").alias("min_value"),
        select_statistic("max").alias("max_value"),
    )


def _aggregate_segments(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings between consecutive boundaries of each city's requested ranges.

    No boundary falls inside a segment, so ranges can be computed from the segments instead of
    the far more numerous readings. Each segment's timestamp is its start time.
    """
    start = timestamp_micros(unix_micros("until") - col("span"))
    boundaries = requests.select(
        "location", explode(array(start, "until")).alias("timestamp")
    )
    complete_readings = drop_missing_locations(readings).filter(
        is_not_missing(*METRICS)
    )
    segmented = as_of_join(
        complete_readings.select("location", "timestamp", "reading_id", *METRICS),
        boundaries,
        ["location"],
        at=col("timestamp"),
    )
    return materialize(
        segmented.filter(col("match").isNotNull())
        .groupBy("location", col("match.timestamp").alias("timestamp"))
        .agg(
            count("*").alias("reading_count"),
            *(
                aggregator.of_values(col(metric)).alias(f"{name}_{metric}")
                for metric in METRICS
                for name, aggregator in _STATISTICS.items()
            ),
        )
    )


def _explode_selected_cities(views: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode views into one row per view and distinct selected city."""
    location = explode(array_distinct("selected_cities")).alias("location")
    return drop_missing_locations(
        views.select("view_id", "opened_at", *extra_columns, location)
    )


def _selected_metric() -> Column:
    return coalesce(nullif("metric_choice", lit("")), lit(DEFAULT_METRIC))


def _column_for_metric(get_column: Callable[[str], Column]) -> Column:
    """Select the column for each row's ``metric``, or null if the metric is unknown."""
    return coalesce(
        *(when(col("metric") == name, get_column(name)) for name in METRICS)
    )


def _view_validation_error() -> Column:
    is_valid_range = coalesce(col("hist_range").isin(*TIME_RANGES), lit(False))
    is_valid_metric = _selected_metric().isin(*METRICS)
    return when(~is_valid_range, "unknown_range").when(
        ~is_valid_metric, "unknown_metric"
    )
