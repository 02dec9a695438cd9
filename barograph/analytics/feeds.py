"""Availability, freshness and data quality reports for each city's feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    when,
    xxhash64,
)

from barograph.functions.numbers import is_not_missing
from barograph.functions.thresholds import crosses_any
from barograph.functions.times import (
    HOUR,
    elapsed,
    to_utc,
    timestamp_literal,
    shift_time,
    utc_date,
)
from barograph.operators.history import (
    TIME_RANGES,
    prefilter_since,
    range_start,
    cast_documents,
)
from barograph.operators.projection import drop_missing_locations
from barograph.operators.runs import find_runs
from barograph.operators.sessions import as_spans, find_sessions
from barograph.schemas import METRICS

# HyperLogLog sketches with 2**14 buckets have a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7


def find_reporting_gaps(
    readings: DataFrame,
    now: datetime | None = None,
    gap_threshold: timedelta = 3 * HOUR,
) -> DataFrame:
    """Find per-city reporting gaps over ``gap_threshold``. Ongoing gaps have a null ``gap_end``."""
    sessions = find_sessions(
        as_spans(drop_missing_locations(readings)), ["location"], gap_threshold
    )
    next_start = lead("started_at").over(
        Window.partitionBy("location").orderBy("started_at")
    )
    effective_end = coalesce("gap_end", timestamp_literal(to_utc(now)))
    return (
        sessions.select(
            "location", col("ended_at").alias("gap_start"), next_start.alias("gap_end")
        )
        .filter(effective_end > shift_time("gap_start", gap_threshold))
        .withColumn("gap_seconds", elapsed("gap_start", effective_end))
    )


def find_flatline_periods(
    readings: DataFrame, min_readings: int = 3, min_duration: timedelta = 2 * HOUR
) -> DataFrame:
    """Find periods where all four metrics stay constant across a city's complete readings."""
    meets_min_duration = col("last_at") >= shift_time("started_at", min_duration)
    runs = find_runs(
        drop_missing_locations(readings).filter(is_not_missing(*METRICS)),
        ["location"],
        METRICS,
        keep=(col("row_count") >= min_readings) & meets_min_duration,
    )
    return runs.select(
        "location",
        "started_at",
        col("last_at").alias("ended_at"),
        col("row_count").alias("reading_count"),
        *METRICS,
    )


def range_coverage(documents: DataFrame, now: datetime | None = None) -> DataFrame:
    """Count matched and usable (no missing metrics) documents per history range and city."""
    now = to_utc(now)
    range_labels = [
        when(col("timestamp") >= timestamp_literal(range_start(name, now)), name)
        for name in TIME_RANGES
    ]
    usable_timestamp = when(is_not_missing(*METRICS), col("timestamp"))
    return (
        cast_documents(prefilter_since(documents, now - max(TIME_RANGES.values())))
        .withColumn("time_range", explode(array(*range_labels)))
        .filter(col("time_range").isNotNull())
        .groupBy("time_range", "location")
        .agg(
            count("*").alias("matched"),
            count(usable_timestamp).alias("usable"),
            F.min(usable_timestamp).alias("first_time"),
            F.max(usable_timestamp).alias("last_time"),
        )
    )


def active_cities(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of reporting and alerting cities per day and trailing week.

    Readings are aggregated into two HyperLogLog sketches per day. Weekly counts come from the
    union of the daily sketches.
    """
    # Hash the name because the sketch ignores empty strings.
    city_hash = xxhash64("location")
    daily_sketches = (
        drop_missing_locations(readings)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(city_hash, _HLL_LG_CONFIG_K).alias("reporting"),
            hll_sketch_agg(when(crosses_any(), city_hash), _HLL_LG_CONFIG_K).alias(
                "alerting"
            ),
        )
    )
    sketch_columns = ("reporting", "alerting")
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(_DAYS_PER_WEEK))))
        )
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("reading_count"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_columns
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_columns
            ),
        )
        .filter(col("reading_count").isNotNull())
    )
