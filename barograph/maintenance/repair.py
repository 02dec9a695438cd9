"""Recompute stored window statistics to include readings that arrived after the window closed."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from barograph.functions.times import period_index, shift_time
from barograph.operators.joins import null_safe_join
from barograph.operators.window_stats import STANDARD_WINDOWING, Windowing, window_stats
from barograph.schemas import WINDOW_STATS
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import Scratch, materialize

_MERGE_KEYS = ("window_start", "location")


def statistics_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the updatable table of window statistics, partitioned by date."""
    return VersionedTable(spark, path, WINDOW_STATS, dated_by="window_start")


def is_late(windowing: Windowing = STANDARD_WINDOWING) -> Column:
    """Return whether a reading reached the broker after the stream's allowed lateness."""
    return col("received_at") > shift_time("timestamp", windowing.lateness)


def repair_windows(
    stats_table: VersionedTable,
    readings: DataFrame,
    windowing: Windowing = STANDARD_WINDOWING,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert the windows that contain a late reading, and return them with their ``old_count``.

    ``readings`` must contain all readings for the period and include ``received_at``. Windows are
    fully recomputed rather than updated incrementally, so the repair is idempotent.
    """
    late_readings = readings.filter(is_late(windowing))
    affected_windows = late_readings.select(windowing.windows(), "location").select(
        col("window.start").alias("window_start"), "location"
    )
    with Scratch(readings.sparkSession) as scratch:
        nearby_readings = scratch.materialize(
            _filter_near_late_readings(readings, late_readings, windowing)
        )
        recomputed = window_stats(nearby_readings, windowing, now)
        repaired = scratch.materialize(
            null_safe_join(
                recomputed, affected_windows.distinct(), _MERGE_KEYS, "left_semi"
            )
        )
        existing = stats_table.read_dates_of(repaired)
        old_counts = existing.select(
            *_MERGE_KEYS, col("reading_count").alias("old_count")
        )
        report = materialize(
            null_safe_join(repaired, old_counts, _MERGE_KEYS, "left").fillna(
                {"old_count": 0}
            )
        )
        stats_table.replace_dates(
            null_safe_join(existing, repaired, _MERGE_KEYS, "left_anti").unionByName(
                repaired
            )
        )
    return report


def _filter_near_late_readings(
    readings: DataFrame, late_readings: DataFrame, windowing: Windowing
) -> DataFrame:
    """Return the readings close enough in time to share a window with a late reading."""
    slide_index = period_index("timestamp", windowing.slide)
    max_offset = math.ceil(windowing.size / windowing.slide) - 1
    affected_slides = late_readings.select(
        "location",
        explode(sequence(slide_index - max_offset, slide_index + max_offset)).alias(
            "step"
        ),
    )
    indexed_readings = readings.withColumn("step", slide_index)
    return null_safe_join(
        indexed_readings, affected_slides.distinct(), ["location", "step"], "left_semi"
    )
