"""Archive maintenance: retention, deduplication and small-file compaction."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, xxhash64

from barograph.functions.times import to_utc, timestamp_literal
from barograph.operators.history import TIME_RANGES
from barograph.operators.projection import replace_nan_metrics
from barograph.schemas import READING_FIELDS
from barograph.sources.archive import Archive, Snapshot
from barograph.sources.stores import DATE_COLUMN
from barograph.sources.workspace import materialize

RETENTION = max(TIME_RANGES.values())


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on all seven reading fields, keeping the smallest ``reading_id``."""
    min_id = F.min("reading_id").alias("reading_id")
    return replace_nan_metrics(readings).groupBy(*READING_FIELDS).agg(min_id)


def compact(
    spark: SparkSession,
    archive: Archive,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
) -> None:
    """Rewrite only the date partitions that have expired readings, duplicates or multiple parts.

    Replaced parts remain available to existing readers until ``Archive.release_outdated`` runs.
    """
    is_expired = col("timestamp") < timestamp_literal(to_utc(now) - retention)
    snapshot = archive.snapshot(spark)
    fragmented_dates = {day for day, parts in snapshot.items() if len(parts) > 1}
    dates_to_rewrite = fragmented_dates | _collect_dates(
        archive.read(spark, snapshot).filter(is_expired)
    )
    unchecked_dates = {
        day for day, parts in snapshot.items() if not parts[0].revision
    } - dates_to_rewrite
    dates_to_rewrite |= _find_dates_with_duplicates(
        archive.read(spark, _filter_snapshot(snapshot, unchecked_dates))
    )
    if parts_to_replace := _filter_snapshot(snapshot, dates_to_rewrite):
        archive.replace(
            parts_to_replace,
            deduplicate_readings(
                archive.read(spark, parts_to_replace).filter(~is_expired)
            ),
        )


def compact_and_report(
    spark: SparkSession,
    archive: Archive,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Compact the archive, release the replaced parts, and report the rows removed per date."""
    now = to_utc(now)
    counts_before = (
        archive.read(spark)
        .groupBy(DATE_COLUMN)
        .agg(
            count("*").alias("rows_before"),
            count_if(col("timestamp") < timestamp_literal(now - retention)).alias(
                "expired"
            ),
        )
    )
    compact(spark, archive, now, retention)

    rows_after = coalesce("count", lit(0))
    report = materialize(
        counts_before.join(
            archive.read(spark).groupBy(DATE_COLUMN).count(), DATE_COLUMN, "left"
        ).select(
            DATE_COLUMN,
            "rows_before",
            "expired",
            (col("rows_before") - col("expired") - rows_after).alias("copies_removed"),
            rows_after.alias("rows_after"),
        )
    )
    archive.release_outdated(spark)
    return report


def _filter_snapshot(snapshot: Snapshot, dates: set[str]) -> Snapshot:
    return {day: snapshot[day] for day in sorted(dates)}


def _collect_dates(df: DataFrame) -> set[str]:
    dates = df.select(col(DATE_COLUMN).cast("string")).distinct()
    return {day for (day,) in dates.collect()}


def _find_dates_with_duplicates(readings: DataFrame) -> set[str]:
    """Return the dates that contain duplicate readings.

    Only hashes are shuffled. At worst, a hash collision causes an unnecessary rewrite.
    """
    counts = (
        replace_nan_metrics(readings)
        .groupBy(DATE_COLUMN, xxhash64(*READING_FIELDS))
        .count()
    )
    return _collect_dates(counts.filter(col("count") > 1))
