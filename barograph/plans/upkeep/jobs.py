"""Backfill, merge, repair and compaction jobs. Each writes to its own stores, never the input."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barograph.functions.times import DAY
from barograph.maintenance.compaction import compact, compact_and_report
from barograph.maintenance.latest import LatestReadings
from barograph.maintenance.merge import KeyedArchive
from barograph.maintenance.repair import is_late, repair_windows, statistics_table
from barograph.operators.alerts import detect_alerts
from barograph.operators.messages import decode_messages
from barograph.operators.window_stats import STANDARD_WINDOWING, Windowing, window_stats
from barograph.plans.timeline import DELIVERY_CUTOFFS, NOW
from barograph.schemas import ALERT
from barograph.sources.archive import Archive
from barograph.sources.filesystem import run_once
from barograph.sources.stores import DATE_COLUMN
from barograph.sources.tables import Tables
from barograph.sources.topics import Subscription
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import Scratch, job_folder
from barograph.streaming.ingest import IngestStores, run_ingest
from barograph.streaming.replay import split_into_deliveries, replay


def backfill_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windowing: Windowing = STANDARD_WINDOWING,
    now: datetime = NOW,
) -> DataFrame:
    """Recompute the sliding-window statistics from the full archive and overwrite the table."""
    statistics = statistics_table(spark, f"{job_folder(spark, output_dir)}/statistics")
    windows = window_stats(Tables(spark, data_dir).readings(), windowing, now)
    statistics.replace(windows, in_time_ranges=True)
    return statistics.read()


def backfill_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Recompute alerts from the archive using the streaming rules and overwrite the table."""
    path = f"{job_folder(spark, output_dir)}/alerts"
    alerts = VersionedTable(
        spark, path, f"reading_id bigint, {ALERT}", dated_by="timestamp"
    )
    alerts.replace(detect_alerts(Tables(spark, data_dir).readings(), now))
    return alerts.read()


def repair_window_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write statistics for on-time readings, then recompute the windows affected by late data."""
    decoded = decode_messages(Tables(spark, data_dir).messages(), keep=["received_at"])
    statistics = statistics_table(spark, f"{job_folder(spark, output_dir)}/statistics")
    with Scratch(spark) as scratch:
        readings = scratch.materialize(decoded.drop("condition"))
        statistics.replace(
            window_stats(readings.filter(~is_late())), in_time_ranges=True
        )
        return repair_windows(statistics, readings).drop("computed_at")


def merge_messages_into_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic into a copy of the archive, keeping one reading per city and timestamp."""
    tables = Tables(spark, data_dir)
    archive = KeyedArchive(spark, f"{job_folder(spark, output_dir)}/archive")
    archive.start_from(tables.readings())
    archive.merge(tables.messages())
    return archive.read()


def upsert_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Seed the latest-reading table from the archive and upsert the topic in batches."""
    tables = Tables(spark, data_dir)
    latest = LatestReadings(spark, f"{job_folder(spark, output_dir)}/latest")
    latest.start_from(tables.readings())
    for batch_df in split_into_deliveries(tables.messages(), cutoffs):
        latest.upsert(batch_df)
    return latest.read()


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Remove expired and duplicate readings from a copy of the archive, and report per date."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    archive = Archive(f"{job_dir}/archive")
    run_once(
        spark,
        f"{job_dir}/copied",
        lambda: archive.append(tables.readings(), label="copy"),
    )
    return compact_and_report(spark, archive, now)


def maintain_streamed_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: timedelta = 2 * DAY,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
    now: datetime = NOW,
) -> DataFrame:
    """Stream the topic into an archive, applying retention and compaction after each replay batch.

    The archive is the output directory's ``readings`` table, so other jobs can use it as input.
    """
    job_dir = job_folder(spark, output_dir)
    compaction_times = [*sorted(cutoffs), now]
    archive = Archive(f"{job_dir}/readings.parquet")
    for run, topic in replay(
        Tables(spark, data_dir).messages(), cutoffs, f"{job_dir}/topic"
    ):
        run_ingest(
            spark, topic, IngestStores(archive), Subscription(f"{job_dir}/progress")
        )
        compact(spark, archive, compaction_times[run - 1], retention)
        archive.release_outdated(spark)
    return archive.read(spark).drop(DATE_COLUMN)
