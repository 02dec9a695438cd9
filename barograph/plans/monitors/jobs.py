"""Stateful streaming jobs: deduplication, cooldowns, inactivity alarms and hourly aggregates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barograph.plans.timeline import DELIVERY_CUTOFFS
from barograph.schemas import READING_FIELDS
from barograph.sources.archive import Archive
from barograph.sources.stores import ParquetStore
from barograph.sources.tables import Tables
from barograph.sources.topics import Subscription
from barograph.sources.workspace import job_folder
from barograph.streaming.comparison import COMPARISON_SCHEMA, run_comparison
from barograph.streaming.cooldown import NOTIFICATION_SCHEMA, run_cooldown
from barograph.streaming.hourly import HourlySummary, run_hourly_summary
from barograph.streaming.replay import replay
from barograph.streaming.silence import ALARM_SCHEMA, run_silence_alarms
from barograph.streaming.unique import run_deduplicated_archive


def stream_unique_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Replay the topic in batches and archive the deduplicated readings."""
    job_dir = job_folder(spark, output_dir)
    archive = Archive(f"{job_dir}/archive")
    for _, topic in replay(
        Tables(spark, data_dir).messages(), cutoffs, f"{job_dir}/topic"
    ):
        run_deduplicated_archive(
            spark, topic, archive, Subscription(f"{job_dir}/progress")
        )
    return archive.read(spark).select(*READING_FIELDS)


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit at most one notification every 30 minutes per city and alert type."""
    job_dir = job_folder(spark, output_dir)
    notifications = ParquetStore(f"{job_dir}/notifications", NOTIFICATION_SCHEMA)
    topic = Tables(spark, data_dir).topic()
    run_cooldown(spark, topic, notifications, Subscription(f"{job_dir}/progress"))
    return notifications.read(spark)


def stream_silent_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alarm whenever a city stops reporting for two hours."""
    job_dir = job_folder(spark, output_dir)
    alarms = ParquetStore(f"{job_dir}/alarms", ALARM_SCHEMA)
    topic = Tables(spark, data_dir).topic()
    run_silence_alarms(spark, topic, alarms, Subscription(f"{job_dir}/progress"))
    return alarms.read(spark)


def stream_hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert the hourly summary for each replay batch, updating hours that get late readings."""
    job_dir = job_folder(spark, output_dir)
    summary = HourlySummary(spark, f"{job_dir}/hourly")
    for _, topic in replay(
        Tables(spark, data_dir).messages(), cutoffs, f"{job_dir}/topic"
    ):
        run_hourly_summary(spark, topic, summary, Subscription(f"{job_dir}/progress"))
    return summary.read()


def stream_sensor_feed_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the provider stream with the sensor stream per city and hour."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    comparisons = ParquetStore(f"{job_dir}/comparisons", COMPARISON_SCHEMA)
    subscription = Subscription(f"{job_dir}/progress")
    run_comparison(
        spark, tables.topic(), tables.measurement_store(), comparisons, subscription
    )
    return comparisons.read(spark)
