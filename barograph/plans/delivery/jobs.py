"""Jobs that detect missing, late, duplicate or stale data between the provider and the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barograph.analytics import delivery, feeds
from barograph.operators.messages import payload_bytes, get_rejected_messages
from barograph.plans.timeline import NOW
from barograph.schemas import REJECTED_MESSAGE
from barograph.sources.tables import Tables
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import job_folder


def provider_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how reliably the provider responded for each city and day."""
    return delivery.poll_health(Tables(spark, data_dir).responses())


def name_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that the provider renames, which the exact-match city filter then misses."""
    tables = Tables(spark, data_dir)
    return delivery.name_resolutions(tables.responses(), tables.watchlist())


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each message rejected by ingestion, with its raw payload, position and reason."""
    path = f"{job_folder(spark, output_dir)}/quarantine"
    quarantine = VersionedTable(spark, path, REJECTED_MESSAGE)
    quarantine.replace(get_rejected_messages(Tables(spark, data_dir).messages()))
    return quarantine.read().select(
        "message_id", "received_at", payload_bytes().alias("payload_bytes"), "reason"
    )


def cleaning_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the archive, live view and history view clean the same messages."""
    return delivery.compare_cleaning_policies(Tables(spark, data_dir).messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the topic. Ingestion ignores this data loss."""
    return delivery.offset_gaps(Tables(spark, data_dir).messages())


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile responses, topic messages and the archive to find missing or duplicate records."""
    tables = Tables(spark, data_dir)
    return delivery.reconcile(tables.responses(), tables.messages(), tables.readings())


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly delivery latency, to check that the watermark delay is long enough."""
    return delivery.delivery_delays(Tables(spark, data_dir).messages())


def feed_gaps(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """List each city's reporting gaps longer than three hours, including ongoing ones."""
    return feeds.find_reporting_gaps(Tables(spark, data_dir).readings(), now)


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flatline periods, in which the provider kept returning the same values for a city."""
    return feeds.find_flatline_periods(Tables(spark, data_dir).readings())


def approx_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cities reported and alerted, per day and over the trailing week."""
    return feeds.active_cities(Tables(spark, data_dir).readings())
