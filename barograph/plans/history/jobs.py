"""Range queries on stored readings, and migration of untyped documents to a partitioned table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barograph.analytics.feeds import range_coverage
from barograph.maintenance.migration import (
    history_table,
    migrate_documents,
    summarize_history_table,
)
from barograph.operators.history import load_history, select_history
from barograph.operators.joins import filter_by_cities
from barograph.operators.latest import last_condition_per_city, latest_per_city
from barograph.operators.series import (
    DEFAULT_METRIC,
    sort_by_time,
    select_metric,
    to_long_form,
)
from barograph.plans.timeline import NOW
from barograph.schemas import DOCUMENT
from barograph.sources.documents import DocumentFolder
from barograph.sources.filesystem import run_once
from barograph.sources.tables import Tables
from barograph.sources.topics import Subscription
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import job_folder
from barograph.streaming.ingest import IngestStores, run_ingest


def history_view(
    spark: SparkSession, data_dir: str, time_range: str = "30d", now: datetime = NOW
) -> DataFrame:
    """List the cleaned documents for watchlist cities within a time range, oldest first."""
    tables = Tables(spark, data_dir)
    return load_history(
        spark, tables.document_store(), time_range, tables.watchlist(), now
    )


def mixed_store_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_range: str = "7d",
    now: datetime = NOW,
) -> DataFrame:
    """Stream the topic into a store of older documents, then query a time range across both."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    store = DocumentFolder(f"{job_dir}/readings.documents")
    run_once(
        spark, f"{job_dir}/imported", lambda: store.import_documents(tables.documents())
    )
    run_ingest(
        spark, tables.topic(), IngestStores(store), Subscription(f"{job_dir}/progress")
    )
    return load_history(spark, store, time_range, tables.watchlist(), now)


def history_trend_series(
    spark: SparkSession, data_dir: str, time_range: str = "7d", now: datetime = NOW
) -> DataFrame:
    """Return the data for the four history charts as one long-form table."""
    tables = Tables(spark, data_dir)
    history = select_history(tables.documents(), time_range, tables.watchlist(), now)
    return to_long_form(history, keep=["object_id"])


def history_range_coverage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report how much usable history each city has in each selectable range."""
    return range_coverage(Tables(spark, data_dir).documents(), now)


def build_history_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the documents to a typed, date-partitioned table and summarise its contents."""
    job_dir = job_folder(spark, output_dir)
    history = history_table(spark, f"{job_dir}/history")
    rejects = VersionedTable(spark, f"{job_dir}/rejects", DOCUMENT)
    migrate_documents(Tables(spark, data_dir).documents(), history, rejects)
    return summarize_history_table(history.read())


def metric_series(
    spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Extract one metric for the chart comparing watchlist cities, oldest first."""
    tables = Tables(spark, data_dir)
    watchlist_readings = filter_by_cities(tables.readings(), tables.watchlist())
    return sort_by_time(select_metric(watchlist_readings, metric, keep=["reading_id"]))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived reading for each city, ordered by city."""
    return latest_per_city(Tables(spark, data_dir).readings()).orderBy("location")


def last_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's last known condition and how stale it is."""
    return last_condition_per_city(Tables(spark, data_dir).readings())
