"""Ingest jobs that move readings from API responses through the topic into the three stores."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from barograph.operators.history import load_history
from barograph.operators.messages import decode_messages, encode_messages
from barograph.operators.projection import union_by_name
from barograph.operators.responses import validate_responses
from barograph.plans.timeline import DELIVERY_CUTOFFS, NOW
from barograph.schemas import READING_FIELDS
from barograph.sources.archive import Archive
from barograph.sources.stores import DATE_COLUMN, ParquetStore
from barograph.sources.tables import Tables
from barograph.sources.topics import JsonLinesTopic, Subscription
from barograph.sources.workspace import job_folder
from barograph.streaming.ingest import (
    IngestStores,
    alert_store,
    publish_responses,
    run_ingest,
    run_publisher,
    statistics_store,
)
from barograph.streaming.live import run_live_view
from barograph.streaming.replay import replay

_RUN_TOTALS_SCHEMA = "run int, archived bigint, windows bigint, alerts bigint"


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each provider response into a reading, or report its rejection reason."""
    return validate_responses(Tables(spark, data_dir).responses())


def publish_weather_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid provider responses as JSON messages and return the decoded messages."""
    topic = JsonLinesTopic(f"{job_folder(spark, output_dir)}/topic")
    publish_responses(spark, Tables(spark, data_dir).response_store(), topic)
    return decode_messages(topic.read(spark))


def stream_publish_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally publish responses added since the last run and return the decoded topic."""
    job_dir = job_folder(spark, output_dir)
    topic = JsonLinesTopic(f"{job_dir}/topic")
    run_publisher(
        spark, Tables(spark, data_dir).response_store(), topic, f"{job_dir}/progress"
    )
    return decode_messages(topic.read(spark))


def replay_archive_as_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the full archive, e.g. for a new consumer, and return the decoded messages."""
    topic = JsonLinesTopic(f"{job_folder(spark, output_dir)}/topic")
    topic.publish(encode_messages(Tables(spark, data_dir).readings()))
    return decode_messages(topic.read(spark))


def ingest_weather_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the archive, statistics and alert stores, and count rows per city."""
    job_dir = job_folder(spark, output_dir)
    stores = IngestStores.under(job_dir)
    run_ingest(
        spark, Tables(spark, data_dir).topic(), stores, _earliest_subscription(job_dir)
    )
    stored_df = _stored_rows(spark, stores)
    count_columns = stored_df.drop("location").columns
    return stored_df.groupBy("location").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def stream_archive_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream every decodable reading from the topic into the archive."""
    job_dir = job_folder(spark, output_dir)
    stores = IngestStores(archive=Archive(f"{job_dir}/archive"))
    run_ingest(
        spark, Tables(spark, data_dir).topic(), stores, _earliest_subscription(job_dir)
    )
    return stores.archive.read(spark).select(*READING_FIELDS)


def stream_window_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the stream over five-minute windows, writing each window once it has closed."""
    job_dir = job_folder(spark, output_dir)
    stores = IngestStores(statistics=statistics_store(f"{job_dir}/statistics"))
    run_ingest(
        spark, Tables(spark, data_dir).topic(), stores, _earliest_subscription(job_dir)
    )
    return stores.statistics.read(spark).drop("computed_at", DATE_COLUMN)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an alert with a type and severity for each streamed reading crossing a threshold."""
    job_dir = job_folder(spark, output_dir)
    stores = IngestStores(alerts=alert_store(f"{job_dir}/alerts"))
    run_ingest(
        spark, Tables(spark, data_dir).topic(), stores, _earliest_subscription(job_dir)
    )
    return stores.alerts.read(spark).drop("detected_at", DATE_COLUMN)


def stream_late_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Replay the topic in batches, aggregating late readings only into windows still open."""
    job_dir = job_folder(spark, output_dir)
    stores = IngestStores(statistics=statistics_store(f"{job_dir}/statistics"))
    for _, topic in replay(
        Tables(spark, data_dir).messages(), cutoffs, f"{job_dir}/topic"
    ):
        run_ingest(spark, topic, stores, _earliest_subscription(job_dir))
    return stores.statistics.read(spark).select(
        "window_start", "window_end", "location", "reading_count", "avg_temp"
    )


def resume_ingest_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Resume ingest from its checkpoint for each replay batch and report row counts per run."""
    job_dir = job_folder(spark, output_dir)
    stores = IngestStores.under(job_dir)
    batches = replay(Tables(spark, data_dir).messages(), cutoffs, f"{job_dir}/topic")
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("archived", "windows", "alerts")
    ]
    totals = ParquetStore(f"{job_dir}/totals", _RUN_TOTALS_SCHEMA)
    for run, topic in batches:
        run_ingest(spark, topic, stores, _earliest_subscription(job_dir))
        totals.append_batch(
            _stored_rows(spark, stores).agg(lit(run).alias("run"), *sum_exprs), run
        )
    return totals.read(spark)


def responses_to_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_range: str = "24h",
    now: datetime = NOW,
) -> DataFrame:
    """Publish the responses, stream them into an archive, and query it for watchlist cities."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    topic = JsonLinesTopic(f"{job_dir}/topic")
    archive = Archive(f"{job_dir}/archive")
    run_publisher(spark, tables.response_store(), topic, f"{job_dir}/progress")
    run_ingest(
        spark, topic, IngestStores(archive=archive), _earliest_subscription(job_dir)
    )
    return load_history(spark, archive, time_range, tables.watchlist(), now).drop(
        "reading_id"
    )


def responses_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_range: str = "24h",
    now: datetime = NOW,
) -> DataFrame:
    """Run producer, ingest, live view and history on one topic; summarise each watchlist city."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    topic = JsonLinesTopic(f"{job_dir}/topic")
    stores = IngestStores.under(job_dir)
    cities = tables.watchlist()
    run_publisher(spark, tables.response_store(), topic, f"{job_dir}/progress")
    run_ingest(spark, topic, stores, _earliest_subscription(job_dir))
    view = run_live_view(
        spark, topic, f"{job_dir}/live", cities, refresh=None, start="earliest"
    )
    history = load_history(spark, stores.archive, time_range, cities, now)

    history_counts = history.groupBy("location").agg(
        count("reading_id").alias("history_rows")
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("archived", "history_rows", "alerts", "windows")
    )
    totals = (
        union_by_name([_stored_rows(spark, stores), history_counts])
        .fillna(0)
        .groupBy("location")
        .agg(*sum_exprs)
    )
    latest = view.latest().select("location", col("timestamp").alias("latest_at"))
    return latest.join(totals, "location")


def _earliest_subscription(job_dir: str) -> Subscription:
    return Subscription(f"{job_dir}/progress", start="earliest")


def _stored_rows(spark: SparkSession, stores: IngestStores) -> DataFrame:
    """Union the three stores, projecting each row to its location and counter increments."""
    one = lit(1)
    archived = stores.archive.read(spark).select("location", one.alias("archived"))
    windows = stores.statistics.read(spark).select(
        "location",
        one.alias("windows"),
        col("reading_count").alias("windowed_readings"),
    )
    alerts = stores.alerts.read(spark).select("location", one.alias("alerts"))
    return union_by_name([archived, windows, alerts]).fillna(0)
