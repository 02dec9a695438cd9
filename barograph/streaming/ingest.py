"""Publish provider responses and ingest them into the archive, statistics and alert stores."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barograph import schemas
from barograph.maintenance.compaction import RETENTION, compact
from barograph.operators.alerts import detect_alerts
from barograph.operators.messages import (
    decode_messages,
    encode_messages,
    decode_with_reading_ids,
    get_rejected_messages,
)
from barograph.operators.responses import responses_to_readings
from barograph.operators.window_stats import STANDARD_WINDOWING, Windowing, window_stats
from barograph.sources.archive import Archive
from barograph.sources.documents import MongoDocuments
from barograph.sources.stores import ParquetStore, Store
from barograph.sources.topics import Subscription, Topic, WritableTopic
from barograph.sources.workspace import cached
from barograph.streaming.runner import Writers, run_streaming_queries, run_queries

_BATCHES_PER_MERGE = 100


@dataclass(frozen=True)
class IngestStores:
    """Sinks for the ingest job. Stores set to ``None`` are skipped.

    ``quarantine`` receives messages that cannot be decoded, which are otherwise dropped.
    """

    archive: Archive | MongoDocuments | None = None
    statistics: Store | None = None
    alerts: Store | None = None
    quarantine: Store | None = None

    @classmethod
    def under(cls, folder: str) -> "IngestStores":
        """Create date-partitioned Parquet archive, statistics and alert stores in ``folder``."""
        return cls(
            Archive(f"{folder}/archive"),
            statistics_store(f"{folder}/statistics"),
            alert_store(f"{folder}/alerts"),
        )


@dataclass(frozen=True)
class MaintenancePolicy:
    """Archive compaction interval (in batches) and retention period for a running ingest job."""

    every_batches: int
    retention: timedelta = RETENTION

    def after_batch(self, spark: SparkSession, archive: Archive, batch_id: int) -> None:
        """Compact when due. Superseded parts are released one cycle later so readers can finish."""
        if (batch_id + 1) % self.every_batches == 0:
            archive.release_outdated(spark)
            compact(spark, archive, retention=self.retention)


def statistics_store(path: str) -> ParquetStore:
    """Create a Parquet store for window statistics."""
    return ParquetStore(path, schemas.WINDOW_STATS, dated_by="window_start")


def alert_store(path: str) -> ParquetStore:
    """Create a Parquet store for alerts."""
    return ParquetStore(path, schemas.ALERT, dated_by="timestamp")


def publish_responses(
    spark: SparkSession, source: Store, destination: WritableTopic
) -> None:
    """Publish one message per usable provider response. Failed polls are skipped."""
    destination.publish(encode_messages(responses_to_readings(source.read(spark))))


def run_publisher(
    spark: SparkSession,
    source: ParquetStore,
    destination: WritableTopic,
    progress_dir: str,
    every: timedelta | None = None,
) -> None:
    """Like :func:`publish_responses`, but stream the source and publish only new responses.

    Published IDs are partitioned by fetch date. A redelivered response keeps its timestamp no
    matter how late it arrives, so each batch deduplicates against only its own dates and times.
    """
    published = Archive(
        f"{progress_dir}/published", "response_id bigint, timestamp timestamp"
    )

    def publish_batch(responses: DataFrame, batch_id: int) -> None:
        with cached(responses_to_readings(responses, keep=["response_id"])) as readings:
            new_readings = readings.join(
                published.read_around(readings), "response_id", "left_anti"
            )
            destination.publish_batch(encode_messages(new_readings), batch_id)
            published.append_batch(new_readings, batch_id)
        if (batch_id + 1) % _BATCHES_PER_MERGE == 0:
            published.merge_parts(spark)
            published.release_outdated(spark)

    writer = source.stream(spark).writeStream.foreachBatch(publish_batch)
    run_queries({"publisher": writer}, Subscription(progress_dir, every=every))


def run_ingest(
    spark: SparkSession,
    topic: Topic,
    stores: IngestStores,
    subscription: Subscription,
    windowing: Windowing = STANDARD_WINDOWING,
    upkeep: MaintenancePolicy | None = None,
) -> None:
    """Decode the topic and append readings with IDs, finalized windows and alerts to the stores.

    Each store has its own query and checkpoint, so it can be rebuilt independently.
    Only the statistics use a watermark; late readings are still archived and checked for alerts.
    """
    if stores == IngestStores():
        raise ValueError("the ingest needs at least one store")
    if upkeep and type(stores.archive) is not Archive:
        raise ValueError("only a typed archive can be compacted")

    def archive_batch(messages: DataFrame, batch_id: int) -> None:
        stores.archive.append_batch(
            decode_with_reading_ids(messages, batch_id), batch_id
        )
        if upkeep:
            upkeep.after_batch(spark, stores.archive, batch_id)

    def build_writers(messages: DataFrame) -> Writers:
        readings, writers = decode_messages(messages), {}
        if stores.archive:
            writers["archive"] = messages.writeStream.foreachBatch(archive_batch)
        if stores.statistics:
            windows = window_stats(readings, windowing)
            writers["statistics"] = stores.statistics.stream_writer(windows)
        if stores.alerts:
            writers["alerts"] = stores.alerts.stream_writer(detect_alerts(readings))
        if stores.quarantine:
            writers["quarantine"] = stores.quarantine.stream_writer(
                get_rejected_messages(messages)
            )
        return writers

    run_streaming_queries(spark, topic, subscription, build_writers)
