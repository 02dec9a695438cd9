"""Deduplicate and archive a stream that may deliver readings more than once."""

from pyspark.sql import DataFrame, SparkSession

from barograph.maintenance.compaction import deduplicate_readings
from barograph.operators.joins import null_safe_join
from barograph.operators.messages import decode_with_reading_ids
from barograph.schemas import READING_FIELDS
from barograph.sources.archive import Archive
from barograph.sources.topics import Subscription, Topic
from barograph.sources.workspace import cached
from barograph.streaming.runner import run_batches


def run_deduplicated_archive(
    spark: SparkSession, topic: Topic, archive: Archive, subscription: Subscription
) -> None:
    """Archive each distinct reading once, no matter how late it or its duplicates arrive.

    Each batch is anti-joined against the archive, scanning only the batch's own dates and times.
    Deduplicating in Spark's state store would need either a watermark, which drops late readings,
    or unbounded state.
    """

    def archive_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_readings(decode_with_reading_ids(messages, batch_id))
        ) as readings:
            new_readings = null_safe_join(
                readings, archive.read_around(readings), READING_FIELDS, "left_anti"
            )
            archive.append_batch(new_readings, batch_id)

    run_batches(spark, topic, subscription, "unique_archive", archive_batch)
