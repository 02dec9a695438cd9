"""Alarms for cities that have stopped reporting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from barograph.functions.times import HOUR, shift_time
from barograph.operators.messages import decode_messages
from barograph.operators.projection import drop_missing_locations
from barograph.operators.sessions import as_spans, find_sessions
from barograph.operators.window_stats import STANDARD_WINDOWING
from barograph.sources.stores import Store
from barograph.sources.topics import Subscription, Topic
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached
from barograph.streaming.runner import run_batches

SILENCE_THRESHOLD = 2 * HOUR
ALARM_SCHEMA = (
    "location string, active_from timestamp, last_seen timestamp, alarm_at timestamp, "
    "reading_count bigint"
)

_SESSION_SCHEMA = (
    "location string, started_at timestamp, ended_at timestamp, reading_count bigint"
)


def run_silence_alarms(
    spark: SparkSession,
    topic: Topic,
    alarm_store: Store,
    subscription: Subscription,
    gap: timedelta = SILENCE_THRESHOLD,
    lateness: timedelta = STANDARD_WINDOWING.lateness,
) -> None:
    """Append an alarm for each city session that is followed by no readings for ``gap``.

    An alarm fires once the maximum event time across all cities is more than ``lateness`` past
    its due time. A reading so late that its own alarm would already have fired is dropped.

    Open sessions are stored in a table next to the checkpoint. Spark's session windows would send
    all of a busy city's readings to one task, and their watermark has only millisecond precision.
    """
    state_table = VersionedTable(
        spark, f"{subscription.progress_dir}/open_stretches", _SESSION_SCHEMA
    )

    def is_expired(sessions: DataFrame) -> Column:
        max_event_time = sessions.agg(F.max("ended_at")).scalar()
        return coalesce(
            shift_time("ended_at", gap + lateness) < max_event_time, lit(False)
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        open_sessions = state_table.read()
        new_spans = (
            as_spans(drop_missing_locations(decode_messages(messages)))
            .withColumn("reading_count", lit(1))
            .select(*open_sessions.columns)
            .filter(~is_expired(open_sessions))
        )
        spans = new_spans.unionByName(open_sessions)
        with cached(
            find_sessions(spans, ["location"], gap, {"reading_count": F.sum})
        ) as sessions:
            alarms = sessions.filter(is_expired(sessions)).select(
                "location",
                col("started_at").alias("active_from"),
                col("ended_at").alias("last_seen"),
                shift_time("ended_at", gap).alias("alarm_at"),
                "reading_count",
            )
            alarm_store.append_batch(alarms, batch_id)
            state_table.replace(sessions.filter(~is_expired(sessions)), batch_id)

    run_batches(spark, topic, subscription, "silence", process_batch)
