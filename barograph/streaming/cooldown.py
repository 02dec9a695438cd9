"""Rate-limit notifications to at most one per city and alert type per cooldown period.

Each notification depends on the previous one. To avoid sending all alerts for a hot key to one
task, each alert timestamp is a graph node that points to the first one at least a cooldown later.
Notifications are the nodes reachable from the first eligible alert.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from barograph.functions.thresholds import alert_type, crosses_any
from barograph.functions.times import MINUTE, SECOND, to_micros
from barograph.operators.chains import find_reachable_nodes
from barograph.operators.folds import MIN, SUM
from barograph.operators.joins import null_safe_join
from barograph.operators.messages import decode_messages
from barograph.operators.projection import drop_missing_locations, union_by_name
from barograph.operators.running import with_running_aggregates
from barograph.sources.stores import Store
from barograph.sources.topics import Subscription, Topic
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import Scratch
from barograph.streaming.runner import run_batches

COOLDOWN = 30 * MINUTE
NOTIFICATION_SCHEMA = (
    "location string, alert_type string, timestamp timestamp, muted_before bigint"
)

_KEYS = ["location", "alert_type"]
_STATE_SCHEMA = (
    "location string, alert_type string, notified_micros bigint, muted bigint"
)


def run_cooldown(
    spark: SparkSession,
    topic: Topic,
    notification_store: Store,
    subscription: Subscription,
    cooldown: timedelta = COOLDOWN,
) -> None:
    """Append a notification for each alert at least ``cooldown`` after the previous notification.

    Other alerts are suppressed: they count toward the next notification's ``muted_before`` and
    do not extend the cooldown. State is kept in a table alongside the checkpoint rather than in
    Spark's state store, which would send all alerts for a hot key to one task.
    """
    if cooldown < SECOND:
        raise ValueError("the cooldown must be at least a second")
    state_table = VersionedTable(
        spark, f"{subscription.progress_dir}/cooldown_state", _STATE_SCHEMA
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        state_df = state_table.read()
        with Scratch(spark) as scratch:
            alert_counts_df = scratch.materialize(
                count_alerts_per_instant(decode_messages(messages_df))
            )
            summary_df = scratch.materialize(
                _summarize_new_alerts(alert_counts_df, state_df, cooldown)
            )
            nodes_df = null_safe_join(
                with_successors(alert_counts_df, cooldown),
                summary_df.drop("total"),
                _KEYS,
            )
            seeded_df = nodes_df.withColumn(
                "reached", col("node").eqNullSafe(col("first_due"))
            )
            notified_df = find_reachable_nodes(
                seeded_df.drop("first_due"), _KEYS, scratch
            )
            notification_store.append_batch(
                _build_notifications(notified_df, state_df), batch_id
            )
            state_table.replace(
                _next_state(notified_df, summary_df, state_df), batch_id
            )

    run_batches(spark, topic, subscription, "cooldown", process_batch)


def count_alerts_per_instant(readings_df: DataFrame) -> DataFrame:
    """Count ``alerts`` by city, alert type and event time (``at``, in epoch microseconds)."""
    group_columns = alert_type().alias("alert_type"), unix_micros("timestamp").alias(
        "at"
    )
    alerts_df = drop_missing_locations(readings_df).filter(crosses_any())
    return alerts_df.groupBy("location", *group_columns).agg(count("*").alias("alerts"))


def with_successors(alert_counts_df: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return each alert timestamp as a ``node``, with its count of ``earlier`` alerts and its
    ``successor``, the first alert timestamp at least ``cooldown`` later."""
    node = col("at").alias("node")
    alerts_df = alert_counts_df.select(
        *_KEYS, node, "at", "alerts", lit(True).alias("is_alert")
    )
    expiry = (col("at") + to_micros(cooldown)).alias("at")
    expiries_df = alert_counts_df.select(
        *_KEYS, node, expiry, lit(False).alias("is_alert")
    )
    timeline_df = with_running_aggregates(
        union_by_name([alerts_df, expiries_df]),
        _KEYS,
        ["at", "is_alert"],
        before={"earlier": (SUM, col("alerts"))},
        after={"following": (MIN, when(col("is_alert"), col("at")))},
    )
    return timeline_df.groupBy(*_KEYS, "node").agg(
        F.min(coalesce("earlier", lit(0))).alias("earlier"),
        F.min(when(~col("is_alert"), col("following"))).alias("successor"),
    )


def _summarize_new_alerts(
    alert_counts_df: DataFrame, state_df: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Return each key's ``total`` of new alerts and the first alert time past its cooldown."""
    last_notified = col("notified_micros")
    eligible_time = when(
        last_notified.isNull() | (col("at") >= last_notified + to_micros(cooldown)),
        col("at"),
    )
    grouped_alerts = null_safe_join(alert_counts_df, state_df, _KEYS, "left").groupBy(
        *_KEYS
    )
    return grouped_alerts.agg(
        F.min(eligible_time).alias("first_due"), F.sum("alerts").alias("total")
    )


def _build_notifications(notified_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Build notification rows. Window partitions stay small: at most one row per cooldown period."""
    previous_count = lag("earlier").over(Window.partitionBy(*_KEYS).orderBy("node"))
    initial_muted_count = col("earlier") + coalesce("muted", lit(0))
    return notified_df.join(state_df, _KEYS, "left").select(
        *_KEYS,
        timestamp_micros("node").alias("timestamp"),
        coalesce(col("earlier") - previous_count - 1, initial_muted_count).alias(
            "muted_before"
        ),
    )


def _next_state(
    notified_df: DataFrame, summary_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    last_notified_df = notified_df.groupBy(*_KEYS).agg(
        F.max("node").alias("node"), F.max("earlier").alias("earlier")
    )
    total, muted = col("total"), col("muted")
    return (
        summary_df.join(last_notified_df, _KEYS, "left")
        .join(state_df, _KEYS, "full")
        .select(
            *_KEYS,
            coalesce("node", "notified_micros").alias("notified_micros"),
            coalesce(total - col("earlier") - 1, muted + total, muted).alias("muted"),
        )
    )
