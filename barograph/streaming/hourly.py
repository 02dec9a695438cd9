"""Incremental hourly aggregates per city, updated as late readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from barograph.functions.thresholds import crosses_any
from barograph.functions.times import HOUR, floor_time
from barograph.operators.messages import decode_messages
from barograph.sources.topics import Subscription, Topic
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached
from barograph.streaming.runner import run_batches

_KEYS = ("location", "hour_start")
_TOTALS_SCHEMA = (
    "location string, hour_start timestamp, reading_count bigint, temp_count bigint, "
    "temp_sum double, min_temp double, max_temp double, alerts bigint"
)


class HourlySummary:
    """Hourly summary table. Stores sums instead of averages to allow incremental updates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _TOTALS_SCHEMA, dated_by="hour_start")

    def read(self) -> DataFrame:
        """Return the reading count, temperature statistics and alert count per city and hour."""
        avg_temp = try_divide("temp_sum", "temp_count").alias("avg_temp")
        return self._table.read().select(
            *_KEYS, "reading_count", avg_temp, "min_temp", "max_temp", "alerts"
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a batch idempotently, overwriting only the affected date partitions."""
        if self._table.has_batch(batch_id):
            return
        with cached(_hourly_totals(decode_messages(messages))) as batch_totals:
            existing_totals = self._table.read_dates_of(batch_totals)
            sum_columns = ("reading_count", "temp_count", "temp_sum", "alerts")
            merged = (
                batch_totals.unionByName(existing_totals)
                .groupBy(*_KEYS)
                .agg(
                    *(F.sum(name).alias(name) for name in sum_columns),
                    F.min("min_temp").alias("min_temp"),
                    F.max("max_temp").alias("max_temp"),
                )
            )
            self._table.replace_dates(merged, batch_id)


def run_hourly_summary(
    spark: SparkSession,
    topic: Topic,
    summary: HourlySummary,
    subscription: Subscription,
) -> None:
    """Run the streaming query that updates the hourly summary.

    State lives in the table, so late readings are never dropped and nothing accumulates in memory.
    The table tracks batch IDs, so it must always be used with its original checkpoint directory.
    """
    run_batches(spark, topic, subscription, "hourly_summary", summary.add)


def _hourly_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "location", floor_time("timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("reading_count"),
        count("temperature_c").alias("temp_count"),
        F.sum("temperature_c").alias("temp_sum"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        count_if(crosses_any()).alias("alerts"),
    )
