"""Audit log of what the live view displayed at each refresh."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, lit, struct, when

from barograph.functions.advisories import standard_advisories
from barograph.functions.times import floor_time, shift_time
from barograph.operators.joins import Cities, filter_by_cities
from barograph.operators.latest import greatest_per_key
from barograph.operators.messages import decode_leniently
from barograph.operators.projection import drop_missing_locations
from barograph.schemas import METRICS, READING, READING_FIELDS
from barograph.sources.stores import ParquetStore, empty_table
from barograph.sources.topics import Subscription, Topic
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached
from barograph.streaming.live import REFRESH_INTERVAL
from barograph.streaming.runner import run_batches

_ENTRY_SCHEMA = f"refresh_at timestamp, {READING}, advisories string"
_VIEW_STATE_SCHEMA = f"refresh_at timestamp, message_id bigint, {READING}"


class RefreshLog:
    """Log with one row per refresh for each city that reported since the previous refresh.

    Each row is a snapshot of the view: the city's latest reading so far, which a late message does
    not replace, and its advisory names. Refreshes are based on broker time, so processing a
    backlog produces the same log as consuming the topic live. The latest refresh stays open to
    new messages, including late arrivals from earlier refreshes, until a later one begins.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: Cities = None,
        refresh: timedelta = REFRESH_INTERVAL,
    ) -> None:
        self._spark = spark
        self._cities = cities
        self._refresh = refresh
        self._closed = ParquetStore(f"{folder}/closed", _ENTRY_SCHEMA)
        self._shown = VersionedTable(spark, f"{folder}/shown", _VIEW_STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return entries for all closed refreshes and the current state of the open one."""
        if not self._shown.exists():
            return empty_table(self._spark, _ENTRY_SCHEMA)
        state = self._shown.read()
        refresh_at = col("refresh_at")
        closed = self._closed.read(self._spark).filter(
            refresh_at < _latest_refresh_time(state)
        )
        return closed.union(
            _to_log_entries(state.filter(refresh_at == _latest_refresh_time(state)))
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add a batch to the log, skipping it if it has already been processed."""
        if self._shown.has_batch(batch_id):
            return
        state = self._shown.read()
        refresh_at = col("refresh_at")
        with cached(self._timeline(state, messages)) as timeline:
            is_logged = coalesce(refresh_at < _latest_refresh_time(state), lit(False))
            newly_closed = timeline.filter(
                ~is_logged & (refresh_at < _latest_refresh_time(timeline))
            )
            self._closed.append_batch(_to_log_entries(newly_closed), batch_id)
            self._shown.replace(
                greatest_per_key(timeline, ["location"], ["refresh_at"]), batch_id
            )

    def _timeline(self, state: DataFrame, messages: DataFrame) -> DataFrame:
        """Return each city's latest reading as of each refresh in which it reported.

        Messages are first reduced to one per city and refresh, so the window partition size is
        bounded by the number of refresh intervals.
        """
        next_refresh = shift_time(
            floor_time("received_at", self._refresh), self._refresh
        )
        readings = drop_missing_locations(
            decode_leniently(messages, keep=["received_at"])
        )
        incoming = readings.withColumn(
            "refresh_at", greatest(next_refresh, _latest_refresh_time(state))
        )
        latest = greatest_per_key(
            incoming.select(*state.columns).union(state),
            ["location", "refresh_at"],
            ["timestamp", "message_id"],
        )
        reading = struct("timestamp", "message_id", *METRICS, "condition")
        running_latest = F.max(reading).over(
            Window.partitionBy("location").orderBy("refresh_at")
        )
        timeline = filter_by_cities(latest, self._cities).withColumn(
            "reading", running_latest
        )
        return timeline.select("location", "refresh_at", "reading.*")


def run_refresh_log(
    spark: SparkSession, topic: Topic, log: RefreshLog, subscription: Subscription
) -> None:
    """Stream the topic into the log, which must always use its original checkpoint directory."""
    run_batches(spark, topic, subscription, "refresh_log", log.add)


def _latest_refresh_time(df: DataFrame) -> Column:
    return df.agg(F.max("refresh_at")).scalar()


def _to_log_entries(state: DataFrame) -> DataFrame:
    active_names = [
        when(advisory.holds, advisory.name) for advisory in standard_advisories()
    ]
    advisories = concat_ws(",", *active_names).alias("advisories")
    return state.select("refresh_at", *READING_FIELDS, advisories)
