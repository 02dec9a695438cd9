"""Live view tables that back the dashboard of watched cities."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from barograph.functions.times import SECOND
from barograph.operators.alerts import detect_advisories
from barograph.operators.joins import Cities, filter_by_cities
from barograph.operators.latest import condition_vote, condition_banner
from barograph.operators.messages import decode_leniently
from barograph.operators.projection import drop_missing_locations, unpivot_metrics
from barograph.operators.series import get_latest_readings, get_recent_feed
from barograph.schemas import METRICS, READING, READING_FIELDS
from barograph.sources.topics import Subscription, Topic
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached
from barograph.streaming.runner import run_batches

REFRESH_INTERVAL = 10 * SECOND

_CITY_STATE_SCHEMA = (
    f"message_id bigint, {READING}, "
    "vote struct<timestamp timestamp, message_id bigint, condition string>"
)
_ADVISORY_SCHEMA = "location string, advisory string, timestamp timestamp, value double, message string"
_BANNER_SCHEMA = "condition string, votes bigint, voters bigint, icon string"
_FEED_SCHEMA = f"message_id bigint, feed_rank int, received_at timestamp, {READING}"
_CHART_POINT_SCHEMA = (
    "message_id bigint, feed_rank int, timestamp timestamp, location string, "
    "metric string, value double"
)


class LiveView:
    """Dashboard tables: the latest reading per watched city, active advisories, the condition
    banner, and the raw feed with its charts."""

    def __init__(self, spark: SparkSession, folder: str, cities: Cities = None) -> None:
        self._cities = cities
        self._state = VersionedTable(spark, f"{folder}/latest", _CITY_STATE_SCHEMA)
        self._advisories = VersionedTable(
            spark, f"{folder}/advisories", _ADVISORY_SCHEMA
        )
        self._banner = VersionedTable(spark, f"{folder}/banner", _BANNER_SCHEMA)
        self._feed = VersionedTable(spark, f"{folder}/feed", _FEED_SCHEMA)
        self._charts = VersionedTable(spark, f"{folder}/charts", _CHART_POINT_SCHEMA)

    def latest(self) -> DataFrame:
        """Return the latest readings, ordered by city."""
        readings = self._state.read().select(
            "location", "timestamp", *METRICS, "condition"
        )
        return readings.orderBy("location")

    def advisories(self) -> DataFrame:
        """Return the active advisories for the latest readings."""
        return self._advisories.read()

    def banner(self) -> DataFrame:
        """Return the prevailing condition as one row, with no votes before the first refresh."""
        return (
            self._banner.read()
            if self._banner.exists()
            else condition_banner(self._votes())
        )

    def feed(self) -> DataFrame:
        """Return the most recent messages, filtered to watched cities, newest first."""
        filtered_feed = filter_by_cities(self._feed.read(), self._cities).orderBy(
            "feed_rank"
        )
        return filtered_feed.select("message_id", "feed_rank", *READING_FIELDS)

    def charts(self) -> DataFrame:
        """Return the feed as chart points, one per message and metric."""
        return self._charts.read()

    def refresh(self, messages: DataFrame) -> None:
        """Update all tables from a batch of messages.

        Each table keeps the latest of its existing and incoming rows, so updates are idempotent
        and independent of delivery order.
        """
        decoded = decode_leniently(messages, keep=["received_at"]).drop("time_filled")
        with cached(decoded) as readings:
            self._refresh_cities(readings.drop("received_at"))
            self._refresh_feed(readings)

    def _refresh_feed(self, readings: DataFrame) -> None:
        """Update the feed and charts. Unwatched cities count toward the feed limit, so are kept."""
        existing = self._feed.read().select(*readings.columns)
        self._feed.replace(
            get_recent_feed(
                get_latest_readings(readings).exceptAll(existing).union(existing)
            )
        )
        id_columns = ["message_id", "feed_rank", "timestamp", "location"]
        self._charts.replace(
            unpivot_metrics(
                filter_by_cities(self._feed.read(), self._cities), id_columns
            )
        )

    def _refresh_cities(self, readings: DataFrame) -> None:
        reading = struct("timestamp", "message_id", *METRICS, "condition")
        latest_per_city = (
            drop_missing_locations(readings)
            .withColumn("vote", condition_vote("message_id"))
            .unionByName(self._state.read())
            .groupBy("location")
            .agg(F.max(reading).alias("reading"), F.max("vote").alias("vote"))
            .select("location", "reading.*", "vote")
        )
        self._state.replace(filter_by_cities(latest_per_city, self._cities))
        self._advisories.replace(detect_advisories(self._state.read()))
        self._banner.replace(condition_banner(self._votes()))

    def _votes(self) -> DataFrame:
        return self._state.read().select("vote.condition")


def run_live_view(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    cities: Cities = None,
    refresh: timedelta | None = REFRESH_INTERVAL,
    start: str = "latest",
    max_per_refresh: int | None = None,
) -> LiveView:
    """Keep the view in ``folder`` updated. With ``refresh=None``, catch up once and return it."""
    view = LiveView(spark, folder, cities)
    subscription = Subscription(f"{folder}/progress", start, refresh, max_per_refresh)
    run_batches(
        spark, topic, subscription, "live_view", lambda batch, _: view.refresh(batch)
    )
    return view
