"""Live dashboard jobs for watchlist cities, using the dashboard's lenient cleaning policy."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barograph.operators.messages import decode_leniently
from barograph.operators.series import get_recent_feed
from barograph.plans.timeline import DELIVERY_CUTOFFS
from barograph.schemas import READING_FIELDS
from barograph.sources.stores import ParquetStore
from barograph.sources.tables import Tables
from barograph.sources.topics import Subscription
from barograph.sources.workspace import job_folder
from barograph.streaming.live import LiveView, run_live_view
from barograph.streaming.refresh_log import RefreshLog, run_refresh_log
from barograph.streaming.replay import replay


def clean_live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages leniently, filling missing values instead of dropping or nulling them."""
    return decode_leniently(Tables(spark, data_dir).messages())


def live_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return the latest reading for each watchlist city."""
    return _run_live_view_once(spark, data_dir, output_dir).latest()


def live_advisories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return the active heat, storm and wind advisories."""
    return _run_live_view_once(spark, data_dir, output_dir).advisories()


def live_condition_banner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return the prevailing condition across watchlist cities."""
    return _run_live_view_once(spark, data_dir, output_dir).banner()


def live_recent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the 200 latest messages to watchlist cities and return them newest first."""
    tables = Tables(spark, data_dir)
    feed = get_recent_feed(decode_leniently(tables.messages()), tables.watchlist())
    return feed.select("message_id", "feed_rank", *READING_FIELDS)


def live_chart_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Refresh the live view after each replay batch and return the chart points per refresh."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    cities = tables.watchlist()
    chart_store = ParquetStore(f"{job_dir}/charts_shown")
    for run, topic in replay(tables.messages(), cutoffs, f"{job_dir}/topic"):
        view = run_live_view(
            spark, topic, job_dir, cities, refresh=None, start="earliest"
        )
        chart_store.append_batch(
            view.charts().select(lit(run).alias("refresh"), "*"), run
        )
    return chart_store.read(spark)


def live_refresh_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    joined_at: datetime = DELIVERY_CUTOFFS[0],
) -> DataFrame:
    """Subscribe to the replayed topic at the latest offset and log each subsequent refresh."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    log = RefreshLog(spark, f"{job_dir}/refreshes", tables.watchlist())
    subscription = Subscription(f"{job_dir}/progress", start="latest")
    for _, topic in replay(tables.messages(), [joined_at], f"{job_dir}/topic"):
        run_refresh_log(spark, topic, log, subscription)
    return log.read()


def _run_live_view_once(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LiveView:
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    return run_live_view(
        spark,
        tables.topic(),
        job_dir,
        tables.watchlist(),
        refresh=None,
        start="earliest",
    )
