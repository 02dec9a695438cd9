"""Compare provider temperatures with sensor temperatures from the same city."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from barograph.functions.numbers import is_not_missing
from barograph.functions.times import HOUR, floor_time, shift_time
from barograph.operators.measurements import measures
from barograph.operators.messages import decode_messages
from barograph.operators.projection import drop_missing_locations, union_by_name
from barograph.operators.window_stats import STANDARD_WINDOWING
from barograph.sources.stores import ParquetStore, Store
from barograph.sources.topics import Subscription, Topic
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached
from barograph.streaming.runner import Writers, run_streaming_queries

COMPARISON_SCHEMA = (
    "location string, hour_start timestamp, feed_count bigint, sensor_count bigint, "
    "feed_temp double, sensor_temp double, difference double"
)

_KEYS = ("location", "hour_start")
_SIDES = ("feed", "sensor")
_MERGE_FUNCTIONS = {"count": F.sum, "sum": F.sum, "newest": F.max}
_OPEN_HOUR_SCHEMA = "location string, hour_start timestamp, " + ", ".join(
    f"{side}_count bigint, {side}_sum double, {side}_newest timestamp"
    for side in _SIDES
)


def run_comparison(
    spark: SparkSession,
    topic: Topic,
    measurement_store: ParquetStore,
    comparison_store: Store,
    subscription: Subscription,
    lateness: timedelta = STANDARD_WINDOWING.lateness,
) -> None:
    """Consume both streams and append their mean temperatures once per city and closed hour.

    An hourly window closes when the slower stream is ``lateness`` past its end; later rows for it
    are dropped. Open windows are kept in a state table that tracks each stream's latest event time.
    Spark would checkpoint only the global watermark and wait for both streams again after a restart.
    """
    state_table = VersionedTable(
        spark, f"{subscription.progress_dir}/open_hours", _OPEN_HOUR_SCHEMA
    )

    def is_closed(totals_df: DataFrame) -> Column:
        feed_max, sensor_max = (F.max(f"{side}_newest") for side in _SIDES)
        slower_stream_time = totals_df.agg(
            when(feed_max <= sensor_max, feed_max).when(
                sensor_max < feed_max, sensor_max
            )
        ).scalar()
        return coalesce(
            shift_time("hour_start", HOUR + lateness) <= slower_stream_time, lit(False)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        state_df = state_table.read()
        with cached(
            _merge_totals(
                union_by_name([batch_df.filter(~is_closed(state_df)), state_df])
            )
        ) as merged_df:
            comparison_store.append_batch(
                _compare_hourly_means(merged_df.filter(is_closed(merged_df))), batch_id
            )
            state_table.replace(merged_df.filter(~is_closed(merged_df)), batch_id)

    def build_writers(messages_df: DataFrame) -> Writers:
        feed_df = _as_totals(decode_messages(messages_df), "temperature_c", "feed")
        sensor_df = measurement_store.stream(spark).filter(measures("temperature_c"))
        combined_df = union_by_name([feed_df, _as_totals(sensor_df, "value", "sensor")])
        return {"comparison": combined_df.writeStream.foreachBatch(process_batch)}

    run_streaming_queries(spark, topic, subscription, build_writers)


def _as_totals(df: DataFrame, value_column: str, side: str) -> DataFrame:
    valid_df = drop_missing_locations(df).filter(
        col("timestamp").isNotNull() & is_not_missing(value_column)
    )
    return valid_df.select(
        "location",
        floor_time("timestamp", HOUR).alias("hour_start"),
        lit(1).alias(f"{side}_count"),
        col(value_column).alias(f"{side}_sum"),
        col("timestamp").alias(f"{side}_newest"),
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    aggregations = {
        f"{side}_{name}": agg_fn
        for side in _SIDES
        for name, agg_fn in _MERGE_FUNCTIONS.items()
    }
    return totals_df.groupBy(*_KEYS).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _compare_hourly_means(totals_df: DataFrame) -> DataFrame:
    feed_mean, sensor_mean = (
        col(f"{side}_sum") / col(f"{side}_count") for side in _SIDES
    )
    return totals_df.dropna(subset=["feed_count", "sensor_count"]).select(
        *_KEYS,
        "feed_count",
        "sensor_count",
        feed_mean.alias("feed_temp"),
        sensor_mean.alias("sensor_temp"),
        (sensor_mean - feed_mean).alias("difference"),
    )
