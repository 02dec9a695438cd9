"""Sessionization: group activity into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from barograph.functions.times import floor_time, shift_time
from barograph.operators.runs import Measures


def as_spans(df: DataFrame, time: str = "timestamp") -> DataFrame:
    """Convert point events to zero-length spans."""
    return df.withColumns({"started_at": col(time), "ended_at": col(time)})


def find_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge spans (``started_at`` to ``ended_at``) that are at most ``gap`` apart into sessions.

    Spans that start in the same ``gap``-sized time bucket always share a session, so they are
    pre-aggregated before any shuffle. The window then sees one row per bucket, even for hot keys.
    """
    agg_funcs = {"started_at": F.min, "ended_at": F.max, **(measures or {})}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bucketed_df = spans.groupBy(
        *keys, floor_time("started_at", gap).alias("_period")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_period")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        bucketed_df.withColumn(
            "_after_pause", col("started_at") > shift_time(max_previous_end, gap)
        )
        .withColumn("_session", count_if("_after_pause").over(cumulative_window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
