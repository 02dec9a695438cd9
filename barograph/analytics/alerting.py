"""Historical reports on the alerts and advisories raised by archived readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from barograph.functions import thresholds
from barograph.functions.advisories import standard_advisories
from barograph.functions.times import HOUR, MINUTE, period_index, period_start, utc_date
from barograph.operators.joins import null_safe_join
from barograph.operators.projection import drop_missing_locations, replace_nan_metrics
from barograph.operators.runs import find_runs
from barograph.operators.sessions import as_spans, find_sessions

_CONTEXT_AVG_COLUMNS = {
    "avg_temp": "temperature_c",
    "avg_humidity": "humidity",
    "avg_pressure": "pressure_mb",
}


def daily_alert_counts(readings: DataFrame) -> DataFrame:
    """Count alerts per city, day, type and severity, with their share of the city's daily readings.

    Readings without an alert form an extra group, so a single pass also yields the totals.
    """
    alert_counts = readings.groupBy(
        "location",
        utc_date("timestamp").alias("event_date"),
        thresholds.alert_type().alias("alert_type"),
        thresholds.severity().alias("severity"),
    ).agg(
        count("*").alias("alerts"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    daily_total = F.sum("alerts").over(Window.partitionBy("location", "event_date"))
    return alert_counts.select(
        "location",
        "event_date",
        "alert_type",
        "severity",
        "alerts",
        (col("alerts") / daily_total).alias("share"),
        "first_at",
        "last_at",
    ).filter(col("alert_type").isNotNull())


def sessionize_alerts(
    readings: DataFrame, session_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Group alerts into sessions per city and type, using ``session_gap`` as the inactivity gap."""
    value = thresholds.alert_value()
    alerts = _get_alerts_with_type(readings).withColumns(
        {
            "alerts": lit(1),
            "critical_alerts": (thresholds.severity() == "CRITICAL").cast("int"),
            "lowest": value,
            "highest": value,
        }
    )
    sessions = find_sessions(
        as_spans(alerts),
        ["location", "alert_type"],
        session_gap,
        {"alerts": F.sum, "critical_alerts": F.sum, "lowest": F.min, "highest": F.max},
    )
    upper_limit_types = [
        rule.alert_type for rule in thresholds.ALERT_RULES if rule.comparison == ">"
    ]
    peak = when(col("alert_type").isin(upper_limit_types), col("highest")).otherwise(
        col("lowest")
    )
    return sessions.withColumn("peak", peak).drop("lowest", "highest")


def advisory_history(readings: DataFrame) -> DataFrame:
    """Return when each advisory was raised and cleared per city, with its most extreme value.

    A reading that lacks the metrics for an advisory neither raises nor clears it.
    """
    advisories = standard_advisories()
    checks = [
        struct(
            lit(advisory.name).alias("advisory"),
            advisory.holds.alias("holds"),
            when(advisory.holds, advisory.value * advisory.worsens).alias("badness"),
        )
        for advisory in advisories
    ]
    check_results = (
        drop_missing_locations(readings)
        .select("location", "timestamp", "reading_id", inline(array(*checks)))
        .filter(col("holds").isNotNull())
    )
    active_periods = find_runs(
        check_results,
        ["location", "advisory"],
        ["holds"],
        {"badness": F.max},
        keep=col("holds"),
    )
    negated_names = [advisory.name for advisory in advisories if advisory.worsens < 0]
    score = col("badness")
    return active_periods.select(
        "advisory",
        col("first_id").alias("first_reading_id"),
        "location",
        col("started_at").alias("raised_at"),
        col("next_at").alias("cleared_at"),
        col("row_count").alias("reading_count"),
        when(col("advisory").isin(negated_names), -score)
        .otherwise(score)
        .alias("extreme"),
    )


def alerts_with_context(readings: DataFrame, lookback_minutes: int = 5) -> DataFrame:
    """Enrich each alert with its city's average metrics over the preceding full minutes.

    A city's alerts in the same minute share a lookback window, which is aggregated once from
    per-minute totals.
    """
    minute = period_index("timestamp", MINUTE)
    alerts = _get_alerts_with_type(readings).select(
        "reading_id", "location", "timestamp", "alert_type", minute.alias("end_minute")
    )
    metrics = _CONTEXT_AVG_COLUMNS.values()
    minute_totals = (
        replace_nan_metrics(drop_missing_locations(readings))
        .groupBy("location", minute.alias("minute"))
        .agg(
            count("*").alias("readings"),
            *(F.sum(metric).alias(f"sum_{metric}") for metric in metrics),
            *(count(metric).alias(f"count_{metric}") for metric in metrics),
        )
    )
    end = col("end_minute")
    lookback_stats = (
        alerts.select("location", "end_minute")
        .distinct()
        .withColumn("minute", explode(sequence(end - lookback_minutes, end - 1)))
        .join(minute_totals, ["location", "minute"])
        .groupBy("location", "end_minute")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}")).alias(name)
                for name, metric in _CONTEXT_AVG_COLUMNS.items()
            ),
        )
    )
    return null_safe_join(
        alerts, lookback_stats, ["location", "end_minute"], "left"
    ).select(
        "reading_id",
        "location",
        "timestamp",
        "alert_type",
        period_start(end, MINUTE).alias("window_end"),
        coalesce("readings", lit(0)).alias("reading_count"),
        *_CONTEXT_AVG_COLUMNS,
    )


def _get_alerts_with_type(readings: DataFrame) -> DataFrame:
    alerts = drop_missing_locations(readings).filter(thresholds.crosses_any())
    return alerts.withColumn("alert_type", thresholds.alert_type())
