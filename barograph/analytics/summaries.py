"""Hourly, daily and overall weather aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from barograph.functions.advisories import is_extreme_heat, heat_index
from barograph.functions.numbers import is_finite, is_not_missing
from barograph.functions.thresholds import crosses_any
from barograph.functions.times import HOUR, MINUTE, floor_time, to_micros, utc_date
from barograph.operators.joins import null_safe_join
from barograph.operators.projection import drop_missing_locations, replace_nan_metrics
from barograph.schemas import METRICS

# Category -> (metric, sign). The sign makes the most extreme value sort first.
EXTREMES = {
    "hottest": ("temperature_c", -1),
    "coldest": ("temperature_c", 1),
    "windiest": ("wind_kph", -1),
    "lowest_pressure": ("pressure_mb", 1),
}

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``avg_temp`` per city and hour, omitting hours with no temperature."""
    return (
        drop_missing_locations(readings)
        .filter(is_not_missing("temperature_c"))
        .groupBy("location", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(avg("temperature_c").alias("avg_temp"))
    )


def local_day_summary(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate readings per city and local date, using UTC if the city's offset is unknown.

    The most frequent condition is found by pre-aggregating per condition, so no task has to
    hold all of a city's condition counts in memory.
    """
    offset = coalesce("utc_offset_min", lit(0)).cast("long") * to_micros(MINUTE)
    local_date = utc_date(timestamp_micros(unix_micros("timestamp") + offset))
    offsets = cities.select("location", "utc_offset_min")
    by_condition = (
        null_safe_join(
            replace_nan_metrics(drop_missing_locations(readings)),
            offsets,
            ["location"],
            "left",
        )
        .groupBy("location", local_date.alias("local_date"), "condition")
        .agg(
            count("*").alias("readings"),
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
            F.sum("temperature_c").alias("temp_sum"),
            count("temperature_c").alias("temp_count"),
            F.sum("humidity").alias("humidity_sum"),
            count("humidity").alias("humidity_count"),
            F.min("pressure_mb").alias("min_pressure"),
            F.max("wind_kph").alias("max_wind"),
        )
    )
    condition_sort_key = when(
        col("condition").isNotNull(), struct(-col("readings"), "condition")
    )
    return by_condition.groupBy("location", "local_date").agg(
        F.sum("readings").alias("reading_count"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp"),
        try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "avg_humidity"
        ),
        F.min("min_pressure").alias("min_pressure"),
        F.max("max_wind").alias("max_wind"),
        F.min(condition_sort_key)["condition"].alias("main_condition"),
    )


def regional_rollup(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up daily metrics and alert counts at the ``city``, ``province`` and ``all`` levels.

    Readings are pre-aggregated to one row per city and day before the join and the rollup.
    """
    daily_city_stats = (
        replace_nan_metrics(readings)
        .groupBy(utc_date("timestamp").alias("event_date"), "location")
        .agg(
            count("*").alias("readings"),
            F.sum("temperature_c").alias("temp_sum"),
            count("temperature_c").alias("temp_count"),
            F.max("wind_kph").alias("max_wind"),
            count_if(crosses_any()).alias("alerts"),
        )
        .withColumn("is_named", col("location").isNotNull())
    )
    keys = ["event_date", "province", "location"]
    level = (
        when(grouping("location") == 0, "city")
        .when(grouping("province") == 0, "province")
        .otherwise("all")
    )
    rollup = (
        null_safe_join(
            daily_city_stats,
            cities.select("location", "province"),
            ["location"],
            "left",
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("readings").alias("reading_count"),
            count_if("is_named").alias("locations"),
            try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp"),
            F.max("max_wind").alias("max_wind"),
            F.sum("alerts").alias("alerts"),
        )
    )
    return rollup.select(
        "event_date", "level", *rollup.drop("event_date", "level").columns
    )


def daily_extremes(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top cities per day and category, with the time each first reached its peak."""
    peak_aggs = []
    for category, (metric, sign) in EXTREMES.items():
        candidate = struct(
            (col(metric) * sign).alias("score"),
            col("timestamp").alias("reached_at"),
            col(metric).alias("value"),
        )
        peak_aggs.append(F.min(when(is_not_missing(metric), candidate)).alias(category))
    rank_window = Window.partitionBy("event_date", "category").orderBy(
        "score", "location"
    )
    return (
        drop_missing_locations(readings)
        .groupBy(utc_date("timestamp").alias("event_date"), "location")
        .agg(*peak_aggs)
        .unpivot(["event_date", "location"], list(EXTREMES), "category", "peak")
        .filter(col("peak").isNotNull())
        .select("event_date", "category", "location", "peak.*")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("event_date", "category", "place", "location", "value", "reached_at")
    )


def daily_heat_index(readings: DataFrame) -> DataFrame:
    """Aggregate the heat index per city and day: mean, peak and count above the advisory limit."""
    return (
        drop_missing_locations(readings)
        .filter(is_finite("temperature_c", "humidity"))
        .withColumns({"heat_index": heat_index(), "is_extreme": is_extreme_heat()})
        .groupBy("location", utc_date("timestamp").alias("event_date"))
        .agg(
            count("*").alias("reading_count"),
            avg("heat_index").alias("avg_heat_index"),
            F.max("heat_index").alias("max_heat_index"),
            F.min(struct(-col("heat_index"), "timestamp"))["timestamp"].alias(
                "peak_at"
            ),
            count_if("is_extreme").alias("extreme_count"),
        )
    )


def metric_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles per city and metric using bounded-size sketches."""
    quantile_structs = []
    for metric in METRICS:
        estimates = percentile_approx(
            metric, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantile_structs.append(
            struct(
                lit(metric).alias("metric"),
                count(metric).alias("value_count"),
                *(
                    estimates[index].alias(name)
                    for index, name in enumerate(_QUANTILES)
                ),
            )
        )
    return (
        replace_nan_metrics(drop_missing_locations(readings))
        .groupBy("location")
        .agg(array(*quantile_structs).alias("ranges"))
        .select("location", inline("ranges"))
        .filter(col("value_count") > 0)
    )
