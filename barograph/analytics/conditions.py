"""Reports on weather conditions over time."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from barograph.functions.conditions import condition_class, condition_icon
from barograph.functions.times import (
    HOUR,
    MICROSECOND,
    to_utc,
    timestamp_literal,
    period_index,
    period_start,
    shift_time,
)
from barograph.operators.joins import Cities, filter_by_cities
from barograph.operators.latest import condition_vote, most_common_condition
from barograph.operators.projection import drop_missing_locations
from barograph.operators.runs import find_runs


def condition_catalogue(readings: DataFrame) -> DataFrame:
    """List each distinct condition text with its class, icon, reading count and location count."""
    return (
        readings.groupBy("condition")
        .agg(
            count("*").alias("reading_count"),
            count_distinct("location").alias("locations"),
        )
        .select(
            "condition",
            condition_class("condition").alias("condition_class"),
            condition_icon("condition").alias("icon"),
            "reading_count",
            "locations",
        )
    )


def sessionize_weather(readings: DataFrame) -> DataFrame:
    """Group each city's readings into runs of one weather class, each ending as the next starts."""
    classified = _filter_with_condition(readings).withColumn(
        "condition_class", condition_class("condition")
    )
    return find_runs(classified, ["location"], ["condition_class"]).select(
        col("first_id").alias("first_reading_id"),
        "location",
        "condition_class",
        "started_at",
        col("next_at").alias("ended_at"),
        col("row_count").alias("reading_count"),
    )


def class_transitions(readings: DataFrame) -> DataFrame:
    """Compute per-city transition probabilities between the last classes of consecutive hours."""
    city_window = Window.partitionBy("location").orderBy("hour")
    last_class = condition_class(F.max(condition_vote("reading_id"))["condition"])
    is_consecutive = lag("hour").over(city_window) == col("hour") - 1
    from_class_total = F.sum("transitions").over(
        Window.partitionBy("location", "from_class")
    )
    return (
        _filter_with_condition(readings)
        .groupBy(period_index("timestamp", HOUR).alias("hour"), "location")
        .agg(last_class.alias("to_class"))
        .withColumn(
            "from_class", when(is_consecutive, lag("to_class").over(city_window))
        )
        .filter(col("from_class").isNotNull())
        .groupBy("location", "from_class", "to_class")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_class_total)
    )


def banner_timeline(
    readings: DataFrame,
    cities: Cities = None,
    now: datetime | None = None,
    hours: int = 720,
) -> DataFrame:
    """Return the most common condition as of each of the last ``hours`` hour boundaries.

    Each city's condition counts as one vote, carried forward until it reports another. Only
    changes are aggregated, and their running total per condition gives its votes at every hour.
    """
    last_hour = period_index(timestamp_literal(to_utc(now)), HOUR)
    first_hour = last_hour - (hours - 1)
    effective_hour = period_index(shift_time("timestamp", HOUR - MICROSECOND), HOUR)
    hourly_votes = (
        _filter_with_condition(readings)
        .filter(col("timestamp") <= period_start(last_hour, HOUR))
        .groupBy(greatest(effective_hour, first_hour).alias("hour"), "location")
        .agg(F.max(condition_vote("reading_id"))["condition"].alias("vote"))
    )
    previous_vote = lag("vote").over(Window.partitionBy("location").orderBy("hour"))
    votes = filter_by_cities(hourly_votes, cities).withColumn("former", previous_vote)
    vote_deltas = array(
        struct(col("vote").alias("condition"), lit(1).alias("change")),
        struct(col("former").alias("condition"), lit(-1).alias("change")),
    )
    condition_window = Window.partitionBy("condition").orderBy("hour")
    vote_counts = (
        votes.filter(~col("vote").eqNullSafe(col("former")))
        .select("hour", inline(vote_deltas))
        .groupBy("condition", "hour")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "votes": F.sum("change").over(condition_window),
                "until": coalesce(lead("hour").over(condition_window) - 1, last_hour),
            }
        )
        .filter(col("votes") > 0)
        .select(explode(sequence("hour", "until")).alias("hour"), "condition", "votes")
    )
    hour_spine = readings.sparkSession.range(hours).select(
        (first_hour + col("id")).alias("hour")
    )
    top_conditions = most_common_condition(
        vote_counts.unionByName(hour_spine, allowMissingColumns=True), ["hour"]
    )
    as_of = period_start(col("hour"), HOUR).alias("as_of")
    return top_conditions.select(as_of, "condition", "votes", "voters")


def _filter_with_condition(readings: DataFrame) -> DataFrame:
    return drop_missing_locations(readings).filter(col("condition").isNotNull())
