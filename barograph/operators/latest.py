"""Latest readings and weather conditions, per city and across all cities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from barograph.functions.conditions import condition_icon
from barograph.operators.projection import drop_missing_locations, replace_nan_metrics


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, breaking ties on the other columns.

    Uses an aggregate, so each task emits only one row per key regardless of skew.
    """
    order_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("row"))
        .select(*keys, "row.*")
    )


def latest_per_city(
    readings: DataFrame, tiebreak: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Return each city's latest reading. Nulls are not forward-filled from older readings."""
    latest = greatest_per_key(
        drop_missing_locations(readings), ["location"], ["timestamp", *tiebreak]
    )
    return replace_nan_metrics(latest).select(
        "location", *readings.drop("location").columns
    )


def condition_vote(tiebreak: str) -> Column:
    """Build a sortable struct whose maximum contains the latest non-null condition."""
    return when(
        col("condition").isNotNull(), struct("timestamp", tiebreak, "condition")
    )


def last_condition_per_city(
    readings: DataFrame, tiebreak: str = "reading_id"
) -> DataFrame:
    """Return each city's last non-null ``condition``, its timestamp and the latest reading time."""
    latest = F.max(condition_vote(tiebreak))
    return (
        drop_missing_locations(readings)
        .groupBy("location")
        .agg(
            latest["condition"].alias("condition"),
            latest["timestamp"].alias("condition_at"),
            F.max("timestamp").alias("latest_at"),
        )
    )


def most_common_condition(votes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each key's most common ``condition``, its ``votes`` and the total as ``voters``.

    Ties resolve to the lexicographically smallest condition. Null conditions are not counted, but
    a key with only nulls still appears in the result, with an empty string and zero counts.
    """
    valid_votes = when(col("condition").isNotNull(), col("votes"))
    vote_counts = votes.groupBy(*keys, "condition").agg(
        F.sum(valid_votes).alias("votes")
    )
    sort_key = when(col("votes") > 0, struct(-col("votes"), "condition"))
    return vote_counts.groupBy(*keys).agg(
        coalesce(F.min(sort_key)["condition"], lit("")).alias("condition"),
        coalesce(F.max("votes"), lit(0)).alias("votes"),
        coalesce(F.sum("votes"), lit(0)).alias("voters"),
    )


def condition_banner(last_conditions: DataFrame) -> DataFrame:
    """Return one row with the most common latest condition across cities and its icon."""
    top_condition = most_common_condition(
        last_conditions.select("condition", lit(1).alias("votes"))
    )
    return top_condition.withColumn("icon", condition_icon("condition"))
