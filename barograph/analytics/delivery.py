"""Delivery metrics and reconciliation across the provider, the topic and the archive."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from barograph.functions.times import HOUR, elapsed, floor_time, utc_date
from barograph.operators.folds import MAX
from barograph.operators.joins import null_safe_join
from barograph.operators.messages import (
    decode_messages,
    has_required_keys,
    parse_messages,
)
from barograph.operators.projection import drop_missing_locations, union_by_name
from barograph.operators.responses import HTTP_OK, extract_resolved_names
from barograph.operators.running import with_running_aggregates
from barograph.operators.runs import find_runs
from barograph.operators.window_stats import STANDARD_WINDOWING
from barograph.schemas import METRICS

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 2000


def poll_health(responses: DataFrame) -> DataFrame:
    """Report polls, failures and the longest run of failures per requested city and day."""
    is_failure = ~col("status_code").eqNullSafe(HTTP_OK)
    polls = (
        responses.select("response_id", "fetched_at", "requested", "status_code")
        .distinct()
        .withColumns(
            {
                "fetch_date": utc_date("fetched_at"),
                "failed": is_failure,
                "unanswered": col("status_code").isNull().cast("long"),
            }
        )
    )
    runs = find_runs(
        polls,
        ["requested", "fetch_date"],
        ["failed"],
        {"unanswered": F.sum},
        time="fetched_at",
        row_id="response_id",
    )
    failure_count = when(col("failed"), col("row_count")).otherwise(0)
    return runs.groupBy("requested", "fetch_date").agg(
        F.sum("row_count").alias("polls"),
        F.sum(failure_count).alias("failures"),
        F.sum("unanswered").alias("unanswered"),
        F.max(failure_count).alias("longest_failure_run"),
        F.max(when(~col("failed"), col("last_at"))).alias("last_success_at"),
    )


def name_resolutions(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Map each requested city name to the names the provider resolves it to.

    ``hidden`` flags a watchlist city whose readings are excluded by the exact-match city filter
    because their resolved name is not on the watchlist.
    """
    resolutions = (
        extract_resolved_names(responses)
        .groupBy("requested", "resolved")
        .agg(count_distinct("response_id").alias("responses"))
    )
    totals = resolutions.groupBy("requested").agg(F.sum("responses").alias("total"))
    resolutions = null_safe_join(resolutions, totals, ["requested"])
    watched = watchlist.select("location").distinct()
    for name in ("requested", "resolved"):
        flags = watched.select(
            col("location").alias(name), lit(True).alias(f"{name}_watched")
        )
        resolutions = null_safe_join(resolutions, flags, [name], "left")
    return resolutions.select(
        "requested",
        "resolved",
        "responses",
        (col("responses") / col("total")).alias("share"),
        (col("requested") != col("resolved")).alias("renamed"),
        (isnotnull("requested_watched") & isnull("resolved_watched")).alias("hidden"),
    )


def compare_cleaning_policies(messages: DataFrame) -> DataFrame:
    """Count messages per day by which of the three cleaning policies accept them.

    ``false_storms`` counts messages for which the live view defaults a missing pressure to 0,
    triggering a false storm warning.
    """
    parsed, body = parse_messages(messages)
    in_archive = col("sent_at").isNotNull()
    in_live = has_required_keys(body)
    has_all_metrics = reduce(
        and_, (body.number(metric).isNotNull() for metric in METRICS)
    )
    policy_results = parsed.select(
        utc_date("received_at").alias("received_date"),
        in_archive.alias("in_archive"),
        in_live.alias("in_live"),
        (in_archive & has_all_metrics).alias("in_history"),
        body.lenient_number("pressure_mb").isNull().alias("lacks_pressure"),
    )
    return policy_results.groupBy(
        "received_date", "in_archive", "in_live", "in_history"
    ).agg(
        count("*").alias("messages"),
        count_if(col("in_live") & col("lacks_pressure")).alias("false_storms"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the landed messages of each topic partition."""
    with_previous = with_running_aggregates(
        messages.select("topic_partition", "topic_offset", "received_at", "message_id"),
        ["topic_partition"],
        ["topic_offset", "received_at", "message_id"],
        before={"lower": (MAX, struct("topic_offset", "received_at"))},
    )
    previous_offset = col("lower.topic_offset")
    current_offset = col("topic_offset")
    return with_previous.filter(current_offset - previous_offset > 1).select(
        "topic_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing"),
        col("lower.received_at").alias("before_at"),
        col("received_at").alias("after_at"),
    )


def reconcile(
    responses: DataFrame, messages: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count fetches and duplicates per city and day, grouped by the stages they appear in.

    A fetch is keyed by city and timestamp. The stages are unioned and counted in one aggregation,
    since a join would fan out on duplicate keys.
    """
    stages = {
        "fetched": extract_resolved_names(responses).withColumnsRenamed(
            {"resolved": "location", "fetched_at": "timestamp"}
        ),
        "published": decode_messages(messages),
        "archived": readings,
    }
    stage_records = union_by_name(
        drop_missing_locations(df).select(
            "location", "timestamp", lit(stage).alias("stage")
        )
        for stage, df in stages.items()
    )
    fetches = stage_records.groupBy("location", "timestamp").agg(
        *(count_if(col("stage") == stage).alias(f"times_{stage}") for stage in stages)
    )
    return fetches.groupBy(
        "location",
        utc_date("timestamp").alias("event_date"),
        *((col(f"times_{stage}") > 0).alias(stage) for stage in stages),
    ).agg(
        count("*").alias("fetches"),
        F.sum(greatest(col("times_published") - 1, lit(0))).alias("extra_messages"),
        F.sum(greatest(col("times_archived") - 1, lit(0))).alias("extra_readings"),
    )


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Estimate delay quantiles in seconds and count late messages per arrival hour."""
    delay = elapsed("timestamp", "received_at")
    quantiles = percentile_approx(delay, [0.5, 0.95, 0.99], _DELAY_ACCURACY)
    return (
        decode_messages(messages, keep=["received_at"])
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(delay > STANDARD_WINDOWING.lateness.total_seconds()).alias("late"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )
