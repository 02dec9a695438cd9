"""Alert and advisory detection for readings."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barograph.functions import thresholds
from barograph.functions.advisories import Advisory, standard_advisories
from barograph.functions.numbers import nan_to_null
from barograph.functions.thresholds import (
    ALERT_RULES,
    CRITICAL_THRESHOLDS,
    AlertRule,
    Threshold,
)
from barograph.functions.times import timestamp_or_now
from barograph.operators.projection import (
    with_columns_no_pushdown,
    union_by_name,
    replace_nan_metrics,
)
from barograph.schemas import METRICS

_RULES_PER_PASS = 10_000


def detect_alerts(
    readings: DataFrame,
    now: datetime | None = None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    critical: Sequence[Threshold] = CRITICAL_THRESHOLDS,
) -> DataFrame:
    """Return readings that cross a threshold, with type, severity, message and ``detected_at``."""
    return replace_nan_metrics(
        readings.filter(thresholds.crosses_any(rules))
    ).withColumns(
        {
            "alert_type": thresholds.alert_type(rules),
            "severity": thresholds.severity(critical),
            "alert_message": thresholds.alert_message(rules),
            "detected_at": timestamp_or_now(now),
        }
    )


def detect_advisories(
    readings: DataFrame, rules: Sequence[Advisory] | None = None
) -> DataFrame:
    """Return one row per advisory triggered by a reading, typically a city's latest reading."""
    candidates = [
        struct(
            lit(advisory.name).alias("advisory"),
            advisory.holds.alias("holds"),
            advisory.value.alias("value"),
            advisory.message.alias("message"),
        )
        for advisory in rules or standard_advisories()
    ]
    return (
        readings.select("location", "timestamp", inline(array(*candidates)))
        .filter("holds")
        .select("location", "advisory", "timestamp", "value", "message")
    )


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return the invalid user-defined rules, with the validation error in ``problem``."""
    return rules.withColumn("problem", _rule_validation_error()).filter(
        col("problem").isNotNull()
    )


def apply_rule_table(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per reading and matching user-defined rule.

    ``is_first`` marks the match that takes precedence in its rule set. The rules are attached to
    the readings as one sorted array, which avoids shuffling the readings. If there are too many
    rules for one array, the rule sets are hashed into buckets and evaluated in separate passes.
    """
    valid_rules = rules.filter(_rule_validation_error().isNull())
    num_passes = max(1, math.ceil(valid_rules.count() / _RULES_PER_PASS))
    bucket = pmod(xxhash64("rule_set"), lit(num_passes))
    return union_by_name(
        _apply_rules(readings, valid_rules.filter(bucket == i))
        for i in range(num_passes)
    )


def _apply_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    def get_metric_value(rule: Column) -> Column:
        return get(array(*METRICS), rule["metric"])

    def is_triggered(rule: Column) -> Column:
        value = get_metric_value(rule)
        threshold = rule["threshold"]
        return when(rule["comparison"] == ">", value > threshold).otherwise(
            value < threshold
        )

    sort_keys = "rule_set", col("priority").isNull(), "priority", "rule_id"
    metric_index = (array_position(lit(list(METRICS)), col("metric")) - 1).cast("int")
    rule_struct = struct(
        *sort_keys,
        metric_index.alias("metric"),
        "comparison",
        "threshold",
        "alert_type",
    )
    sorted_rules = rules.agg(sort_array(collect_list(rule_struct))).scalar()
    with_rules = replace_nan_metrics(readings).withColumn("_rules", sorted_rules)
    evaluated = with_columns_no_pushdown(
        with_rules, {"_fired": F.filter("_rules", is_triggered)}
    )

    rule = col("rule")
    prev_rule = get("_fired", col("_place") - 1)
    return evaluated.select("*", posexplode("_fired").alias("_place", "rule")).select(
        "reading_id",
        "rule.rule_id",
        "rule.rule_set",
        "rule.alert_type",
        "timestamp",
        "location",
        get_metric_value(rule).alias("value"),
        (
            prev_rule.isNull() | ~prev_rule["rule_set"].eqNullSafe(rule["rule_set"])
        ).alias("is_first"),
    )


def _rule_validation_error() -> Column:
    def is_invalid(column: str, allowed: Sequence[str]) -> Column:
        return col(column).isNull() | ~col(column).isin(*allowed)

    return (
        when(is_invalid("metric", METRICS), "unknown_metric")
        .when(
            is_invalid("comparison", list(thresholds.COMPARISONS)), "unknown_comparison"
        )
        .when(nan_to_null("threshold").isNull(), "no_threshold")
    )
