"""Alert rules. Each reading is labelled with the first threshold that it crosses."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import gt, lt, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from barograph.functions.numbers import is_not_missing, format_double

COMPARISONS = {">": gt, "<": lt}


@dataclass(frozen=True)
class Threshold:
    """A strict threshold on one metric. Null and NaN values never cross it."""

    metric: str
    comparison: str
    limit: float

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(f"comparison must be '>' or '<', not {self.comparison!r}")

    def crossed(self) -> Column:
        """Check whether the metric crosses the threshold."""
        return COMPARISONS[self.comparison](
            col(self.metric), self.limit
        ) & is_not_missing(self.metric)


@dataclass(frozen=True)
class AlertRule(Threshold):
    """A threshold with the type, label and unit of the alert that it raises."""

    alert_type: str
    label: str
    unit: str


# Default alert rules, in order of precedence.
ALERT_RULES = (
    AlertRule("temperature_c", ">", 40, "HIGH_TEMP", "High temperature", "°C"),
    AlertRule("temperature_c", "<", -5, "LOW_TEMP", "Low temperature", "°C"),
    AlertRule("humidity", ">", 95, "HIGH_HUMIDITY", "High humidity", "%"),
    AlertRule("pressure_mb", "<", 980, "LOW_PRESSURE", "Low pressure", "hPa"),
    AlertRule("pressure_mb", ">", 1040, "HIGH_PRESSURE", "High pressure", "hPa"),
)

# Crossing any of these thresholds makes an alert critical, regardless of its type.
CRITICAL_THRESHOLDS = (
    Threshold("temperature_c", ">", 45),
    Threshold("temperature_c", "<", -10),
    Threshold("humidity", ">", 98),
    Threshold("pressure_mb", "<", 970),
)


def crosses_any(thresholds: Sequence[Threshold] = ALERT_RULES) -> Column:
    """Check whether a reading crosses at least one of the thresholds."""
    return reduce(or_, (threshold.crossed() for threshold in thresholds), lit(False))


def alert_type(rules: Sequence[AlertRule] = ALERT_RULES) -> Column:
    """Return the alert type of the first matching rule, or null."""
    return _first_match(rules, [lit(rule.alert_type) for rule in rules])


def alert_value(rules: Sequence[AlertRule] = ALERT_RULES) -> Column:
    """Return the metric value that triggered the first matching rule, or null."""
    return _first_match(rules, [col(rule.metric) for rule in rules])


def alert_message(rules: Sequence[AlertRule] = ALERT_RULES) -> Column:
    """A sentence like ``High temperature detected: 41.0 °C``, or null."""
    messages = [
        concat(
            lit(f"{rule.label} detected: "),
            format_double(col(rule.metric)),
            lit(f" {rule.unit}"),
        )
        for rule in rules
    ]
    return _first_match(rules, messages)


def severity(critical_thresholds: Sequence[Threshold] = CRITICAL_THRESHOLDS) -> Column:
    """Return ``CRITICAL`` or ``WARNING`` based on all metrics, not just the triggering one."""
    return when(crosses_any(critical_thresholds), "CRITICAL").otherwise("WARNING")


def _first_match(rules: Sequence[Threshold], results: Sequence[Column]) -> Column:
    matches = [
        when(rule.crossed(), result)
        for rule, result in zip(rules, results, strict=True)
    ]
    return coalesce(*matches)
