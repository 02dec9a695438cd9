"""Per-city harmonic regression that decomposes temperature into a trend and a daily cycle."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    sin,
    sqrt,
)

from barograph.functions.numbers import is_finite
from barograph.functions.times import (
    DAY,
    HOUR,
    elapsed,
    timestamp_literal,
    period_index,
)
from barograph.models.covariance import covariance_aggregates, covariance_entry, sweep
from barograph.operators.projection import drop_missing_locations

# Minimum coverage needed to separate the trend from the daily cycle.
MIN_DATES = 3
MIN_HOURS_OF_DAY = 12

_TERMS = ("trend", "cos_term", "sin_term")
_TARGET = "temperature_c"


def regressors(timestamp: Column, origin: datetime) -> dict[str, Column]:
    """Return the regression terms: days since ``origin`` and the daily cosine and sine."""
    days = elapsed(timestamp_literal(origin), timestamp, DAY)
    return {
        "trend": days,
        "cos_term": cos(days * math.tau),
        "sin_term": sin(days * math.tau),
    }


def fit_daily_cycles(readings: DataFrame, origin: datetime) -> DataFrame:
    """Fit a least-squares model for each city with sufficient coverage.

    Return the ``intercept``, trend per day, cosine and sine coefficients, and ``rmse``.
    """
    variables = (*_TERMS, _TARGET)
    hour_of_day = pmod(period_index("timestamp", HOUR), lit(24))
    moments = (
        drop_missing_locations(readings)
        .filter(is_finite(_TARGET))
        .withColumns(regressors(col("timestamp"), origin))
        .groupBy("location")
        .agg(
            count("*").alias("reading_count"),
            count_distinct(period_index("timestamp", DAY)).alias("dates"),
            bit_count(bit_or(F.pow(2.0, hour_of_day).cast("long"))).alias(
                "hours_of_day"
            ),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *covariance_aggregates(variables),
        )
        .filter((col("dates") >= MIN_DATES) & (col("hours_of_day") >= MIN_HOURS_OF_DAY))
    )
    mean_contribution = sum(
        covariance_entry(term, _TARGET) * col(f"mean_{term}") for term in _TERMS
    )
    return sweep(moments, variables, pivots=_TERMS).select(
        "location",
        "reading_count",
        (col(f"mean_{_TARGET}") - mean_contribution).alias("intercept"),
        *(covariance_entry(term, _TARGET).alias(term) for term in _TERMS),
        sqrt(greatest(covariance_entry(_TARGET, _TARGET), lit(0.0))).alias("rmse"),
    )
