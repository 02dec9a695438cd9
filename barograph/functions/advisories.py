"""Advisory rules. Unlike alerts, every matching advisory applies to a reading."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from barograph.functions.numbers import nan_to_null, format_double

# Degrees added to the heat index per percent of humidity, and the advisory thresholds.
HUMIDITY_WEIGHT = Decimal("0.02")
HEAT_LIMIT = 40
STORM_LIMIT = 995
WIND_LIMIT = 40

# Advisory message templates.
HEAT_MESSAGE = "🔥 Extreme Heat Index: %s°C"
STORM_MESSAGE = "⛈️ Storm Warning: Low Pressure %s mb"
WIND_MESSAGE = "💨 Strong Winds: %s kph"

_DECIMAL_TYPE = "decimal(32,18)"


class Advisory(NamedTuple):
    """Column expressions that define an advisory. They are null where a metric is missing.

    ``worsens`` is 1 if a higher value is worse, and -1 if a lower one is.
    """

    name: str
    value: Column
    holds: Column
    message: Column
    worsens: int = 1


def heat_index() -> Column:
    """Compute temperature + 0.02 * humidity, a linear approximation of apparent temperature.

    Uses decimal arithmetic, so 38.6 °C at 70 % is exactly 40. Values that overflow the decimal
    type fall back to doubles.
    """
    return coalesce(_exact_heat_index().cast("double"), _approx_heat_index())


def is_extreme_heat() -> Column:
    """Check whether the heat index exceeds its threshold, using decimals only near the boundary."""
    margin = _approx_heat_index() - HEAT_LIMIT
    return when(F.abs(margin) < 1e-6, _exact_heat_index() > HEAT_LIMIT).otherwise(
        margin > 0
    )


def standard_advisories() -> tuple[Advisory, ...]:
    """Return the heat, storm and wind advisories."""
    pressure = nan_to_null("pressure_mb")
    wind = nan_to_null("wind_kph")
    display_heat = coalesce(
        F.round(_exact_heat_index(), 1).cast("double"), _approx_heat_index()
    )
    return (
        Advisory(
            "heat",
            heat_index(),
            is_extreme_heat(),
            _format_message(HEAT_MESSAGE, display_heat),
        ),
        Advisory(
            "storm",
            pressure,
            pressure < STORM_LIMIT,
            _format_message(STORM_MESSAGE, pressure),
            worsens=-1,
        ),
        Advisory("wind", wind, wind > WIND_LIMIT, _format_message(WIND_MESSAGE, wind)),
    )


def _format_message(template: str, value: Column) -> Column:
    return when(value.isNotNull(), format_string(template, format_double(value)))


def _exact_heat_index() -> Column:
    temperature = col("temperature_c")
    humidity = col("humidity")
    return temperature.try_cast(_DECIMAL_TYPE) + humidity.try_cast(_DECIMAL_TYPE) * lit(
        HUMIDITY_WEIGHT
    )


def _approx_heat_index() -> Column:
    return nan_to_null(col("temperature_c") + col("humidity") * float(HUMIDITY_WEIGHT))
