"""Parsing, validation and formatting of metric values.

Spark orders NaN above every number, so an unfiltered NaN would exceed every upper threshold and
be returned as the maximum. The library treats NaN as a missing value throughout.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, regexp_replace, when

_NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a double column."""
    return nanvl(value, lit(None))


def is_not_missing(*columns: str) -> Column:
    """Check that none of the columns is null or NaN. Supports Parquet predicate pushdown."""
    return reduce(and_, (col(name) <= math.inf for name in columns))


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return reduce(
        and_, ((col(name) > -math.inf) & (col(name) < math.inf) for name in columns)
    )


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid.

    Accepts a sign, an exponent, surrounding whitespace and infinity. A plain cast would also
    accept ``NaN``, ``12f`` and ``0x1p3``.
    """
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def format_double(value: Column) -> Column:
    """Format a double in its shortest form with at least one decimal, e.g. ``41.0``, ``0.0005``."""
    shortest = value.cast("string")
    fixed_point = regexp_replace(
        value.try_cast("decimal(38,22)").try_cast("string"), r"(\.\d+?)0*$", "$1"
    )
    use_fixed_point = shortest.contains("E") & F.abs(value).between(1e-4, 1e15)
    return when(use_fixed_point, fixed_point).otherwise(shortest)
