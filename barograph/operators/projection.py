"""Narrow (shuffle-free) transformations shared by many operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from barograph.functions.numbers import is_not_missing, nan_to_null
from barograph.schemas import METRICS


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so one
    JSON parse can become a dozen. It does not do that to the output of a generator.
    """
    aliases = {name: f"_computed_{name}" for name in columns}
    struct_col = struct(
        *(column.alias(aliases[name]) for name, column in columns.items())
    )
    output_names = dict.fromkeys([*df.columns, *columns])
    return df.select("*", inline(array(struct_col))).select(
        *(
            col(aliases[name]).alias(name) if name in aliases else name
            for name in output_names
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replace_nan_metrics(readings: DataFrame) -> DataFrame:
    """Replace NaN with null in every metric column."""
    return readings.withColumns({metric: nan_to_null(metric) for metric in METRICS})


def drop_missing_locations(readings: DataFrame) -> DataFrame:
    """Drop readings with a null location."""
    return readings.filter(col("location").isNotNull())


def unpivot_metrics(readings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to the ``keep`` columns plus ``metric`` and ``value``, dropping missing values."""
    return readings.unpivot(list(keep), list(METRICS), "metric", "value").filter(
        is_not_missing("value")
    )
