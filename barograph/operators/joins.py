"""Many-to-one joins against lookup tables, where the join key may be heavily skewed.

Lookup tables grow with the number of cities, so no broadcast hints are used. Spark broadcasts a
table if it is small enough, and otherwise splits the skewed partition at runtime.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

Cities = DataFrame | Iterable[str] | None


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case for a table just aggregated by the same keys. Null-safe join
    keys force a separate shuffle for that table.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def filter_by_cities(df: DataFrame, cities: Cities) -> DataFrame:
    """Filter rows to the selected cities by exact string match.

    ``cities`` is a list of names or a DataFrame with a ``location`` column. ``None`` selects all
    rows, an empty selection returns no rows, and null never matches.

    Apply this after aggregating by city, not before. Catalyst pushes it below the aggregate when
    the city table is small; otherwise only the aggregated rows are shuffled for the join.
    """
    if cities is None:
        return df
    if isinstance(cities, str):
        raise TypeError("cities must be a collection of names, not one name")
    if isinstance(cities, DataFrame):
        return df.join(cities.select("location"), "location", "left_semi").select(
            *df.columns
        )
    return df.filter(col("location").isin(list(cities)))
