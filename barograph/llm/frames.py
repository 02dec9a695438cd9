"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    transform,
    xxhash64,
)

# A million rows with a few numeric columns produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def text_hash() -> Column:
    """Hash the text column to distinguish documents whose ids are null or duplicated."""
    return xxhash64(text_or_empty())


def matches_document(doc_id: Column, hashed_text: Column) -> Column:
    """Return a condition that matches rows on ``doc_id`` (null-safe) and ``text_hash``."""
    return col("doc_id").eqNullSafe(doc_id) & (text_hash() == hashed_text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns with the same names.

    The struct is wrapped in ``explode`` so that a later filter on one of its fields is not pushed
    down, which would evaluate the expression twice.
    """
    temp_col = unique_column_name(df, "record")
    exploded = df.withColumn(temp_col, explode(array(struct_col)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame with at most ``max_rows`` rows.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= max_rows else df
