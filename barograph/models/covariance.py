"""Small per-row covariance matrices stored as columns, with a sweep operator for least squares."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, covar_pop, expr, lit, try_divide

from barograph.operators.projection import with_columns_no_pushdown


def _entry_name(x: str, y: str) -> str:
    return "_".join(("cov", *sorted((x, y))))


def covariance_entry(x: str, y: str) -> Column:
    """Return the column holding the matrix entry for variables ``x`` and ``y``."""
    return col(_entry_name(x, y))


def covariance_aggregates(variables: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the population covariance matrix of ``variables``."""
    pairs = combinations_with_replacement(variables, 2)
    return [covar_pop(x, y).alias(_entry_name(x, y)) for x, y in pairs]


def sweep(
    matrices: DataFrame, variables: Sequence[str], pivots: Sequence[str]
) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to each row's matrix.

    The ``pivots`` block is replaced by its negated inverse. The entry for a pivot and a non-pivot
    variable becomes the pivot's coefficient in that variable's least-squares fit, and the
    variable's diagonal entry becomes its residual variance. ``independence`` is the determinant of
    the pivots' correlation matrix. A singular matrix produces nulls.
    """
    matrices = matrices.withColumns(
        {
            "independence": lit(1.0),
            **{f"_variance_{name}": covariance_entry(name, name) for name in pivots},
        }
    )
    for pivot in pivots:
        residual_variance = covariance_entry(pivot, pivot)
        swept_entries = {
            _entry_name(x, y): _swept_entry(x, y, pivot)
            for x, y in combinations_with_replacement(variables, 2)
        }
        residual_ratio = try_divide(residual_variance, f"_variance_{pivot}")
        matrices = with_columns_no_pushdown(
            matrices,
            {**swept_entries, "independence": col("independence") * residual_ratio},
        )
    return matrices.drop(*(f"_variance_{name}" for name in pivots))


def _swept_entry(x: str, y: str, pivot: str) -> Column:
    entry = _entry_name(x, y)
    pivot_entry = _entry_name(pivot, pivot)
    if x == y == pivot:
        return expr(f"try_divide(-1, {pivot_entry})")
    if pivot in (x, y):
        return expr(f"try_divide({entry}, {pivot_entry})")
    cross_term = f"{_entry_name(x, pivot)} * {_entry_name(y, pivot)}"
    return expr(f"{entry} - try_divide({cross_term}, {pivot_entry})")
