"""Running aggregates over series of any length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc, col, desc

from barograph.operators.folds import Fold
from barograph.operators.slices import SLICE_COLUMN, slice_series

Aggregates = Mapping[str, tuple[Fold, Column]]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    before: Aggregates,
    after: Aggregates | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly ``before`` and ``after`` each row in its series.

    ``keys`` must not be null. The rows are shuffled once, by series and slice. For long series,
    partial aggregates of the other slices are joined in from a table with one row per slice.
    """
    agg_specs = [
        (name, fold, value, direction)
        for aggregates, direction in ((before, asc), (after or {}, desc))
        for name, (fold, value) in aggregates.items()
    ]
    sliced = slice_series(df, keys, order_cols)
    slice_keys = [*keys, SLICE_COLUMN]
    within_slice_df = sliced.rows.withColumns(
        {
            name: fold.of_values(
                value, _preceding_rows_window(slice_keys, order_cols, direction)
            )
            for name, fold, value, direction in agg_specs
        }
    )
    if not sliced.any_cut:
        return within_slice_df.drop(SLICE_COLUMN)

    slice_totals_df = (
        sliced.rows.filter(col(SLICE_COLUMN).isNotNull())
        .groupBy(*slice_keys)
        .agg(*(fold.of_values(value).alias(name) for name, fold, value, _ in agg_specs))
    )
    carryover_cols = [
        fold.of_parts(
            col(name), _preceding_rows_window(keys, [SLICE_COLUMN], direction)
        ).alias(f"_carried_{name}")
        for name, fold, _, direction in agg_specs
    ]
    joined_df = within_slice_df.join(
        slice_totals_df.select(*slice_keys, *carryover_cols), slice_keys, "left"
    )
    merged_cols = {
        name: fold.merge(col(f"_carried_{name}"), col(name))
        for name, fold, _, _ in agg_specs
    }
    return (
        joined_df.withColumns(merged_cols)
        .select(*within_slice_df.columns)
        .drop(SLICE_COLUMN)
    )


def _preceding_rows_window(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    direction: Callable[[str], Column],
) -> WindowSpec:
    """Return a window over all preceding rows. An unbounded following frame would be quadratic."""
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)
