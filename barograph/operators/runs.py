"""Run detection (gaps and islands): maximal sequences of consecutive rows with equal state."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from barograph.operators.slices import SLICE_COLUMN, slice_series

# Maps each column to its aggregate function. The function must be able to re-aggregate its own
# partial results, as ``sum``, ``min`` and ``max`` can.
Measures = Mapping[str, Callable[[str], Column]]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    measures: Measures | None = None,
    keep: Column | None = None,
    time: str = "timestamp",
    row_id: str = "reading_id",
) -> DataFrame:
    """Return one row per run of equal ``state_cols`` in each series.

    Series are ordered by ``time`` and ``row_id``. Besides keys, state and measures, a run has
    ``first_id``, ``started_at``, ``last_at``, ``row_count`` and ``next_at`` (the timestamp of the
    next row, or null at the end of the series). ``keep`` is a filter on the result, applied early
    so that discarded runs are not shuffled.

    Runs are first found within slices. Only a slice's first and last run can cross a slice
    boundary, so only those two are regrouped with the rest of their series.
    """
    keep = lit(True) if keep is None else keep
    agg_funcs = {
        "started_at": F.min,
        "last_at": F.max,
        "row_count": F.sum,
        **(measures or {}),
    }
    output_cols = [*keys, *state_cols, "first_id", *agg_funcs, "next_at"]

    sliced = slice_series(df, keys, [time, row_id])
    single_row_runs = sliced.rows.withColumns(
        {
            "first_id": col(row_id),
            "started_at": col(time),
            "last_at": col(time),
            "row_count": lit(1),
            "next_at": lit(None).cast("timestamp"),
        }
    )
    runs = _merge_adjacent_runs(
        single_row_runs, [*keys, SLICE_COLUMN], state_cols, agg_funcs
    )
    if sliced.any_cut:
        is_boundary_run = (col("_run") == 1) | col("next_at").isNull()
        regrouped_runs = runs.filter(is_boundary_run | keep).withColumn(
            SLICE_COLUMN, when(~is_boundary_run, col(SLICE_COLUMN))
        )
        runs = _merge_adjacent_runs(
            regrouped_runs, [*keys, SLICE_COLUMN], state_cols, agg_funcs
        )
    return runs.filter(keep).select(*output_cols)


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    state_cols: Sequence[str],
    agg_funcs: Measures,
) -> DataFrame:
    """Merge each partial run with a null ``next_at`` into the next, if their states are equal."""
    window = Window.partitionBy(*partition_cols).orderBy("started_at", "first_id")
    is_continuation = (row_number().over(window) > 1) & lag("next_at").over(
        window
    ).isNull()
    for name in state_cols:
        is_continuation &= col(name).eqNullSafe(lag(name).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial_runs.withColumns(
            {
                "_opens": ~is_continuation,
                "_followed_at": coalesce("next_at", lead("started_at").over(window)),
            }
        )
        .withColumn("_run", count_if("_opens").over(cumulative_window))
        .groupBy(*partition_cols, "_run", *state_cols)
        .agg(
            F.min(when(col("_opens"), col("first_id"))).alias("first_id"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
            when(count("_followed_at") == count("*"), F.max("_followed_at")).alias(
                "next_at"
            ),
        )
    )
