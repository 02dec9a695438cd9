"""Mitigate data skew by splitting long series into slices that each fit one task.

A window partitioned by city sorts all of the largest city's rows in a single task. Partitioning
by city and slice avoids that. Slice boundaries are sampled from the data rather than fixed to
the calendar, so they also split bursts, or many duplicates at one timestamp, and leave short
series unsplit. The boundaries affect only load balancing, never the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from barograph.operators.projection import with_columns_no_pushdown
from barograph.sources.workspace import cached

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.barograph.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Cap on slice boundaries, keeping the broadcast to a few megabytes. Beyond it, slices get larger.
MAX_CUTS = 50_000
_SAMPLES_PER_BOUNDARY = 8


class SlicedSeries(NamedTuple):
    """Rows with a ``SLICE_COLUMN`` index that increases along each series, or null if unsplit."""

    rows: DataFrame
    any_cut: bool


def slice_series(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> SlicedSeries:
    """Assign each row a slice index within its series. Ties on ``order_cols`` share a slice.

    This eagerly scans the key and order columns once to choose the boundaries.
    """
    series_hash = xxhash64(*keys)
    sort_key = struct(*order_cols)
    boundaries = _choose_slice_boundaries(
        df.select(series_hash.alias("_series"), sort_key.alias("position"))
    )
    if boundaries.num_rows == 0:
        return SlicedSeries(
            df.withColumn(SLICE_COLUMN, lit(None).cast("int")), any_cut=False
        )

    boundaries_df = broadcast(df.sparkSession.createDataFrame(boundaries))
    indexed_df = df.join(
        boundaries_df, series_hash == col("_series"), "left"
    ).withColumn(SLICE_COLUMN, when(col("_series").isNotNull(), 0))
    # Binary search for the number of boundaries at or before each row's sort key.
    max_boundary_count = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    for bit in reversed(range(max_boundary_count.bit_length())):
        candidate_index = col(SLICE_COLUMN) + 2**bit
        reached_boundary = try_element_at("_cuts", candidate_index) <= sort_key
        indexed_df = indexed_df.withColumn(
            SLICE_COLUMN,
            when(reached_boundary, candidate_index).otherwise(col(SLICE_COLUMN)),
        )
    sliced_df = with_columns_no_pushdown(
        indexed_df.drop("_series", "_cuts"), {SLICE_COLUMN: col(SLICE_COLUMN)}
    )
    return SlicedSeries(sliced_df, any_cut=True)


def _choose_slice_boundaries(sort_keys_df: DataFrame) -> pa.Table:
    """Return sorted boundaries for each long series. Oversampling keeps slice sizes nearly even."""
    rows_per_slice = int(
        sort_keys_df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    max_samples = MAX_CUTS * _SAMPLES_PER_BOUNDARY
    sorted_samples = sort_array(collect_list("position"))
    boundaries = F.filter(
        sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0
    )
    with cached(
        sort_keys_df.sample(min(1.0, _SAMPLES_PER_BOUNDARY / rows_per_slice), seed=1)
    ) as sample_df:
        downsampled_df = sample_df.sample(
            max_samples / max(sample_df.count(), max_samples), seed=2
        )
        return (
            downsampled_df.limit(max_samples)
            .groupBy("_series")
            .agg(boundaries.alias("_cuts"))
            .filter(size("_cuts") > 0)
            .toArrow()
        )
