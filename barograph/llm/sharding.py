"""Split rows into contiguous shards of near-equal size using global prefix sums of byte sizes.

Uses only built-in DataFrame functions, so no rows leave the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
)

from barograph.llm.frames import text_or_empty
from barograph.llm.prefix_sums import prefix_sums

RECORD_OVERHEAD = 16


def record_size(text: Column | str = "text") -> Column:
    """Return a record's size in bytes: its UTF-8 text length (0 if null) plus 16 of overhead."""
    return octet_length(text_or_empty(text)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard).

    Rows are sorted by ``order_by`` and split into equal byte ranges. Each row is assigned to the
    shard containing its midpoint, so no shard deviates from the target size by more than the
    largest row. Order by a hash of the id for shuffled shards.

    ``size`` defaults to ``record_size()``; a null size, or one below 1, counts as 1. Null keys
    sort first, ties are broken by size, and duplicate rows each get a slot. Identical texts are
    not co-located, since one set of duplicates may be larger than many shards. A row larger than
    the target size may leave shards empty. Empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = greatest(record_size() if size is None else size, lit(1)).cast("long")
    with_offsets = prefix_sums(df, [*order_by, weight], weight)

    # Double the midpoint to keep it integral, and use a decimal as the product can overflow a long.
    twice_midpoint = (2 * col("offset") + col("weight")).cast("decimal(20, 0)")
    shard = call_function("div", twice_midpoint * num_shards, 2 * col("total")).cast(
        "int"
    )
    sharded = with_offsets.withColumn("shard", shard)
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.join(broadcast(first_ranks), "shard").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("rank") - col("first")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, with one new directory per shard.

    Several tasks may write to one shard. Reading its files in name order gives rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
