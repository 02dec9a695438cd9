"""Global ranks and running totals, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
)

from barograph.sources.workspace import materialize


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``weight``, zero-based ``rank``, ``offset`` (the
    cumulative weight of the preceding rows), and the ``total`` weight.

    Rows are range-partitioned and summed per partition; the partition totals then give each one's
    starting offset. Spark resamples range boundaries on every execution, so the partitions are
    materialized first: totals and rows must use the same boundaries, even after executor loss.
    """
    keyed = df.select(
        struct("*").alias("row"), struct(*order_by).alias("key"), weight.alias("weight")
    )
    partitioned = keyed.repartitionByRange("key").withColumn(
        "part", spark_partition_id()
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = materialize(
        partitioned.select(
            "row",
            "weight",
            "part",
            (row_number().over(running_window) - 1).alias("rank"),
            (F.sum("weight").over(running_window) - col("weight")).alias("offset"),
        )
    )
    return local_sums.join(
        broadcast(_compute_partition_offsets(local_sums)), "part"
    ).select(
        "row",
        "weight",
        (col("first_rank") + col("rank")).alias("rank"),
        (col("first_offset") + col("offset")).alias("offset"),
        "total",
    )


def _compute_partition_offsets(local_sums: DataFrame) -> DataFrame:
    """Return one row of offsets per shuffle partition, keeping the window and broadcast small."""
    totals = local_sums.groupBy("part").agg(
        count("*").alias("rows"), F.sum("weight").alias("sum")
    )
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "part",
        (F.sum("rows").over(running_window) - col("rows")).alias("first_rank"),
        (F.sum("sum").over(running_window) - col("sum")).alias("first_offset"),
        F.sum("sum").over(full_window).alias("total"),
    )
