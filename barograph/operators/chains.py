"""Linked-list reachability using pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from barograph.operators.joins import null_safe_join
from barograph.sources.workspace import Scratch


def find_reachable_nodes(
    nodes: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the nodes marked ``reached`` and all nodes reachable from them via ``successor``.

    ``node`` is unique within a key, and ``successor`` is a later node or null. Each iteration
    doubles the pointer distance, so a chain of n nodes takes about log2(n) iterations. Rows are
    shuffled by node, never by key alone, and unreached nodes with no predecessor are pruned.
    """
    node_keys = [*keys, "node"]
    nodes = scratch.materialize(nodes)
    while not nodes.filter(col("reached") & col("successor").isNotNull()).isEmpty():
        pointers = nodes.filter(col("successor").isNotNull())
        targets = pointers.groupBy(*keys, col("successor").alias("node")).agg(
            bool_or("reached").alias("hit")
        )
        next_hops = pointers.select(*node_keys, "successor").toDF(
            *keys, "successor", "further"
        )
        candidates = nodes.join(targets, node_keys, "left").filter(
            "reached OR hit IS NOT NULL"
        )
        next_nodes = null_safe_join(
            candidates, next_hops, [*keys, "successor"], "left"
        ).withColumns(
            {"reached": col("reached") | col("hit"), "successor": col("further")}
        )
        prev_nodes = nodes
        nodes = scratch.materialize(next_nodes.select(*nodes.columns))
        scratch.release(prev_nodes)
    return nodes.filter("reached").drop("reached", "successor")
