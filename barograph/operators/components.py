"""Connected components of a graph."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from barograph.operators.joins import null_safe_join
from barograph.sources.workspace import Scratch, materialize

_EDGES_PER_TASK = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that identifies each node's connected component.

    ``nodes`` has a ``node`` ID column, which ``edges`` references in ``source`` and ``target``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every
    node with its minimum neighbour under a newly seeded hash. This shrinks the graph by a
    constant factor, so even a long chain needs only O(log n) iterations.
    """
    labelled = nodes.withColumn("component", col("node"))
    with Scratch(nodes.sparkSession) as scratch:
        mappings = _contract_graph(edges, scratch)
        if not mappings:
            return labelled
        composed_mapping = mappings.pop()
        for mapping in reversed(mappings):
            composed_mapping = _renamed(mapping, "new_name", composed_mapping)
        return _renamed(labelled, "component", materialize(composed_mapping))


def _contract_graph(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Contract the graph until no edges remain, and return the label mappings in order."""
    mappings = []
    edges = scratch.materialize(_normalize_edges(edges))
    while edge_count := edges.count():
        # The graph shrinks quickly, so reduce the number of tasks and files to match.
        num_partitions = math.ceil(edge_count / _EDGES_PER_TASK)
        mapping = scratch.materialize(
            _find_min_neighbours(edges, len(mappings)).coalesce(num_partitions)
        )
        relabelled = _renamed(_renamed(edges, "source", mapping), "target", mapping)
        prev_edges = edges
        edges = scratch.materialize(
            _normalize_edges(relabelled).coalesce(num_partitions)
        )
        scratch.release(prev_edges)
        mappings.append(mapping)
    return mappings


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    undirected = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return undirected.filter(col("source") != col("target")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(
        hash_node("source") < hash_node("target"), col("source")
    ).otherwise(col("target"))
    return (
        edges.select(
            explode(array("source", "target")).alias("name"),
            min_endpoint.alias("lower"),
        )
        .groupBy("name")
        .agg(min_by("lower", hash_node("lower")).alias("new_name"))
    )


def _renamed(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(
        col("name").alias(column), col("new_name").alias("_renamed")
    )
    return (
        null_safe_join(df, lookup_df, [column], "left")
        .withColumn(column, coalesce("_renamed", column))
        .drop("_renamed")
    )
