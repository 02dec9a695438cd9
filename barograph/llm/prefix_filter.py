"""Exact prefix filtering for candidate pairs that could still connect different groups.

Handles the buckets that remain unresolved after comparing each member with the bucket's leader.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from barograph.llm.frames import broadcast_if_small
from barograph.sources.workspace import Scratch

_PARITY_WORDS = 4


def find_candidate_pairs(
    sets: DataFrame, nodes: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Find pairs (source, target) of ``nodes`` (node, component) from ``sets`` (node, shingles).

    The candidates with a Jaccard similarity of at least ``percent`` yield the same connected
    components as an all-pairs comparison.
    """
    prefixes = scratch.materialize(
        _select_prefixes(_find_cross_group_passages(sets, nodes), percent)
    )
    return scratch.materialize(_generate_cross_group_pairs(prefixes, percent))


def _find_cross_group_passages(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the passages each node shares with other groups, as only these can connect groups.

    Shingles that occur in exactly the same nodes, such as those of a repeated line, are collapsed
    into one ``passage`` whose ``weight`` is their count. Each shingle flips one ``parity`` bit.
    """
    postings = sets.join(broadcast_if_small(nodes), "node").select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("passage"),
    )
    shingle_stats = postings.groupBy("passage").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("held_by"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    word_index = pmod(shiftright("passage", 6), lit(_PARITY_WORDS))
    bit_mask = expr("shiftleft(1L, int(passage & 63))")
    parity = (
        bit_xor(when(word_index == index, bit_mask).otherwise(0))
        for index in range(_PARITY_WORDS)
    )
    passages = (
        shingle_stats.filter("is_open")
        .groupBy("holders", "held_by")
        .agg(
            F.min("passage").alias("passage"),
            count("*").alias("weight"),
            array(*parity).alias("parity"),
        )
    )
    return postings.join(passages.drop("held_by"), "passage")


def _select_prefixes(passages: DataFrame, percent: int) -> DataFrame:
    """Select each node's prefix: the passages that could be the rarest one it shares with a match
    (Xiao, Wang, Lin and Yu, 2008). ``reach`` is the maximum set size of such a match.

    A node that only shares some boilerplate with many others has an empty prefix. Nodes with the
    same cross-group passages have the same ``template``.
    """
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(desc("holders"), "passage")
    max_overlap = col("most_in_common")
    max_match_size = floor((100 + percent) * max_overlap / percent) - col("size")
    window_cols = {
        "most_in_common": F.sum("weight").over(frequency_window),
        "template": bit_xor(xxhash64("passage")).over(node_window),
        "open": F.sum("weight").over(node_window),
        "parity": array(
            *(bit_xor(word).over(node_window) for word in _words("parity"))
        ),
    }
    prefixes = passages.withColumns(window_cols).filter(
        100 * max_overlap >= percent * col("size")
    )
    return prefixes.withColumn("reach", max_match_size).drop(
        "holders", "weight", "most_in_common"
    )


def _generate_cross_group_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Generate enough cross-group candidate pairs to find all groups that should be merged.

    Any match for a node also matches the smallest node with the same template, so only those are
    targets. Each node is first checked against aggregate bounds on each group's targets. This
    avoids pairing a large group's members with each other or with nodes that cannot match them.
    """
    smallest_nodes = prefixes.groupBy("template").agg(
        min_by("node", "size").alias("node")
    )
    targets = prefixes.join(smallest_nodes, "node", "left_semi").select(
        "passage",
        col("node").alias("target"),
        col("component").alias("group"),
        _pruning_bounds(*map(col, ("size", "reach", "open", "parity", "parity"))),
    )
    group_bounds = _pruning_bounds(
        F.min("bounds.size"),
        F.max("bounds.reach"),
        F.max("bounds.open"),
        array(*map(bit_and, _words("bounds.set_in_all"))),
        array(*map(bit_or, _words("bounds.set_in_any"))),
    )
    candidate_groups = prefixes.join(
        targets.groupBy("passage", "group").agg(group_bounds), "passage"
    ).filter((col("component") != col("group")) & _within_bounds(percent))
    candidate_pairs = candidate_groups.drop("bounds").join(
        targets, ["passage", "group"]
    )
    pair_cols = least("node", "target").alias("source"), greatest(
        "node", "target"
    ).alias("target")
    return candidate_pairs.filter(_within_bounds(percent)).select(*pair_cols).distinct()


def _pruning_bounds(*values: Column) -> Column:
    """Build the ``bounds`` struct of best-case sizes and parity masks for one or more nodes."""
    names = "size", "reach", "open", "set_in_all", "set_in_any"
    return struct(*(value.alias(name) for name, value in zip(names, values))).alias(
        "bounds"
    )


def _within_bounds(percent: int) -> Column:
    """Return whether a node could match any of the nodes summarized by ``bounds``.

    Each parity bit that differs from all of theirs implies a shingle in the symmetric difference
    (Sandes, Teodoro and Melo, 2020), which prunes most pairs before their sets are fetched.
    """
    bounds, size = col("bounds"), col("size")
    parities = zip(
        _words("parity"), _words("bounds.set_in_all"), _words("bounds.set_in_any")
    )
    differing_bits = sum(
        bit_count(word.bitwiseXOR(word.bitwiseAND(in_any).bitwiseOR(in_all)))
        for word, in_all, in_any in parities
    )
    twice_max_overlap = col("open") + bounds["open"] - differing_bits
    passes_size_filter = (bounds["size"] <= col("reach")) & (size <= bounds["reach"])
    return passes_size_filter & (
        (100 + percent) * twice_max_overlap >= 2 * percent * (size + bounds["size"])
    )


def _words(parity_col: str) -> list[Column]:
    return [col(parity_col)[index] for index in range(_PARITY_WORDS)]
