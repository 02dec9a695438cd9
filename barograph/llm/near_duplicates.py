"""Near-duplicate document clustering with MinHash LSH and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no
   further work.
2. Nodes are hashed into the buckets of tensored MinHash tables.
3. Each bucket member is compared only with the bucket's leader. This is linear in the bucket size
   and is enough to connect nearly every group.
4. If a bucket still spans several groups, an exact prefix filter finds the remaining edges between
   them. Buckets therefore need neither a size cap nor an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from barograph.llm.batches import MEGABYTE, to_list_array, slice_by_bytes
from barograph.llm.frames import (
    broadcast_if_small,
    matches_document,
    text_hash,
    text_or_empty,
    unique_column_name,
)
from barograph.llm.minhash import TensoredBanding, shingle_sets, lsh_bucket_keys
from barograph.llm.prefix_filter import find_candidate_pairs
from barograph.operators.components import connected_components
from barograph.operators.joins import null_safe_join
from barograph.sources.workspace import Scratch, materialize

_TEXT_BATCH_BYTES = 4 * MEGABYTE


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. The default banding has a false negative rate of 2e-6 at exactly 75%.
    """

    width: int = 5
    percent: int = 75
    banding: TensoredBanding = TensoredBanding()


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    id in its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Texts are compared without truncation. Null texts and texts with no words match nothing.
    Matching uses only the text, so duplicate rows get the same result. A null id is the component
    id only if the group has no other id. Empty input gives empty output; other columns are ignored.
    """
    return _cluster_documents(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each ``group_near_duplicates`` group, with all its columns.

    Rows with the same id and text are deduplicated. Texts are shuffled only if there are too many
    rows to drop for a broadcast join.
    """
    status_counts = (
        _cluster_documents(documents, similarity)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = materialize(status_counts.filter(~col("kept") | (col("count") > 1)))
    key_col = unique_column_name(documents, "listed")
    keys = duplicates.select(struct("doc_id", "text_hash", "kept").alias(key_col))
    join_condition = matches_document(col(key_col)["doc_id"], col(key_col)["text_hash"])

    unique_docs = documents.join(broadcast_if_small(keys), join_condition, "left_anti")
    kept_keys = keys.filter(col(key_col)["kept"])
    if kept_keys.isEmpty():
        return unique_docs
    exact_duplicates = documents.join(
        broadcast_if_small(kept_keys), join_condition, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.materialize(_compute_sketches(texts, similarity))
        nodes = scratch.materialize(_nodes(sketches))
        shared_keys = scratch.materialize(_find_shared_half_keys(nodes))
        pairs = scratch.materialize(_pairs_with_leaders(shared_keys))
        paired_nodes = pairs.select(
            explode(array("source", "target")).alias("node")
        ).distinct()
        candidates = scratch.materialize(
            paired_nodes.join(nodes.drop("halves", "fingerprint"), "node")
        )
        sets = scratch.materialize(
            _compute_candidate_shingles(texts, candidates, similarity.width)
        )

        edges = _confirmed(pairs, sets, similarity.percent)
        groups = scratch.materialize(
            connected_components(candidates.select("node"), edges)
        )
        unresolved_nodes = scratch.materialize(_find_unresolved_nodes(pairs, groups))
        extra_pairs = find_candidate_pairs(
            sets, unresolved_nodes, similarity.percent, scratch
        )
        groups = _merge_groups(
            groups, _confirmed(extra_pairs, sets, similarity.percent)
        )

        label_cols = "fingerprint", coalesce("component", "node").alias("group")
        labels = scratch.materialize(
            nodes.join(groups, "node", "left").select(*label_cols)
        )
        labelled = sketches.drop("halves").join(labels, "fingerprint", "left")
        return materialize(_with_component_ids(labelled))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                sets = shingle_sets(batch["text"][chunk], similarity.width)
                half_keys = similarity.banding.half_keys(sets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text_hash": batch["text_hash"][chunk],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "fingerprint": [xxh3_128_digest(shingles) for shingles in sets],
                        "halves": to_list_array(
                            half_keys.ravel(), np.full(*half_keys.shape)
                        ),
                    }
                )

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, halves array<long>"
    sketches = texts.withColumn("text_hash", text_hash()).mapInArrow(
        sketch_batches, schema
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a representative document."""
    representative_cols = (
        min_by(name, "row").alias(name) for name in ("doc_id", "text_hash")
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    return non_empty.groupBy("fingerprint", "halves").agg(
        F.min("row").alias("node"), *representative_cols
    )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return the half-keys each node shares with other nodes. Only these can cause a bucket
    collision, so most nodes are pruned before any bucket keys are generated."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    tie_break = xxhash64("node") / 2.0**64
    return (
        null_safe_join(half_keys, shared_keys, ["half"])
        .groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("company"),
        )
        .filter(size("halves") > 1)
        .select("node", "halves", (col("company") + tie_break).alias("centrality"))
    )


def _pairs_with_leaders(shared_keys: DataFrame) -> DataFrame:
    """Pair each node (``source``) with the leaders of its buckets (``target``).

    A bucket's leader is the member that shares the most half-keys with other nodes. It is usually
    the original that the others are variants of, and usually the same across a group's buckets.
    """
    entries = shared_keys.select(
        "node", "centrality", explode(lsh_bucket_keys(shared_keys.halves)).alias("key")
    )
    leader = max_by("node", "centrality").alias("target")
    buckets = entries.groupBy("key").agg(leader, count("*").alias("size"))
    members = null_safe_join(entries, buckets.filter(col("size") > 1), ["key"])
    non_leaders = members.filter(col("node") != col("target"))
    return non_leaders.select(col("node").alias("source"), "target").distinct()


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute shingle sets for the candidates only, since the sets are larger than the texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                sets = shingle_sets(batch["text"][chunk], width)
                shingles = to_list_array(np.concatenate(sets), [len(s) for s in sets])
                yield pa.record_batch(
                    {"node": batch["node"][chunk], "shingles": shingles}
                )

    candidate_keys = broadcast_if_small(candidates).withColumnRenamed(
        "doc_id", "wanted"
    )
    matched = texts.join(
        candidate_keys, matches_document(col("wanted"), col("text_hash"))
    )
    distinct_texts = matched.select("node", "text").distinct()
    return distinct_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    joined = sets.toDF("source", "ours").join(broadcast_if_small(pairs), "source")
    joined = joined.join(sets.toDF("target", "theirs"), "target")
    overlap = size(array_intersect("ours", "theirs")).cast("long")
    total_size = size("ours").cast("long") + size("theirs")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "source", "target"
    )


def _filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = pairs.join(groups.toDF("source", "source_group"), "source")
    labelled = labelled.join(groups.toDF("target", "target_group"), "target")
    return labelled.filter(col("source_group") != col("target_group"))


def _find_unresolved_nodes(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the source nodes of each leader that has several, at least one outside its group."""
    cross_group_leaders = (
        _filter_cross_group_pairs(pairs, groups).select("target").distinct()
    )
    unresolved_leaders = (
        pairs.groupBy("target")
        .count()
        .filter(col("count") > 1)
        .join(cross_group_leaders, "target")
    )
    source_nodes = null_safe_join(pairs, unresolved_leaders, ["target"]).select(
        col("source").alias("node")
    )
    return groups.join(source_nodes, "node", "left_semi")


def _merge_groups(groups: DataFrame, node_edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``node_edges``."""
    group_edges = _filter_cross_group_pairs(node_edges, groups).select(
        "source_group", "target_group"
    )
    merged = connected_components(
        groups.toDF("member", "node"), group_edges.toDF("source", "target")
    )
    return merged.select(col("member").alias("node"), "component")


def _with_component_ids(labelled: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``. Rows without shingles have no node and are singletons."""
    grouped = labelled.withColumn("group", coalesce("group", "row"))
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return null_safe_join(grouped, component_ids, ["group"]).select(
        "doc_id", "text_hash", "n_shingles", "component_id", is_kept
    )
