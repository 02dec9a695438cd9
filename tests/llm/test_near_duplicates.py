"""Test near-duplicate clustering against all-pairs Jaccard similarity, using synthetic variants."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barograph.llm import near_duplicates
from barograph.llm.minhash import TensoredBanding, shingle_sets, lsh_bucket_keys
from barograph.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    with_conflicting_columns,
    words,
)


def reference_clusters(texts):
    shingles = [
        {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in map(plain_words, texts)
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for pos in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[pos] = f"edit{seed}"
    return edited


@pytest.fixture
def compared(monkeypatch):
    """Record the candidate pair counts verified in the bucket-leader and prefix-filter passes."""
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return pair_counts


def one_bucket(shared):
    """Pair all nodes with one leader, so the prefix filter must find most edges (worst case)."""
    pairs_df = shared.select(
        col("node").alias("source"), shared.agg(F.min("node")).scalar()
    )
    return pairs_df.toDF("source", "target").filter("source <> target")


@pytest.mark.parametrize("distant_leader", [False, True])
def test_clusters_match_all_pairs_reference(
    spark, compared, monkeypatch, distant_leader
):
    if distant_leader:
        monkeypatch.setattr(near_duplicates, "_pairs_with_leaders", one_bucket)
    original = words(120, 1)
    long_doc = words(30_000, 2)
    chain = words(400, 3)
    variants = [apply_random_edits(original, 1 + seed % 6, seed) for seed in range(90)]
    edited_variants = [
        apply_random_edits(variant, 1, 100 + seed)
        for seed, variant in enumerate(variants[::5])
    ]
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 10)]
    at_threshold = [words(44, 4), words(34, 4), words(45, 5), words(34, 5)]
    token_lists = [
        *variants,
        original,
        *edited_variants,
        *sliding_windows,
        *at_threshold,
        long_doc,
        long_doc[500:],
    ]
    token_lists += [
        words(60, 6) + words(length, 200 + length) for length in range(2, 24)
    ]
    texts = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS * 2,
        "two lines",
        "X",
        "ab c",
        "a bc",
        "É",
        "é",
    ]
    assert_same_rows(
        group_near_duplicates(documents(spark, texts)), reference_clusters(texts)
    )
    assert compared[1] > 50 or not distant_leader


def test_comparisons_are_bounded_for_large_clusters_and_shared_passages(
    spark, compared
):
    original, passage = words(150, 1), words(70, 2)
    token_lists = [original] * 200 + [
        apply_random_edits(original, 2, seed) for seed in range(300)
    ]
    token_lists += [passage + words(40, seed) for seed in range(10, 310)]
    texts = list(map(" ".join, token_lists))
    assert_same_rows(
        group_near_duplicates(documents(spark, texts)), reference_clusters(texts)
    )
    assert sum(compared) < 15 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "broadcast_if_small", lambda df: df.hint("merge")
    )
    unique_rows = [
        (1, "one text"),
        (2, None),
        (3, None),
        (None, "nameless"),
        (4, "its other text"),
    ]
    duplicate_rows = [(1, "one text"), (4, "ONE  text"), (None, "one text"), (2, None)]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, duplicate_rows + unique_rows),
        "listed kept node text_hash count",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [row + ("mine",) * 6 for row in unique_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_lsh_miss_rate_matches_theoretical_probability():
    banding = TensoredBanding(halves=4)
    texts = [
        " ".join(words(count, seed)) for seed in range(3_000) for count in (84, 64)
    ]
    keys = banding.half_keys(shingle_sets(pa.array(texts), 5))
    miss_rate = ((keys[::2] == keys[1::2]).sum(1) < 2).mean()
    assert miss_rate == pytest.approx(banding.miss_probability(0.75), abs=0.025)
    assert TensoredBanding().miss_probability(0.75) < 2e-6


def test_each_half_key_pair_produces_distinct_bucket_key(spark):
    (keys,) = spark.range(1).select(lsh_bucket_keys(lit(list(range(20))))).first()
    assert len(set(keys)) == len(keys) == 190
