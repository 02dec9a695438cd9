"""Tests for top-k search against a brute-force Python reference."""

import math
import random

import pytest

from barograph.llm.search import quantize, top_k
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import with_conflicting_columns

SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"
INT64_MAX = 2**63 - 1


def reference_top_k(queries, corpus, k, exclude_self=True):
    for query_id, *query in queries:
        query_weights = dict(zip(*query))
        scores = [
            (
                sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                vec_id,
            )
            for vec_id, *vector in corpus
            if vec_id != query_id or not exclude_self
        ]
        top_hits = sorted(
            (-max(-INT64_MAX, min(INT64_MAX, score)), vec_id)
            for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, hit[1], -hit[0]) for rank, hit in enumerate(top_hits, 1)
        )


def random_sparse_vectors(count, vocab_size, max_terms, max_weight):
    rng = random.Random(0)
    terms_per_vector = [
        rng.sample(range(vocab_size), rng.randint(0, max_terms)) for _ in range(count)
    ]
    return [
        (vec_id, term_ids, [rng.randint(-max_weight, max_weight) for _ in term_ids])
        for vec_id, term_ids in enumerate(terms_per_vector)
    ]


@pytest.mark.parametrize(
    ("terms", "filled", "largest"),
    [(300, 6, 2), (6, 6, 1), (12, 6, 10**6), (6, 6, 2**62)],
    ids=["sparse", "dense with ties", "wide", "overflowing"],
)
def test_top_k_matches_reference_across_shards_and_blocks(
    spark, terms, filled, largest
):
    corpus = random_sparse_vectors(150, terms, filled, largest)
    queries = corpus[::7]
    corpus += [corpus[7]] * 9 + [(1000 - index, *corpus[14][1:]) for index in range(70)]
    input_dfs = (table(spark, SPARSE_VECTOR_SCHEMA, rows) for rows in (queries, corpus))
    hits_df = top_k(*input_dfs, k=5, shard_rows=40, block_rows=8)
    assert_same_rows(hits_df, list(reference_top_k(queries, corpus, 5)))


@pytest.mark.parametrize("exclude_self", [True, False])
def test_large_k_returns_all_valid_candidates_and_skips_invalid_rows(
    spark, exclude_self
):
    valid_rows = [(1, [], []), (2, [5], [-3]), (3, [5], [4])]
    invalid_rows = [
        (None, [5], [9]),
        (4, None, None),
        (5, [5], [None]),
        (6, [5, 6], [1]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SPARSE_VECTOR_SCHEMA, valid_rows + invalid_rows),
        "score rank block shard number",
    )
    hits_df = top_k(vectors_df.union(vectors_df), vectors_df, 20, exclude_self)
    assert_same_rows(
        hits_df, list(reference_top_k(valid_rows, valid_rows, 20, exclude_self))
    )


def test_empty_tables(spark):
    vectors_df = table(spark, SPARSE_VECTOR_SCHEMA, [(1, [0], [1])])
    empty_df = table(spark, SPARSE_VECTOR_SCHEMA, [])
    assert top_k(vectors_df, empty_df, 3).isEmpty()
    assert top_k(empty_df, vectors_df, 3).isEmpty()


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    dense_vectors = [
        [0.5, 0.01, -0.01],
        [],
        [1e30],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    embeddings_df = table(
        spark, "vec_id bigint, embedding array<float>", enumerate(dense_vectors)
    )
    expected = [(0, [0, 2], [32, -1]), (1, [], []), (2, [0], [INT64_MAX])]
    assert (
        collect_rows(quantize(with_conflicting_columns(embeddings_df, "all terms")))
        == expected
    )
