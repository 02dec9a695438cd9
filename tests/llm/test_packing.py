"""Test differencing-based bin packing on known cases, and lossless document round trips."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barograph.llm.differencing import balance_bins, reduce_padding, pack_bins
from barograph.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def test_differencing_beats_greedy_partitioning_on_textbook_case():
    lengths = [8, 7, 6, 5, 4]
    assert [bin_.load for bin_ in balance_bins(range(5), lengths, 2)] == [14, 16]
    assert [bin_.load for bin_ in balance_bins(range(5), lengths, 3)] == [8, 11, 11]


def test_bin_count_increases_until_all_items_fit():
    assert len(pack_bins([6, 6, 6], capacity=10, slack=0)) == 3
    with pytest.raises(ValueError, match="lengths"):
        pack_bins([11], capacity=10, slack=0)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(0, 5))
def test_assigns_each_item_to_one_bin_within_capacity(lengths, slack):
    bins = pack_bins(lengths, 50, slack)
    assert sorted(item for bin_ in bins for item in bin_.items) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[item] for item in items) <= 50 for load, items in bins
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([0, 0.02, 0.3]))
def test_reduce_padding_respects_limit_and_covers_each_position_once(
    lengths, max_padding
):
    bins = reduce_padding(pack_bins(lengths, 50, 0), lengths, 50, max_padding)
    parts = [part for bin_ in bins for part in bin_]
    covered = [
        (item, start + pos) for item, start, length in parts for pos in range(length)
    ]
    assert sorted(covered) == [
        (item, pos) for item, size in enumerate(lengths) for pos in range(size)
    ]
    assert all(part.length > 0 for part in parts)
    assert all(sum(part.length for part in bin_) <= 50 for bin_ in bins)
    assert 50 * len(bins) - sum(lengths) <= max(49, max_padding * 50 * len(bins))


def test_items_are_not_split_when_padding_is_within_limit():
    lengths = [9] * 30
    bins = pack_bins(lengths, capacity=10, slack=0)
    assert reduce_padding(bins, lengths, 10, 0.15) == [
        [(item, 0, 9)] for item in range(30)
    ]
    assert len(reduce_padding(bins, lengths, 10, 0)) == 27


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            prose(9_000, 0),
            *(prose(seed % 70, seed) for seed in range(400)),
        ],
        [prose(55, seed) for seed in range(400)],
    ],
    ids=["mixed lengths", "about half a sequence each"],
)
def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, plain_tokenizer, texts
):
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, texts), "ids start"), tokenizer, 256
    )
    pieces_df = with_conflicting_columns(
        pieces_df, "piece lot rank offset placement skipped"
    )
    packed_df = pack_pieces(pieces_df, 256, group_size=200)
    passthrough_df = packed_df.select(
        "piece", "rank", "placement", "skipped"
    ).distinct()
    assert_same_rows(passthrough_df, [("mine",) * 4])

    sequences = assemble_sequences(packed_df, 256).collect()
    recovered = defaultdict(dict)
    for _, length, token_bytes, parts in sequences:
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert ids[length:] == [0] * (256 - length)
        assert np.cumsum([0, *(part.length for part in parts)]).tolist() == [
            *(part.offset for part in parts),
            length,
        ]
        for offset, doc_id, start, size in parts:
            recovered[doc_id].update(enumerate(ids[offset : offset + size], start))
    expected = [[*plain_tokenizer.encode(text or "").ids, 1] for text in texts]
    assert recovered == {
        doc_id: dict(enumerate(ids)) for doc_id, ids in enumerate(expected)
    }
    assert sum(row.length for row in sequences) == sum(map(len, expected))
    assert sum(map(len, expected)) > 0.97 * 256 * len(sequences)


def test_packing_plan_is_independent_of_partitioning(spark, tokenizer):
    docs_df = documents(spark, (prose(seed % 30, seed) for seed in range(100)))
    single_partition_df, multi_partition_df = (
        pack_pieces(
            tokenize_and_split(docs_df.repartition(num_partitions), tokenizer, 64),
            64,
            group_size=40,
        )
        for num_partitions in (1, 5)
    )
    assert_same_rows(multi_partition_df, collect_rows(single_partition_df))


def test_packs_all_duplicate_rows_in_bounded_groups(spark, tokenizer):
    pieces_df = tokenize_and_split(
        table(spark, DOCUMENT_SCHEMA, [(None, None)] * 25), tokenizer
    )
    counts_df = pack_pieces(pieces_df, group_size=10).groupBy("sequence_id").count()
    assert_same_rows(counts_df.select("count"), [(9,), (8,), (8,)])


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_key_pieces_are_packed_with_other_documents(spark, hot_id):
    rows = [(hot_id, 0, 60)] * 100 + [(100 + index, 0, 20) for index in range(200)]
    pieces_df = table(spark, "doc_id bigint, start bigint, length bigint", rows)
    lengths_df = (
        pack_pieces(pieces_df, 100, group_size=30).groupBy("sequence_id").sum("length")
    )
    assert Counter(length for _, length in lengths_df.collect()) == {100: 100}


def test_splits_pieces_just_over_half_capacity_to_fill_sequences(spark):
    rows = [(doc_id, 0, 55) for doc_id in range(100)]
    pieces_df = table(spark, "doc_id bigint, start bigint, length bigint", rows)
    lengths_df = (
        pack_pieces(pieces_df, 100, max_padding=0).groupBy("sequence_id").sum("length")
    )
    assert Counter(length for _, length in lengths_df.collect()) == {100: 55}


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, []), tokenizer))
    ).isEmpty()
