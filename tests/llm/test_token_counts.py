"""Tests for token IDs and span allocation against the tokenizer library's encoding and offsets."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barograph.llm.token_counts import (
    SENTENCE_END,
    AllocationRule,
    count_in_fields,
    count_in_sections,
    count_in_spans,
)
from barograph.llm.tokenizer import ByteLevelTokenizer
from barograph.llm.vocabularies import resolve_vocabulary_path
from tests.builders import table
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [*"    \n\t\x1c\x85\xa0  　aZ9'é中🙂<.", "'s", "the", "<|endoftext|>"]
TEXT_SPANS_SCHEMA = "text string, spans array<struct<name string, start int, end int>>"


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6)
)
def test_encoding_by_distinct_words_matches_reference_ids(
    tokenizer, plain_tokenizer, texts
):
    expected = [
        plain_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(str(resolve_vocabulary_path(None, "word_bpe_49k.json")))


@pytest.mark.parametrize("rule", AllocationRule)
def test_each_token_is_allocated_to_exactly_one_sentence(
    spark, tokenizer, plain_tokenizer, rule
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["A cat. A 🙂 dog!  Über\n\n中文. x"] * 2,
        prose(2_000, 0),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, texts), "sections n_tokens record"
    )
    results = count_in_sections(documents_df, SENTENCE_END, tokenizer, rule).collect()
    for text, row in zip(texts, results, strict=True):
        offsets = plain_tokenizer.encode(text or "", add_special_tokens=False).offsets
        assert (
            row.n_tokens
            == len(offsets)
            == sum(section.tokens for section in row.sections)
        )
        assert "".join(
            text[section.start : section.end] for section in row.sections
        ) == (text or "")
        anchors = [(a, (a + b - 1) // 2, b - 1)[rule.value] for a, b in offsets]
        for _, start, end, token_count, crossing_count in row.sections:
            allocated = [
                span for span, anchor in zip(offsets, anchors) if start <= anchor < end
            ]
            assert (token_count, crossing_count) == (
                len(allocated),
                sum(a < start or b > end for a, b in allocated),
            )


def test_edge_case_spans_are_clipped_and_counted_independently(spark, tokenizer):
    spans = [
        ("all", None, 99),
        *[("twice", 3, 7)] * 2,
        ("bit", 4, 5),
        ("back", 9, 2),
        None,
    ]
    documents_df = table(
        spark,
        TEXT_SPANS_SCHEMA,
        [("one two three", spans), ("one", None), (None, spans[:1])],
    )
    results = count_in_spans(documents_df, col("spans"), tokenizer).collect()
    assert [row.n_tokens for row in results] == [3, 1, 0]
    assert [list(map(tuple, row.sections)) for row in results] == [
        [("all", 0, 13, 3, 0), *[("twice", 3, 7, 1, 0)] * 2, ("bit", 4, 5, 1, 1)]
        + [("back", 9, 9, 0, 0), (None, 0, 0, 0, 0)],
        [],
        [("all", 0, 0, 0, 0)],
    ]


def test_token_starting_in_separator_follows_allocation_rule(spark, tokenizer):
    documents_df = table(
        spark, "title string, note string, body string", [("one two", None, "three")]
    )
    for rule, expected in (
        (AllocationRule.MIDDLE, [2, 0, 1]),
        (AllocationRule.FIRST, [2, 0, 0]),
    ):
        (row,) = count_in_fields(
            documents_df, documents_df.columns, tokenizer, " ", rule
        ).collect()
        assert [section.name for section in row.sections] == documents_df.columns
        assert (row.n_tokens, [section.tokens for section in row.sections]) == (
            4,
            expected,
        )


def test_empty_input_returns_no_counts(spark, tokenizer):
    assert count_in_sections(documents(spark, []), SENTENCE_END, tokenizer).isEmpty()
