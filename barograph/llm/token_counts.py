"""Token counts per section or field, computed by tokenizing each document once.

Tokenizing sections separately would change the tokens at their boundaries, so the counts would not
add up to what a model sees. Instead, each token's character span is matched to the section spans
by binary search. This happens within the row and needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat_ws,
    length,
    lit,
    struct,
    transform,
)

from barograph.llm.batches import (
    MEGABYTE,
    to_list_array,
    counts_to_offsets,
    slice_by_bytes,
    to_struct_array,
    to_utf8_buffers,
)
from barograph.llm.frames import text_or_empty, with_struct_fields
from barograph.llm.tokenizer import ByteLevelTokenizer

LINE_END = r"\n+"
SENTENCE_END = r"[.!?]\s+|\n\s*"

_TEXT_BATCH_BYTES = 8 * MEGABYTE
_COUNT_SCHEMA = (
    "n_tokens long, "
    "sections array<struct<name: string, start: long, end: long, tokens: long, crossing: long>>"
)


class AllocationRule(Enum):
    """Which character of a token determines the section it is assigned to.

    ``MIDDLE`` assigns a token to the section containing most of it. Ties go to the earlier section.
    """

    FIRST = 0
    MIDDLE = 1
    LAST = 2

    def deciding_character(
        self, first_char: np.ndarray, last_char: np.ndarray
    ) -> np.ndarray:
        return first_char + (last_char - first_char) * self.value // 2


def count_in_spans(
    documents: DataFrame,
    spans: Column,
    tokenizer: ByteLevelTokenizer,
    rule: AllocationRule = AllocationRule.MIDDLE,
    text: Column | str = "text",
) -> DataFrame:
    """Add the total token count as ``n_tokens`` and the counts per span as ``sections``.

    For each span, ``tokens`` is the number of tokens assigned to it, and ``crossing`` is how many
    of those extend past its boundaries.

    ``spans`` is an array of (name, start, end) structs with zero-based, end-exclusive character
    offsets. If the spans partition the text, their counts sum to ``n_tokens``. Tokens in a gap
    count only toward ``n_tokens``, and overlapping or duplicate spans are counted independently.

    Each text is tokenized in full, with null treated as empty. Spans are clipped to the text, a
    null bound is 0, a reversed span is empty, and a null array has no spans. All rows are
    preserved, including duplicates, and existing columns with either output name are replaced.
    """

    @arrow_udf(_COUNT_SCHEMA)
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, sections in batches:
            for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES):
                yield _allocate_tokens(texts[chunk], sections[chunk], tokenizer, rule)

    typed_spans = transform(
        spans, lambda span: _span(span["name"], span["start"], span["end"])
    )
    return with_struct_fields(documents, count_tokens(text_or_empty(text), typed_spans))


def count_in_sections(
    documents: DataFrame,
    section_end: str,
    tokenizer: ByteLevelTokenizer,
    rule: AllocationRule = AllocationRule.MIDDLE,
) -> DataFrame:
    """Count tokens as in ``count_in_spans``, splitting after each ``section_end`` regex match.

    Sections are unnamed and partition the text, so an empty or null text has none.
    """
    pattern = re.compile(section_end)

    @arrow_udf(_COUNT_SCHEMA)
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES):
                yield _allocate_tokens(
                    texts[chunk],
                    _split_sections(texts[chunk], pattern),
                    tokenizer,
                    rule,
                )

    return with_struct_fields(documents, count_tokens(text_or_empty()))


def count_in_fields(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer: ByteLevelTokenizer,
    separator: str = "\n\n",
    rule: AllocationRule = AllocationRule.MIDDLE,
) -> DataFrame:
    """Concatenate ``fields`` and count tokens as in ``count_in_spans``, with one span per field.

    Null fields are treated as empty, and separators are excluded from the spans.
    """
    texts = [text_or_empty(field) for field in fields]
    spans, start = [], lit(0)
    for field, text in zip(fields, texts):
        spans.append(_span(lit(field), start, start + length(text)))
        start = start + length(text) + len(separator)
    return count_in_spans(
        df, array(*spans), tokenizer, rule, concat_ws(separator, *texts)
    )


def _span(name: Column, start: Column, end: Column) -> Column:
    return struct(name, start, end).cast("struct<name: string, start: long, end: long>")


def _split_sections(texts: pa.Array, pattern: re.Pattern) -> pa.ListArray:
    starts, ends, counts = [], [], []
    for text in texts.to_pylist():
        offsets = sorted({0, *map(re.Match.end, pattern.finditer(text)), len(text)})
        starts += offsets[:-1]
        ends += offsets[1:]
        counts.append(len(offsets) - 1)
    bounds = {"start": np.array(starts, np.int64), "end": np.array(ends, np.int64)}
    return to_list_array(
        to_struct_array(name=pa.nulls(len(starts), pa.string()), **bounds),
        np.array(counts),
    )


def _allocate_tokens(
    texts: pa.Array,
    sections: pa.ListArray,
    tokenizer: ByteLevelTokenizer,
    rule: AllocationRule,
) -> pa.StructArray:
    """Count tokens per section, using batch-wide offsets to search all texts at once."""
    token_ids, token_counts = tokenizer.encode(texts)
    first_char, last_char = _character_spans(texts, tokenizer.token_bytes[token_ids])
    anchor_char = rule.deciding_character(first_char, last_char)

    spans = sections.flatten()
    span_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    names, starts, ends = spans.flatten()
    lengths = pc.utf8_length(texts).to_numpy()
    limits, text_offsets = (
        np.repeat(values, span_counts)
        for values in (lengths, counts_to_offsets(lengths)[:-1])
    )
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, limits)
    ends = np.clip(ends.fill_null(0).to_numpy(), starts, limits)

    low = (text_offsets + starts).astype(np.int32)
    high = (text_offsets + ends).astype(np.int32)
    num_assigned = np.searchsorted(anchor_char, high) - np.searchsorted(
        anchor_char, low
    )
    num_contained = np.maximum(
        np.searchsorted(last_char, high) - np.searchsorted(first_char, low), 0
    )
    num_crossing = num_assigned - num_contained
    section_stats = to_struct_array(
        name=names, start=starts, end=ends, tokens=num_assigned, crossing=num_crossing
    )
    return to_struct_array(
        n_tokens=token_counts, sections=to_list_array(section_stats, span_counts)
    )


def _character_spans(
    texts: pa.Array, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's first and last character index.

    Several tokens may share one multibyte character.
    """
    data, _ = to_utf8_buffers(texts)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    ends = np.cumsum(token_bytes, dtype=np.int32)
    return cumulative_chars[ends - token_bytes] - 1, cumulative_chars[ends - 1] - 1
