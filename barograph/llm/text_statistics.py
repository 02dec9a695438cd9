"""Language-agnostic text quality statistics, implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

from barograph.llm.frames import let, text_or_empty


def text_statistics(text: Column | str = "text") -> Column:
    """Return text statistics as a struct of doubles.

    Null text is treated as empty, and ratios are 0 for empty text.
    """
    text = text_or_empty(text)
    parts = struct(
        length(text).alias("chars"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Prose is mostly lowercase letters, so stripping them first makes later counts cheap.
        regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\s]+", "").alias("marks"),
    )
    return let(parts, _compute_statistics)


def _compute_statistics(parts: Column) -> Column:
    char_count, words, lines, marks = (
        parts[name] for name in ("chars", "words", "lines", "marks")
    )
    word_count = size(words)
    line_count = size(lines)

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(marks, f"[^{char_class}]+", ""))

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    consecutive_duplicates = F.filter(
        words, lambda word, index: word == get(words, index - 1)
    )
    statistics = {
        "log_words": log1p(word_count),
        "chars_per_word": ratio(char_count, word_count),
        "log_words_per_line": log1p(ratio(word_count, line_count)),
        "capital_share": ratio(count_chars(r"\p{Lu}"), char_count),
        "digit_share": ratio(count_chars(r"\p{N}"), char_count),
        "symbol_share": ratio(count_chars(r"\p{S}#%&*@_/\\"), char_count),
        "punctuation_share": ratio(count_chars(r"\p{P}"), char_count),
        "mark_share": ratio(length(marks), char_count),
        "stops_per_word": ratio(count_chars(".!?"), word_count),
        "echoed_word_share": ratio(size(consecutive_duplicates), word_count),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        "vocabulary_richness": log(size(array_distinct(words)) + 2)
        / log(word_count + 2),
        "repeated_line_share": ratio(
            line_count - size(array_distinct(lines)), line_count
        ),
    }
    return struct(*(value.alias(name) for name, value in statistics.items()))
