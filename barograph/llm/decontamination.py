"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions.

Tokens are lowercased runs of letters and digits. A document *overlaps* a benchmark item if the
two can be aligned so that 13 tokens match within a 17-token window. Items with fewer than 16
tokens require ten matches plus half of the remaining tokens, or a full match if they have ten or
fewer. Items with fewer than eight tokens are too short to be evidence and never match.

A seed is the hash of the tokens selected by a mask. The masks are chosen so that at least one
avoids the substitutions wherever they occur (Kucherov, Noé and Roytberg, 2005), so joining on
seeds misses no overlaps. Only built-in DataFrame functions are used; no rows leave the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barograph.llm.frames import (
    broadcast_if_small,
    matches_document,
    let,
    text_hash,
    text_or_empty,
    unique_column_name,
)
from barograph.operators.joins import null_safe_join
from barograph.sources.workspace import Scratch, materialize

SEED_MASKS = ("110111", "1001000111", "1011101")
MATCH_WINDOW_TOKENS = 17
MIN_MATCHING_TOKENS = 13
MIN_ITEM_TOKENS = 8

# A seed's context extends far enough on both sides to cover any window containing the seed.
_LEFT_CONTEXT_TOKENS = MATCH_WINDOW_TOKENS - min(map(len, SEED_MASKS))
_CONTEXT_TOKENS = _LEFT_CONTEXT_TOKENS + MATCH_WINDOW_TOKENS
_PASSAGE_TOKENS = 256
# Caps the Bloom filter's row count for any benchmark size. Saturation only adds false positives.
_FILTER_WORDS = 1 << 22
_BROADCAST_SEEDS = 200_000
_DOCUMENT_KEY = ("doc_id", "text_hash")


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping document and item: ``doc_id``, ``item_id``, and the
    zero-based ``first_token`` and ``last_token`` of the overlap in the document.

    The corpus is scanned once and is not shuffled: a Bloom filter built from the benchmark's seeds
    rejects nearly all corpus seeds, and the rest carry only a few tokens of context.

    Texts are searched in full; null and empty texts never match. Rows with the same id and text
    count as one document, while different texts are evaluated separately even if their ids are
    null or duplicated. Benchmark rows that share an id count as one item. Other columns are ignored.
    """
    return _compute_overlaps(documents, benchmark).drop("text_hash")


def flag_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per row of ``documents``: ``doc_id``, ``contaminated``, the overlapping item
    count ``n_items``, the minimum ``item_id`` and ``first_token``, and the maximum ``last_token``.
    The last three are null for clean documents. See ``find_overlaps``."""
    overlap_stats = (
        _compute_overlaps(documents, benchmark)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("first_token").alias("first_token"),
            F.max("last_token").alias("last_token"),
        )
    )
    document_keys = documents.select("doc_id", text_hash().alias("text_hash"))
    return null_safe_join(document_keys, overlap_stats, _DOCUMENT_KEY, "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "first_token",
        "last_token",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any item, preserving all columns. See ``find_overlaps``."""
    key_col = unique_column_name(documents, "found")
    keys = _compute_overlaps(documents, benchmark).select(
        struct(*_DOCUMENT_KEY).alias(key_col)
    )
    join_condition = matches_document(col(key_col)["doc_id"], col(key_col)["text_hash"])
    return documents.join(broadcast_if_small(keys), join_condition, "left_anti")


def _compute_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", text_hash().alias("text_hash"), "text")
    context_start = (col("start") + col("at") - _LEFT_CONTEXT_TOKENS).alias("origin")
    with Scratch(documents.sparkSession) as scratch:
        benchmark_seeds = scratch.materialize(_generate_benchmark_seeds(benchmark))
        candidates = _apply_bloom_filter(
            _generate_seeds(texts, *_DOCUMENT_KEY), benchmark_seeds
        )
        probes = candidates.select(
            *_DOCUMENT_KEY, "seed", context_start, _slice_context()
        )
        hits = probes.join(
            broadcast_if_small(benchmark_seeds, _BROADCAST_SEEDS), "seed"
        )
        verified = hits.select(
            *_DOCUMENT_KEY, "item_id", "origin", inline(_find_matching_spans())
        )
        return materialize(
            verified.groupBy(*_DOCUMENT_KEY, "item_id").agg(
                F.min(col("origin") + col("first")).alias("first_token"),
                F.max(col("origin") + col("last")).alias("last_token"),
            )
        )


def _generate_seeds(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per token and mask. Rows carry a bounded passage instead of the full text."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)
    left_padding = array_repeat(lit(None).cast("int"), _LEFT_CONTEXT_TOKENS)
    tokens = concat(left_padding, transform(words, lambda word: F.hash(word)))
    passages = texts.select(*key_cols, inline(let(tokens, _split_passages)))

    def hash_seed(mask: str) -> Column:
        offsets = (
            _LEFT_CONTEXT_TOKENS + index for index, bit in enumerate(mask) if bit == "1"
        )
        hashes = (get("passage", col("at") + offset) for offset in offsets)
        return xxhash64(lit(int(mask, 2)), *hashes)

    last_pos = least(col("n_tokens") - col("start"), lit(_PASSAGE_TOKENS)) - 1
    positions = passages.filter(last_pos >= 0).withColumn(
        "at", explode(sequence(lit(0), last_pos))
    )
    return positions.select(
        "*", posexplode(array(*map(hash_seed, SEED_MASKS))).alias("mask", "seed")
    )


def _split_passages(tokens: Column) -> Column:
    n_tokens = size(tokens) - _LEFT_CONTEXT_TOKENS
    return transform(
        sequence(lit(0), n_tokens, lit(_PASSAGE_TOKENS)),
        lambda start: struct(
            n_tokens.alias("n_tokens"),
            start.alias("start"),
            F.slice(tokens, start + 1, _PASSAGE_TOKENS + _CONTEXT_TOKENS).alias(
                "passage"
            ),
        ),
    )


def _slice_context(name: str = "context") -> Column:
    return F.slice("passage", col("at") + 1, _CONTEXT_TOKENS).alias(name)


def _generate_benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    n_tokens = col("n_tokens")
    mask_length = get(lit([len(mask) for mask in SEED_MASKS]), col("mask"))
    min_matches = least(
        n_tokens, floor((n_tokens + 10) / 2).cast("int"), lit(MIN_MATCHING_TOKENS)
    )
    return (
        _generate_seeds(benchmark, "item_id")
        .filter(
            (n_tokens >= MIN_ITEM_TOKENS)
            & (col("start") + col("at") + mask_length <= n_tokens)
        )
        .select(
            "seed",
            "item_id",
            min_matches.alias("required"),
            _slice_context("item_context"),
        )
        .distinct()
    )


def _apply_bloom_filter(probes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the probes that pass a Bloom filter in which each seed sets three bits of one word."""
    word_index = col("seed").bitwiseAND(_FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return probes.join(broadcast(bloom_filter), might_contain, "left_semi")


def _find_matching_spans() -> Column:
    """Return the ``first`` and ``last`` position of each span with enough matches around a hit."""
    matches = zip_with(
        "context", "item_context", lambda doc_token, item_token: doc_token == item_token
    )
    match_positions = array_compact(
        transform(matches, lambda is_match, index: when(is_match, index))
    )

    def build_spans(positions: Column) -> Column:
        return transform(
            positions,
            lambda first, index: struct(
                first.alias("first"),
                get(positions, index + col("required") - 1).alias("last"),
            ),
        )

    return F.filter(
        let(match_positions, build_spans),
        lambda span: span["last"] - span["first"] < MATCH_WINDOW_TOKENS,
    )
