"""Score whole documents with a recurrent language model and a unigram baseline.

Text is split on ASCII whitespace, A-Z are lower-cased, and an end token is appended. The network
predicts the most frequent tokens directly. For any other token it predicts the *shape*, a hash of
the first and last byte, whose probability is divided among its tokens by corpus frequency. Both
models are therefore distributions over the same vocabulary, so their scores are comparable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from barograph.llm.batches import (
    MEGABYTE,
    Words,
    to_list_array,
    slice_by_bytes,
    to_utf8_buffers,
)
from barograph.llm.frames import text_or_empty
from barograph.llm.gru import Gru
from barograph.llm.gru_training import TrainingConfig, train_gru
from barograph.sources.workspace import Scratch, materialize

SMOOTHING = 0.1

_NUM_TOKEN_SHAPES = 251
_TEXT_BATCH_BYTES = 16 * MEGABYTE
_MAX_COMMON_TOKEN_LENGTH = 64
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_common long, log_counts double, log_model double, "
    "rare array<string>"
)


@dataclass(frozen=True)
class Lexicon:
    """A bounded subset of the token counts that is sent to every task.

    ``common`` is sorted by descending ``counts``. The network's symbols are the first ``shortlist``
    tokens followed by the shapes. ``masses`` holds the smoothed count of each symbol.
    """

    common: pa.Array
    counts: np.ndarray
    shortlist: int
    masses: np.ndarray

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        shortlist_ids = _lookup_indices(tokens, self.common[: self.shortlist])
        return np.where(
            shortlist_ids >= 0, shortlist_ids, self.shortlist + _token_shapes(tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of one or more texts and the symbol count per text."""
        chunks = (
            _tokenize(texts[chunk])
            for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES)
        )
        encoded = [
            (self.symbols(words.distinct)[words.codes], words.counts)
            for words in chunks
        ]
        return tuple(map(np.concatenate, zip(*encoded)))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its token statistics.

    ``counts`` (token, shape, count) grows with the corpus, so it remains a DataFrame.
    """

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: Gru


def fit_language_model(
    documents: DataFrame,
    hidden_size: int = 16,
    shortlist: int = 4096,
    common_tokens: int = 300_000,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Count every token of ``documents`` (doc_id, text) and train the network on all of them.

    At most ``common_tokens`` counts are collected and sent to the tasks, which keeps the frequent
    tokens out of the join when scoring. A null text yields only the end token, and duplicate rows
    are counted each time. With empty input, all shapes are equally likely.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    counts = materialize(_count_tokens(texts))
    shape_stats = counts.groupBy("shape").agg(F.sum("count"), count("*")).toArrow()
    shapes, totals, n_distinct = (column.to_numpy() for column in shape_stats.columns)
    common, common_counts = _collect_top_tokens(counts, common_tokens)

    head_mass = common_counts[:shortlist] + SMOOTHING
    # Each shape reserves the same smoothing mass for an unseen token as the baseline does.
    tail_mass = (
        np.bincount(shapes, totals + SMOOTHING * n_distinct, _NUM_TOKEN_SHAPES)
        + SMOOTHING
    )
    tail_mass -= np.bincount(
        _token_shapes(common[:shortlist]), head_mass, _NUM_TOKEN_SHAPES
    )
    lexicon = Lexicon(
        common, common_counts, len(head_mass), np.concatenate([head_mass, tail_mass])
    )
    network = train_gru(
        texts, lexicon.encode, Gru.untrained(lexicon.masses, hidden_size), training
    )
    return LanguageModel(
        counts, int(totals.sum()), int(n_distinct.sum()), lexicon, network
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), and the whole text's log10 probability under the smoothed unigram model
    (``base_score``) and under the network (``score``).

    A null or empty text yields only the end token. Rows are scored independently, even with null
    or duplicate ids. Empty input produces empty output, and other columns are ignored.
    """
    lexicon, network = model.lexicon, model.network

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                yield _compute_partial_scores(batch[chunk], lexicon, network)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scored = texts.mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    with Scratch(documents.sparkSession) as scratch:
        partial = scratch.materialize(
            scored.withColumn("row", monotonically_increasing_id())
        )
        joined = partial.join(
            _aggregate_rare_tokens(partial, model.counts), "row", "left"
        )
        log_rare = coalesce("log_rare", lit(0.0))
        base_score = col("log_counts") + log_rare - col("n_tokens") * log_total
        return materialize(
            joined.select(
                "doc_id",
                "n_tokens",
                (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
                base_score.alias("base_score"),
                (col("log_model") + log_rare).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> Words:
    """Lower-case and split texts. An appended space yields an empty word, used as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return Words.from_lists(
        pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    )


def _token_shapes(tokens: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(tokens)
    is_nonempty = np.diff(offsets) > 0
    first_bytes = data[offsets[:-1][is_nonempty]]
    last_bytes = data[offsets[1:][is_nonempty] - 1]
    shapes = np.zeros(len(tokens), np.int32)
    shapes[is_nonempty] = (
        first_bytes.astype(np.int32) * 61 + last_bytes
    ) % _NUM_TOKEN_SHAPES
    return shapes


def _lookup_indices(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                tokens = _tokenize(batch["text"][chunk])
                columns = [
                    tokens.distinct,
                    _token_shapes(tokens.distinct),
                    tokens.frequencies(),
                ]
                yield pa.record_batch(columns, names=["token", "shape", "count"])

    counts = texts.select("text").mapInArrow(
        count_partition, "token string, shape int, count long"
    )
    return counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))


def _collect_top_tokens(counts: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Collect the ``limit`` most frequent tokens and their counts, skipping overlong tokens.

    A log-scale histogram gives a frequency cutoff first, which keeps the top-k input small.
    """
    bucket = floor(4 * log2("count"))
    eligible = counts.filter(octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    histogram = sorted(eligible.groupBy(bucket).count().collect(), reverse=True)
    reaches_limit = np.cumsum([size for _, size in histogram]) >= limit
    cutoff = histogram[reaches_limit.argmax()][0] if reaches_limit.any() else 0
    top = (
        eligible.filter(bucket >= cutoff)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )
    return top["token"].combine_chunks(), top["count"].to_numpy()


def _compute_partial_scores(
    batch: pa.RecordBatch, lexicon: Lexicon, network: Gru
) -> pa.RecordBatch:
    """Compute both scores without rare-token counts, and list the rare tokens for a later join."""
    tokens = _tokenize(batch["text"])
    ranks = _lookup_indices(tokens.distinct, lexicon.common)
    symbols = lexicon.symbols(tokens.distinct)
    is_common = ranks >= 0
    n_common = tokens.total(is_common).astype(np.int64)
    rare_tokens = tokens.distinct.take(tokens.codes[~is_common[tokens.codes]])

    log_counts = np.zeros(len(ranks))
    log_counts[is_common] = np.log10(lexicon.counts[ranks[is_common]] + SMOOTHING)
    log_conditional_probs = log_counts - np.log10(lexicon.masses[symbols])
    log_sequence_probs = network.log_likelihoods(
        symbols[tokens.codes], tokens.counts
    ) / math.log(10)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.counts.astype(np.int64),
            "n_common": n_common,
            "log_counts": tokens.total(log_counts),
            "log_model": log_sequence_probs + tokens.total(log_conditional_probs),
            "rare": to_list_array(rare_tokens, tokens.counts - n_common),
        }
    )


def _aggregate_rare_tokens(partial_scores: DataFrame, counts: DataFrame) -> DataFrame:
    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    log_count = log10(coalesce("count", lit(0)) + SMOOTHING)
    return (
        rare_tokens.join(counts, "token", "left")
        .groupBy("row")
        .agg(count("count").alias("n_rare"), F.sum(log_count).alias("log_rare"))
    )
