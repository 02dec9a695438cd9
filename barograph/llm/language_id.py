"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own probabilities for the same subword pieces. A text's likelihood is summed
over all segmentations, so no language depends on the tokenizer's segmentation. Pieces do not span
words, so the sum factorises over words, and each distinct word in a batch is scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from barograph.llm.batches import (
    MEGABYTE,
    Words,
    slice_by_bytes,
    to_struct_array,
    split_words,
    to_utf8_buffers,
    from_utf8_buffers,
)
from barograph.llm.frames import text_or_empty, with_struct_fields
from barograph.llm.segmentation import PieceVocabulary
from barograph.sources.workspace import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_TEXT_BATCH_BYTES = 16 * MEGABYTE
_LATTICE_BATCH_BYTES = MEGABYTE // 16
# Every language reserves the same probability mass for other languages' pieces and unseen pieces,
# so a foreign quotation penalises all languages equally and an unknown script favours none.
_BORROWED, _UNSEEN = 0.02, 0.001
_NON_LETTER_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModels:
    """Log-probabilities of each piece (rows) per language (columns), and language log-priors."""

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    weights: np.ndarray
    log_priors: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = _words(texts)
        scores = np.zeros((len(self.languages), len(words.distinct)))
        for chunk in slice_by_bytes(words.distinct, _LATTICE_BATCH_BYTES):
            lattice = self.vocabulary.lattice(words.distinct[chunk])
            scores[:, chunk] = lattice.log_likelihoods(self.weights).T
        return np.column_stack(
            [words.total(language_scores) for language_scores in scores]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability."""
        label_indices = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = self.log_likelihoods(texts) + self.log_priors
            label_indices = has_letter * (log_joint.argmax(1) + 1)
            score = has_letter / np.exp(
                log_joint - log_joint.max(1, keepdims=True)
            ).sum(1)
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(lang_pred=labels.take(label_indices), score=score)


def fit_language_models(
    documents: DataFrame,
    vocabulary: PieceVocabulary | None = None,
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit models on ``documents`` (doc_id, text, lang) by expectation maximisation in Spark.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing id and text, which also handles null or duplicate ids. Only counts per language and
    piece are collected to the driver. Rows with a null text or language are ignored. Duplicate
    rows count towards the language prior but are deduplicated before counting words.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    vocabulary = vocabulary or PieceVocabulary.from_sentencepiece()
    labelled = documents.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    weights = np.full((len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)))
    if doc_counts:
        with Scratch(documents.sparkSession) as scratch:
            words = scratch.materialize(
                _count_words(labelled, doc_counts, documents_per_language)
            )
            for _ in range(iterations):
                weights = _smoothed_log_probs(
                    _expected_counts(words, vocabulary, weights)
                )
    priors = [count / sum(doc_counts.values()) for count in doc_counts.values()]
    return LanguageModels(vocabulary, tuple(doc_counts), weights, np.log(priors))


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``models``
    has no languages. Ties are broken by language name. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES):
                yield models.predict(texts[chunk])

    return with_struct_fields(documents, predict(text_or_empty()))


def _words(texts: pa.Array) -> Words:
    """Split texts into lower-cased, space-prefixed words, dropping ASCII digits and punctuation."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    words = split_words(from_utf8_buffers(_NON_LETTER_TO_SPACE[data], offsets))
    return words._replace(distinct=pc.binary_replace_slice(words.distinct, 0, 0, " "))


def _count_words(
    labelled: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES):
                    words = _words(texts[chunk])
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(words.distinct)),
                            "word": words.distinct.cast(pa.string()),
                            "count": words.frequencies(),
                        }
                    )

    language = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    bucket = pmod(
        xxhash64("doc_id", "text"), get(lit(list(doc_counts.values())), language)
    )
    return (
        labelled.filter(bucket < sample_size)
        .distinct()
        .select(language.alias("language"), "text")
        .mapInArrow(count_partition, "language int, word string, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )


def _expected_counts(
    words: DataFrame, vocabulary: PieceVocabulary, weights: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(weights)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                for chunk in slice_by_bytes(
                    language_batch["word"], _LATTICE_BATCH_BYTES
                ):
                    lattice = vocabulary.lattice(language_batch["word"][chunk])
                    word_freqs = language_batch["count"][chunk].to_numpy()
                    counts[:, language] += lattice.expected_counts(
                        weights[:, language], word_freqs
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    totals = (
        words.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(flat_indices, counts, weights.size).reshape(weights.shape)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(0), 1)
    smoothed = probs + _BORROWED * probs.mean(1, keepdims=True) + _UNSEEN / len(counts)
    return np.log(smoothed / (1 + _BORROWED + _UNSEEN))
