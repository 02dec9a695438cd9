"""Test the forward algorithm against brute force, and predictions on synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from barograph.llm import language_id
from barograph.llm.language_id import fit_language_models, identify_language
from barograph.llm.segmentation import PieceVocabulary
from tests.builders import table
from tests.comparison import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ung ei ber ß", "cc": "да не ко ли ра"}
TINY_VOCABULARY = PieceVocabulary([b"ab", b"ba", b"aba", b"bab", b"aa", "é".encode()])


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def generate_text(language, count, seed):
    return prose(count, seed, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (seed, generate_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    labelled_df = table(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "", "aa"), (1, None, "dd"), (2, "x", None)],
    )
    return fit_language_models(
        with_conflicting_columns(labelled_df, "language word"), documents_per_language=9
    )


def test_lattice_sums_over_all_segmentations():
    words = ["abababa", "a", "aaaa", "béa", "xyz"]
    frequencies = np.array([1, 2, 3, 4, 5])
    weights = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(TINY_VOCABULARY)), 2).T
    )
    log_likelihoods = []
    expected_counts = np.zeros(len(TINY_VOCABULARY))
    for word, frequency in zip(words, frequencies):
        paths = list(segmentations(word.encode()))
        path_probs = np.exp([weights[path].sum(0) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, frequency * posterior)

    lattice = TINY_VOCABULARY.lattice(pa.array(words))
    assert lattice.log_likelihoods(weights) == pytest.approx(np.array(log_likelihoods))
    assert lattice.expected_counts(weights[:, 0], frequencies) == pytest.approx(
        expected_counts
    )


def test_identifies_unseen_texts_case_insensitively(spark, models):
    cases = [
        (lang, generate_text(lang, 6, seed))
        for lang in SYLLABLES
        for seed in range(50, 70)
    ]
    cases += [(lang, text.upper()) for lang, text in cases]
    predictions = identify_language(
        documents(spark, (text for _, text in cases)), models
    ).toPandas()
    assert predictions.lang_pred.tolist() == [lang for lang, _ in cases]
    assert predictions.score.between(0.9, 1).all()


def test_long_text_is_classified_without_truncation(spark, models):
    text = f"{generate_text('aa', 5_000, 1)} {generate_text('bb', 30_000, 2)}"
    assert identify_language(documents(spark, [text]), models).first().lang_pred == "bb"


def test_texts_without_letters_are_undetermined(spark, models):
    texts = [*EDGE_CASE_TEXTS, "🙂 — …"] * 2
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score LANG_PRED record"
    )
    predictions = (
        identify_language(docs_df, models)
        .select("lang_pred", "score", "record")
        .collect()
    )
    for text, (language, score, passthrough) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else language == "und"
        )
        assert (score > 0, passthrough) == (has_letter, "mine")


def test_ties_are_broken_alphabetically(spark):
    tied_df = table(spark, LABELLED_SCHEMA, [(1, "abba", "zz"), (2, "abba", "yy")])
    predictions_df = identify_language(
        tied_df, fit_language_models(tied_df, TINY_VOCABULARY, iterations=1)
    )
    assert (
        collect_rows(predictions_df.select("lang_pred", "score")) == [("yy", 0.5)] * 2
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_respects_sample_size_with_null_or_duplicate_ids(spark, doc_id):
    # Each text is a distinct vocabulary piece, so the learned weights show which were sampled.
    texts = [chr(ord("一") + offset) for offset in range(500)]
    vocabulary = PieceVocabulary(f" {text}".encode() for text in texts)
    labelled_df = table(
        spark, LABELLED_SCHEMA, [(doc_id, text, "aa") for text in texts]
    )
    models = fit_language_models(
        labelled_df, vocabulary, documents_per_language=30, iterations=1
    )
    assert 15 <= np.count_nonzero(np.exp(models.weights) > 1e-3) <= 50


def test_empty_tables(spark, models):
    assert identify_language(documents(spark, []), models).isEmpty()
    empty_models = fit_language_models(
        table(spark, LABELLED_SCHEMA, []), TINY_VOCABULARY
    )
    assert collect_rows(identify_language(documents(spark, ["a"]), empty_models)) == [
        (0, "a", "und", 0)
    ]


def test_rejects_high_cardinality_label_column(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different values"):
        fit_language_models(
            table(spark, LABELLED_SCHEMA, [(1, "a", "x"), (2, "a", "y")]),
            TINY_VOCABULARY,
        )
