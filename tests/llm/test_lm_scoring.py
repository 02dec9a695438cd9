"""Test the GRU against reference formulas, and document scores against reference token counts."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from barograph.llm import gru
from barograph.llm.gru import Gru
from barograph.llm.gru_training import TrainingConfig, backpropagate
from barograph.llm.lm_scoring import fit_language_model, score_documents
from barograph.llm.trees import sigmoid
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    prose,
    with_conflicting_columns,
)

PHRASES = ["the red fox runs", "a blue bird sings", "one old dog sleeps"]


@pytest.fixture
def network():
    untrained = Gru.untrained(1 / np.arange(1, 13), hidden=3)
    noise = np.random.default_rng(0).normal(0, 0.7, len(untrained.parameters))
    return untrained.with_parameters(noise)


def reference_log_likelihood(network, symbols):
    weights = network.weights
    state = np.zeros(3)
    previous = network.start_symbol
    total = 0
    for symbol in symbols:
        input_proj = np.split(weights.from_input @ [*weights.embedding[previous], 1], 3)
        state_proj = np.split(weights.from_state @ [*state, 1], 3)
        update = sigmoid(input_proj[0] + state_proj[0])
        reset = sigmoid(input_proj[1] + state_proj[1])
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(network.class_starts, symbol, "right") - 1
        class_scores = np.exp(weights.classes @ [*state, 1])
        symbol_scores = np.exp(weights.symbols @ [*state, 1])
        in_class_prob = (
            symbol_scores[symbol]
            / symbol_scores[slice(*network.class_starts[class_id : class_id + 2])].sum()
        )
        total = total + np.log(
            class_scores[class_id] / class_scores.sum() * in_class_prob
        )
        previous = symbol
    return total


def test_hidden_state_carries_across_scoring_windows(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 7)
    lengths = np.array([3, 60, 1, 17, 60])
    texts = [
        np.random.default_rng(seed).integers(0, 12, size)
        for seed, size in enumerate(lengths)
    ]
    expected = [reference_log_likelihood(network, text) for text in texts]
    assert network.log_likelihoods(np.concatenate(texts), lengths) == pytest.approx(
        expected
    )


def test_factored_softmax_sums_to_one(network):
    all_pairs = np.array(list(product(range(12), repeat=2)))
    assert len(network.class_starts) > 2
    scores = network.log_likelihoods(all_pairs.ravel(), np.full(144, 2))
    assert np.exp(scores).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    targets = np.random.default_rng(1).integers(0, 12, (2, 5))
    inputs = np.roll(targets, 1)
    inputs[:, 0] = inputs[1, 2] = network.start_symbol
    gradient, _ = backpropagate(network, network.blank_state(2), inputs.T, targets.T)

    def compute_loss(delta):
        perturbed = network.with_parameters(network.parameters + delta)
        return -perturbed.log_likelihoods(targets.ravel(), np.array([5, 2, 3])).sum()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in 1e-5 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("common_tokens", [20, 100_000])
def test_token_counts_are_exact_with_join_or_in_memory_lookup(spark, common_tokens):
    train_texts = [*EDGE_CASE_TEXTS, *(prose(80, seed) for seed in range(12))]
    rows = [
        *enumerate(train_texts),
        *[(None, prose(50, 98))] * 2,
        (3, prose(20_000, 99)),
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, train_texts), "token count shape"),
        shortlist=10,
        common_tokens=common_tokens,
        training=TrainingConfig(rounds=1),
    )
    counts = Counter(
        token for text in train_texts for token in [*plain_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*plain_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts).item(),
                base_score,
            )
        )

    assert model.train_tokens == counts.total()
    untrained_model = replace(
        model, network=Gru.untrained(model.lexicon.masses, hidden=2)
    )
    scores_df = score_documents(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows), "row rare score"),
        untrained_model,
    )
    assert_same_rows(scores_df.drop("score"), expected)
    for row in scores_df.collect():
        log_normaliser = row.n_tokens * math.log10(
            model.lexicon.masses.sum() / smoothed_total
        )
        assert row.score == pytest.approx(row.base_score - log_normaliser, rel=1e-5)


def test_gru_learns_word_order_unlike_unigram_baseline(spark):
    texts = [
        " ".join(random.Random(seed).choices(PHRASES, k=25)) for seed in range(121)
    ]
    held_out_text = texts.pop()
    shuffled_text = " ".join(random.Random(0).sample(held_out_text.split(), 100))
    model = fit_language_model(documents(spark, texts).repartition(3))
    scores_df = score_documents(documents(spark, [held_out_text, shuffled_text]), model)
    ordered, shuffled = sorted(scores_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score < 0


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    (row,) = score_documents(documents(spark, ["never seen"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
