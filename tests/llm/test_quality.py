"""Tests for the quality rule ensemble and its learners, using synthetic low-quality text."""

import numpy as np
import pytest

from barograph.llm.frames import with_struct_fields
from barograph.llm.lasso import fit_lasso_logistic
from barograph.llm.quality import fit_quality_rules, score_quality
from barograph.llm.text_statistics import text_statistics
from barograph.llm.trees import BoostingConfig, fit_forest, sigmoid
from tests.builders import table
from tests.comparison import collect_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(seed):
    text = prose(30 + seed % 50 * 7, seed)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "$$ "),
        " ".join(words(2, seed) * 60),
    ]
    return (low_quality_texts[seed % 7], 0) if seed % 7 < 3 else (text, 1)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(140)))
    invalid_labels = [(None, 0), (999, 0), (3, None), (4, 7)]
    labels_df = table(spark, LABEL_SCHEMA, [*enumerate(labels), *invalid_labels])
    return fit_quality_rules(
        with_conflicting_columns(documents(spark, texts), "quality record"), labels_df
    )


def test_small_rule_set_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(200, 340)))
    predicted = score_quality(documents(spark, texts), model).toPandas().predicted
    assert predicted.tolist() == list(labels)
    assert 0 < len(model.describe()) <= 10


def test_compiled_rules_match_python_evaluation(spark, model):
    texts = [*EDGE_CASE_TEXTS, *(example(seed)[0] for seed in range(7))]
    scored_df = score_quality(
        with_struct_fields(documents(spark, texts), text_statistics()), model
    )
    for row in scored_df.collect():
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (row[model.statistics[index]] > threshold) == above
                for index, above, threshold in rule
            )
        )
        assert row.score == pytest.approx(sigmoid(log_odds))
        assert row.predicted == (row.score >= 0.7)


def test_statistics_are_computed_over_full_text(spark):
    text = "Aa bb bb 7\nx$\nx$\n" + "z" * 200_000 + "!"
    text_row, null_row = (
        documents(spark, [text, None]).select(text_statistics()).collect()
    )
    assert text_row[0].echoed_word_share == pytest.approx(2 / 7)
    assert text_row[0].repeated_line_share == pytest.approx(1 / 4)
    assert text_row[0].symbol_share == pytest.approx(2 / len(text))
    assert text_row[0].stops_per_word == pytest.approx(1 / 7)
    assert set(null_row[0]) == {0, 1}


def test_scoring_preserves_all_rows_and_treats_null_text_as_empty(spark, model):
    documents_df = table(spark, DOCUMENT_SCHEMA, [(None, None), (1, ""), (1, "")])
    scored_df = score_quality(
        with_conflicting_columns(documents_df, "SCORE predicted record"), model
    )
    assert (
        len(
            set(
                collect_rows(
                    scored_df.select("score", "predicted", "record", "`a.b c`")
                )
            )
        )
        == 1
    )
    assert scored_df.count() == 3
    assert score_quality(documents_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    documents_df = documents(spark, ["one", "two"])
    scored_df = score_quality(
        documents_df,
        fit_quality_rules(documents_df, table(spark, LABEL_SCHEMA, labels)),
    )
    assert scored_df.toPandas().score.tolist() == pytest.approx([share] * 2)


def test_training_sample_respects_max_rows_with_duplicates(spark):
    duplicates_df = table(spark, DOCUMENT_SCHEMA, [(0, "same")] * 50)
    model = fit_quality_rules(
        duplicates_df, table(spark, LABEL_SCHEMA, [(0, 1)]), max_rows=8
    )
    assert sigmoid(model.intercept) == pytest.approx(9 / 10)


def test_score_filter_computes_statistics_once_without_udf_or_shuffle(
    spark, small_tables, model
):
    scored_df = score_quality(
        spark.read.parquet(f"{small_tables}/documents.parquet"), model
    )
    plan = get_executed_plan(scored_df.where("predicted = 1 AND score < 1"))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    forest = fit_forest(
        features[:2_000], labels[:2_000], BoostingConfig(40, 3, 0.3, 0.8, 1.0)
    )
    assert ((forest.log_odds(features[2_000:]) > 0) == labels[2_000:]).mean() > 0.96


def test_lasso_weights_are_sparse_and_optimal():
    rng = np.random.default_rng(0)
    features = (rng.random((800, 30)) < 0.4).astype(float)
    labels = (
        rng.random(800) < sigmoid(3 * features[:, 0] - 3 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=12)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features
    assert 2 <= np.count_nonzero(weights) <= 6
    assert np.abs(gradient).max() < 12.1
    assert gradient[weights != 0] == pytest.approx(
        12 * np.sign(weights[weights != 0]), abs=0.1
    )
