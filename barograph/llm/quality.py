"""An interpretable RuleFit classifier for text quality (Friedman and Popescu, 2008).

Boosted trees generate candidate rules: every path is a conjunction of conditions on text
statistics. Lasso logistic regression selects a small subset, which compiles into one column
expression, so scoring is a scan with no Python UDF or shuffle.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, lit, struct, when, xxhash64

from barograph.llm.frames import let, with_struct_fields
from barograph.llm.lasso import fit_lasso_logistic
from barograph.llm.text_statistics import text_statistics
from barograph.llm.trees import BoostingConfig, SplitCondition, Forest, fit_forest

THRESHOLD = 0.7
_BOOSTING_CONFIG = BoostingConfig(
    trees=60, depth=3, learning_rate=0.15, row_share=0.8, feature_share=0.5
)

Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of high quality as the intercept plus the weights of matching rules."""

    statistics: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality."""
        return let(
            text_statistics(text),
            lambda features: 1 / (1 + exp(-self._log_odds(features))),
        )

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(self._words, rule))}"
            for rule, weight in ranked
        ]

    def _log_odds(self, features: Column) -> Column:
        def to_predicate(condition: SplitCondition) -> Column:
            above = features[self.statistics[condition.feature]] > condition.threshold
            return above if condition.above else ~above

        terms = [
            when(reduce(operator.and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return sum(terms, lit(self.intercept))

    def _words(self, condition: SplitCondition) -> str:
        comparison = ">" if condition.above else "<="
        return f"{self.statistics[condition.feature]} {comparison} {condition.threshold:.4g}"


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    penalty: float = 0.05,
) -> RuleEnsemble:
    """Learn rules from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Training uses at most ``max_rows`` labelled documents, sampled by id hash, and collects only
    their statistics to the driver. A higher ``penalty`` selects fewer rules.

    Null ids, labels other than 0 and 1, and labels without a document are ignored. Duplicate rows
    count as separate examples. With one class or no examples the model has no rules, and scores
    every text with the smoothed positive rate (0.5 if there are no examples).
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_rows
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = with_struct_fields(examples, text_statistics()).drop("text")
    sample = (
        featurized.orderBy(xxhash64("doc_id"), *featurized.columns)
        .limit(max_rows)
        .toArrow()
    )

    feature_names = tuple(sample.column_names[2:])
    features = np.column_stack([sample[name].to_numpy() for name in feature_names])
    targets = sample["quality"].to_numpy().astype(float)
    rules, rule_matrix = _extract_candidate_rules(
        fit_forest(features, targets, _BOOSTING_CONFIG), features
    )
    # Spurious correlations grow with the square root of the sample size, so scale the penalty too.
    intercept, weights = fit_lasso_logistic(
        rule_matrix, targets, penalty * math.sqrt(len(targets))
    )
    rule_weights = {
        rule: float(weight)
        for rule, weight in zip(rules, weights)
        if abs(weight) > 1e-6
    }
    return RuleEnsemble(feature_names, intercept, rule_weights)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 at or above ``threshold``) from ``text`` alone.

    Texts are scored without truncation, and null is treated as empty. All rows are preserved,
    including duplicates. Existing ``score`` and ``predicted`` columns are replaced.
    """

    def to_prediction(score: Column) -> Column:
        return struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        )

    return with_struct_fields(documents, let(model.score(), to_prediction))


def _extract_candidate_rules(
    forest: Forest, features: np.ndarray
) -> tuple[list[Rule], np.ndarray]:
    """Return the shortest rule per distinct split of the sample, and the rule indicator matrix."""
    paths = (_simplify_rule(path) for tree in forest.trees for path in tree.paths())
    rules_by_split = {}
    for rule in sorted(dict.fromkeys(paths), key=len):
        mask = np.all(
            [
                (features[:, feature] > threshold) == above
                for feature, above, threshold in rule
            ],
            axis=0,
        )
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    masks = np.array([mask for _, mask in rules_by_split.values()], float)
    return [rule for rule, _ in rules_by_split.values()], masks.reshape(
        len(rules_by_split), len(features)
    ).T


def _simplify_rule(path: Rule) -> Rule:
    """Keep the last condition per feature and direction, since it is the tightest bound."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))
