"""Gradient-boosted decision trees for binary classification, fitted on a bounded sample."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0


class SplitCondition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above``, otherwise its negation."""

    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count, depth, learning rate, and row and feature subsampling rates."""

    trees: int
    depth: int
    learning_rate: float
    row_share: float
    feature_share: float
    seed: int = 0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. An infinite threshold marks a node with no split."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.intp)
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for _ in range(len(self.features).bit_length()):
            above = values.take(
                row_offsets + self.features.take(node)
            ) > self.thresholds.take(node)
            node = 2 * node + 1 + above
        return self.leaves.take(node - len(self.features))

    def paths(
        self, node: int = 0, path: tuple = ()
    ) -> Iterator[tuple[SplitCondition, ...]]:
        """Yield the decision path to each non-root node."""
        if node < len(self.features) and np.isfinite(self.thresholds[node]):
            for above in (False, True):
                split = SplitCondition(
                    int(self.features[node]), above, float(self.thresholds[node])
                )
                yield (*path, split)
                yield from self.paths(2 * node + 1 + above, (*path, split))


@dataclass(frozen=True)
class Forest:
    """An additive tree ensemble that predicts the log-odds of the positive class."""

    prior: float
    trees: tuple[Tree, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        rows = np.ascontiguousarray(rows)
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_forest(rows: np.ndarray, labels: np.ndarray, config: BoostingConfig) -> Forest:
    """Fit an ensemble by Newton boosting on the logistic loss, with histogram-based splits."""
    prior = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return Forest(prior, ())
    rows = np.ascontiguousarray(rows)
    rng = np.random.default_rng(config.seed)
    thresholds = np.stack([_candidate_thresholds(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(thresholds, rows.T)]
    )
    log_odds, trees = np.full(len(rows), prior), []
    for _ in range(config.trees):
        sampled_rows = np.flatnonzero(rng.random(len(rows)) < config.row_share)
        sampled_features = rng.permutation(len(thresholds))[
            : max(1, round(config.feature_share * len(thresholds)))
        ]
        probs = sigmoid(log_odds[sampled_rows])
        residuals = labels[sampled_rows] - probs
        curvatures = probs * (1 - probs)
        features, split_bins, leaves = _grow_tree(
            bins[sampled_features].take(sampled_rows, 1), residuals, curvatures, config
        )
        trees.append(
            Tree(
                sampled_features[features],
                thresholds[sampled_features[features], split_bins],
                leaves,
            )
        )
        log_odds += trees[-1].predict(rows)
    return Forest(prior, tuple(trees))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds for one feature.

    Quantiles cover dense regions, and evenly spaced values cover the gaps between clusters.
    """
    fractions = np.linspace(0, 1, _NUM_BINS // 2 + 1)[1:-1]
    thresholds = np.unique(
        [*np.quantile(values, fractions), *(values.min() + np.ptp(values) * fractions)]
    )
    return np.pad(thresholds, (0, _NUM_BINS - len(thresholds)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    curvatures: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return each node's split feature, the last bin routed to its left child, and the leaf values.
    """
    node = np.zeros(len(residuals), np.intp)
    splits_by_level = []
    for level in range(config.depth):
        histogram_indices = node * _NUM_BINS + bins
        left_residuals, left_curvatures = (
            np.stack(
                [
                    np.bincount(indices, weights, _NUM_BINS << level)
                    for indices in histogram_indices
                ]
            )
            .reshape(len(bins), -1, _NUM_BINS)
            .cumsum(2)
            .swapaxes(0, 1)
            for weights in (residuals, curvatures)
        )
        splits = np.array(list(map(_find_best_split, left_residuals, left_curvatures)))
        node = 2 * node + (
            bins[splits[node, 0], np.arange(len(node))] > splits[node, 1]
        )
        splits_by_level.append(splits)
    num_leaves = 1 << config.depth
    leaves = np.bincount(node, residuals, num_leaves) / (
        np.bincount(node, curvatures, num_leaves) + _L2_PENALTY
    )
    return *np.concatenate(splits_by_level).T, config.learning_rate * leaves


def _find_best_split(residuals: np.ndarray, curvatures: np.ndarray) -> tuple[int, int]:
    """Return the feature and bin with the highest gain.

    Among tied bins, choose the middle one to maximize the margin on both sides.
    """
    left_score = residuals**2 / (curvatures + _L2_PENALTY)
    right_score = (residuals[:, -1:] - residuals) ** 2 / (
        curvatures[:, -1:] - curvatures + _L2_PENALTY
    )
    gains = left_score + right_score - left_score[:, -1:]
    feature = int(gains.max(1).argmax())
    if gains[feature].max() < 1e-6:
        return 0, _NUM_BINS - 1
    best_bins = np.flatnonzero(gains[feature] == gains[feature].max())
    return feature, int(best_bins[len(best_bins) // 2])
