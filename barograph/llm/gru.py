"""A gated recurrent language model over integer symbols, for use inside tasks.

The cell is that of Cho et al. (2014). The output is factored into a class and a symbol within it
(Goodman, 2001), so a prediction costs two small softmaxes instead of one over all symbols. States
have one column per lane, and a lane follows one document or one stretch of the training stream.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from barograph.llm.batches import (
    counts_to_offsets,
    counts_to_parent_indices,
    counts_to_positions,
)

_SCORING_WINDOW = 1 << 15


class Weights(NamedTuple):
    """Views of one flat vector. The last column of each matrix but ``embedding`` is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class StepCache(NamedTuple):
    """One application of the cell, with what backpropagation needs of it."""

    inputs: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class Gru:
    """Classes are the ranges of symbols between consecutive ``class_starts``."""

    hidden: int
    class_starts: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hidden: int, seed: int = 0) -> "Gru":
        """A model that predicts the given positive frequencies whatever came before."""
        # Equal shares of root frequency keep the classes of common symbols small.
        roots = np.sqrt(frequencies)
        classes = (
            (np.cumsum(roots) - roots) * math.isqrt(len(roots) // 2 + 1) // roots.sum()
        )
        starts = np.flatnonzero(np.diff(classes, prepend=-1, append=-1))
        size = sum(map(math.prod, _weight_shapes(hidden, starts)))
        parameters = np.zeros(size, np.float32)

        weights = cls(hidden, starts, parameters).weights
        random = np.random.default_rng(seed)
        weights.embedding[:] = random.normal(0, 0.1, weights.embedding.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:, :-1] = random.normal(0, hidden**-0.5, (3 * hidden, hidden))
        # Update gates start between half open and nearly shut, for short and long memories.
        weights.from_input[:hidden, -1] = np.linspace(0, -3, hidden)
        weights.classes[:, -1] = np.log(np.add.reduceat(frequencies, starts[:-1]))
        weights.symbols[:, -1] = np.log(frequencies)
        return cls(hidden, starts, parameters)

    @property
    def start_symbol(self) -> int:
        """The input before a document's first symbol."""
        return int(self.class_starts[-1])

    @cached_property
    def weights(self) -> Weights:
        shapes = _weight_shapes(self.hidden, self.class_starts)
        parts = np.split(
            self.parameters, np.cumsum([math.prod(shape) for shape in shapes])
        )
        return Weights(*map(np.reshape, parts, shapes))

    def with_parameters(self, parameters: np.ndarray) -> "Gru":
        return replace(self, parameters=parameters)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log-probability of each of the documents that lie end to end in ``symbols``.

        All advance together, longest first, so finished lanes simply drop off. Outputs are
        computed a window at a time, and the state is carried on to each document's last symbol.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[order]
        widths = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        state = self.blank_state(len(order))
        inputs = np.full(len(order), self.start_symbol)

        totals = np.zeros(len(order))
        windows = np.diff(np.cumsum(widths) // _SCORING_WINDOW, prepend=-1, append=-1)
        for first, stop in pairwise(np.flatnonzero(windows)):
            states, targets = [], []
            for position, width in enumerate(widths[first:stop].tolist(), first):
                state = self.step(state[:, :width], inputs[:width]).state
                inputs = symbols[starts[:width] + position]
                states.append(state)
                targets.append(inputs)
            scores, _ = self.predict(
                np.concatenate(states, axis=1), np.concatenate(targets)
            )
            totals[order] += np.bincount(
                counts_to_positions(widths[first:stop]), scores, len(order)
            )
        return totals

    def blank_state(self, lanes: int) -> np.ndarray:
        """Zeros above a row of ones, which every state has so that it meets the biases."""
        state = np.zeros((self.hidden + 1, lanes), self.parameters.dtype)
        state[-1] = 1
        return state

    def step(self, previous: np.ndarray, symbols: np.ndarray) -> StepCache:
        weights, hidden = self.weights, self.hidden
        inputs = weights.embedding.take(symbols, 0)
        driven = weights.from_input[:, :-1] @ inputs.T
        driven += weights.from_input[:, -1:]
        recalled = weights.from_state @ previous

        gates = driven[: 2 * hidden]
        candidate = driven[2 * hidden :]
        gates += recalled[: 2 * hidden]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[hidden:] * recalled[2 * hidden :]
        np.tanh(candidate, out=candidate)

        state = previous.copy()
        state[:-1] += gates[:hidden] * (candidate - previous[:-1])
        return StepCache(
            inputs, previous, gates, recalled[2 * hidden :], candidate, state
        )

    def predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Each target's log-probability. With ``gradient``, also add the loss's slope in the
        output weights to it, and return the slope in the states."""
        weights = self.weights
        classes = self._class_of[targets]
        scores, errors = _softmax(
            weights.classes @ states, classes, gradient is not None
        )
        if gradient is not None:
            gradient.classes[:] += errors @ states.T
            slopes = errors.T @ weights.classes

        order = np.argsort(classes, kind="stable")
        bounds = counts_to_offsets(np.bincount(classes, minlength=len(weights.classes)))
        by_class = np.ascontiguousarray(states.T).take(order, 0)
        for (low, high), (start, stop) in zip(
            pairwise(self.class_starts), pairwise(bounds)
        ):
            if high - low > 1 and stop > start:
                own = order[start:stop]
                rows = by_class[start:stop]
                logits = weights.symbols[low:high] @ rows.T
                within, errors = _softmax(
                    logits, targets[own] - low, gradient is not None
                )
                scores[own] += within
                if gradient is not None:
                    gradient.symbols[low:high] += errors @ rows
                    slopes[own] += errors.T @ weights.symbols[low:high]
        return scores, None if gradient is None else slopes.T[:-1]

    @cached_property
    def _class_of(self) -> np.ndarray:
        return counts_to_parent_indices(np.diff(self.class_starts)).astype(np.uint16)


def _weight_shapes(hidden: int, class_starts: np.ndarray) -> list[tuple[int, int]]:
    symbols = int(class_starts[-1])
    classes = len(class_starts) - 1
    biased = [(rows, hidden + 1) for rows in (3 * hidden, 3 * hidden, classes, symbols)]
    return [(symbols + 1, hidden), *biased]


def _softmax(
    logits: np.ndarray, targets: np.ndarray, with_errors: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Each column's log-probability of its target, and the loss's slope in the logits."""
    cells = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(0)
    chosen = logits.take(cells)
    totals = np.exp(logits, out=logits).sum(0)
    if with_errors:
        logits /= totals
        logits.reshape(-1)[cells] -= 1
    return chosen - np.log(totals), logits if with_errors else None
