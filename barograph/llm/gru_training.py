"""Train a ``Gru`` on a full corpus, with truncated backpropagation in each Spark task and parameter
averaging between rounds (iterative parameter mixing; McDonald, Hall and Mann, 2010)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from barograph.llm.batches import to_list_array, counts_to_offsets
from barograph.llm.gru import Gru, StepCache, Weights

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BLOCK_SIZE = 32
_UPDATES_PER_BATCH = 48
_MOMENTUM, _SMOOTHING, _DAMPING = 0.8, 0.99, 5e-5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``window`` caps the backpropagation length and ``lanes`` the batch size."""

    rounds: int = 4
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.03


def train_gru(
    documents: DataFrame, encode: Encoder, network: Gru, training: TrainingConfig
) -> Gru:
    """Train for one epoch over ``documents`` (doc_id, text), using one hash bucket per round.

    ``encode`` returns the texts' concatenated symbols and their lengths. Each task trains its own
    copy of the network, and the updates are averaged, weighted by the number of symbols seen. Only
    the average is collected to the driver, and failed tasks can be retried safely.
    """
    bucket = pmod(xxhash64("doc_id"), lit(training.rounds))
    for round_index in range(training.rounds):
        texts = documents.filter(bucket == round_index).select("text")
        learning_rate = training.learning_rate * (1 - round_index / training.rounds)
        mean_update = _compute_mean_update(
            texts, encode, network, training, learning_rate
        )
        network = network.with_parameters(network.parameters + mean_update)
    return network


class Trainer:
    """Trains a local copy of a network with the Adam optimizer."""

    def __init__(
        self, network: Gru, training: TrainingConfig, learning_rate: float
    ) -> None:
        self.network = network.with_parameters(network.parameters.copy())
        self.symbols_seen = 0
        self._training = training
        self._rate = learning_rate
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(network.parameters)), np.float32)

    def train(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Train on a stream of concatenated, non-empty documents.

        The stream is reshaped into a batch of equal-length sequences, the last of which wraps
        around to the start. Short streams use a smaller batch so they still yield enough updates.
        """
        window = self._training.window
        batch_size = int(
            np.clip(
                len(symbols) // (window * _UPDATES_PER_BATCH), 1, self._training.lanes
            )
        )
        inputs = np.roll(symbols, 1)
        inputs[counts_to_offsets(lengths)[:-1]] = self.network.start_symbol
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs, targets = (np.resize(stream, shape).T for stream in (inputs, symbols))

        state = self.network.blank_state(batch_size)
        for start in range(0, len(inputs), window):
            span = slice(start, start + window)
            gradient, state = backpropagate(
                self.network, state, inputs[span], targets[span]
            )
            self._update(gradient / targets[span].size)
        self.symbols_seen += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SMOOTHING) * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - _SMOOTHING**self._updates)) + _DAMPING
        self.network.parameters[:] -= self._rate * self._mean / denominator


def backpropagate(
    network: Gru, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameter gradient of one window's summed loss, and the final hidden state."""
    state_masks = (inputs != network.start_symbol).astype(state.dtype, order="C")
    steps = []
    for symbols, mask in zip(inputs, state_masks):
        prev_state = state.copy()
        prev_state[:-1] *= mask
        steps.append(network.step(prev_state, symbols))
        state = steps[-1].state

    gradient = network.with_parameters(np.zeros_like(network.parameters))
    states = np.concatenate([step.state for step in steps], axis=1)
    _, grad_states = network.predict(states, targets.ravel(), gradient.weights)

    grad_recurrent, grad_inputs = 0, []
    for step, grad, mask in reversed(
        list(zip(steps, np.split(grad_states, len(steps), 1), state_masks))
    ):
        grad_recurrent, grad_input = _backward_step(
            step, grad + grad_recurrent, network.weights, gradient.weights
        )
        grad_recurrent *= mask
        grad_inputs.append(grad_input)

    grad_embedding = gradient.weights.embedding
    symbols = inputs[::-1].ravel().astype(np.intp)
    for dimension, grad in enumerate(np.concatenate(grad_inputs, axis=1)):
        grad_embedding[:, dimension] = np.bincount(symbols, grad, len(grad_embedding))
    return gradient.parameters, state


def _backward_step(
    step: StepCache, grad_state: np.ndarray, weights: Weights, gradient: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate one step, returning the gradients for the previous state and the inputs."""
    hidden = len(grad_state)
    grad_state = np.ascontiguousarray(grad_state)
    update_gate = step.gates[:hidden]
    reset_gate = step.gates[hidden:]
    grad_candidate = grad_state * update_gate
    grad_preactivation = grad_candidate * (1 - step.candidate * step.candidate)
    state_delta = step.candidate - step.previous[:-1]
    grad_gates = np.concatenate(
        [grad_state * state_delta, grad_preactivation * step.recalled]
    )
    grad_gates *= step.gates * (1 - step.gates)
    grad_input_proj = np.concatenate([grad_gates, grad_preactivation])
    grad_state_proj = np.concatenate([grad_gates, grad_preactivation * reset_gate])

    gradient.from_input[:, :-1] += grad_input_proj @ step.inputs
    gradient.from_input[:, -1] += grad_input_proj.sum(1)
    gradient.from_state[:] += grad_state_proj @ step.previous.T
    grad_prev_state = (
        grad_state - grad_candidate + weights.from_state[:, :-1].T @ grad_state_proj
    )
    return grad_prev_state, weights.from_input[:, :-1].T @ grad_input_proj


def _compute_mean_update(
    texts: DataFrame,
    encode: Encoder,
    network: Gru,
    training: TrainingConfig,
    learning_rate: float,
) -> np.ndarray:
    n_parameters = len(network.parameters)
    n_blocks = -(-n_parameters // _BLOCK_SIZE)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, training, learning_rate)
        for batch in batches:
            trainer.train(*encode(batch["text"]))
        if trainer.symbols_seen:
            update = np.resize(
                trainer.network.parameters - network.parameters, n_blocks * _BLOCK_SIZE
            )
            yield pa.record_batch(
                {
                    "block": np.arange(n_blocks),
                    "seen": np.full(n_blocks, trainer.symbols_seen),
                    "change": to_list_array(update, np.full(n_blocks, _BLOCK_SIZE)),
                }
            )

    mean_exprs = ", ".join(
        f"sum(seen * change[{index}]) / sum(seen)" for index in range(_BLOCK_SIZE)
    )
    updates = texts.mapInArrow(
        train_partition, "block long, seen long, change array<float>"
    )
    block_means = (
        updates.groupBy("block")
        .agg(expr(f"array({mean_exprs})").alias("mean"))
        .toArrow()
    )
    mean_update = np.zeros((n_blocks, _BLOCK_SIZE), np.float32)
    values = block_means["mean"].combine_chunks().flatten().to_numpy()
    mean_update[block_means["block"].to_numpy()] = values.reshape(-1, _BLOCK_SIZE)
    return mean_update.ravel()[:n_parameters]
