"""Marginalize over all segmentations of words into pieces from a fixed subword vocabulary."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from barograph.llm.batches import (
    counts_to_parent_indices,
    counts_to_positions,
    to_utf8_buffers,
)
from barograph.llm.vocabularies import SENTENCE_PIECES, resolve_vocabulary_path


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice in which each piece occurrence is an arc between two byte boundaries.

    ``depths`` holds each boundary's position in its word, and ``words`` holds that word's index.
    Weights are in log space, with one row per piece and one column per model.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    depths: np.ndarray
    words: np.ndarray
    word_ends: np.ndarray

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model, marginalized over segmentations."""
        return self._sweep(self.sources, self.targets, self.depths, weights)[
            self.word_ends
        ]

    def expected_counts(
        self, weights: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single model, given the word frequencies."""
        ends = self.word_ends[self.words]
        reverse_depths = self.depths[ends] - self.depths
        log_forward = self._sweep(
            self.sources, self.targets, self.depths, weights[:, None]
        )[:, 0]
        log_backward = self._sweep(
            self.targets, self.sources, reverse_depths, weights[:, None]
        )[:, 0]
        arc_log_probs = (
            log_forward[self.sources]
            + weights[self.pieces]
            + log_backward[self.targets]
        )
        arc_counts = (
            np.exp(arc_log_probs - log_forward[ends[self.sources]])
            * frequencies[self.words[self.sources]]
        )
        return np.bincount(self.pieces, arc_counts, len(weights))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm, advancing all words by one byte per step."""
        order = np.argsort(depths[targets] * len(depths) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        is_new_target = np.diff(targets, prepend=-1) != 0
        depth_offsets = np.flatnonzero(np.diff(depths[targets], prepend=0, append=0))

        log_probs = np.zeros((len(depths), weights.shape[1]))
        for start, stop in pairwise(depth_offsets):
            path_log_probs = log_probs.take(sources[start:stop], 0) + weights.take(
                pieces[start:stop], 0
            )
            target_offsets = np.flatnonzero(is_new_target[start:stop])
            log_probs[targets[start + target_offsets]] = np.logaddexp.reduceat(
                path_log_probs, target_offsets
            )
        return log_probs


class PieceVocabulary:
    """Trie of subword pieces. Includes all single bytes, so every word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Entry n encodes the transition (parent state, byte) into state n + 1.
        self._steps = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "PieceVocabulary":
        """Load a SentencePiece model's non-special pieces, mapping word-start markers to spaces."""
        model = SentencePieceProcessor(
            model_file=str(resolve_vocabulary_path(path, SENTENCE_PIECES))
        )
        pieces = model.id_to_piece(list(range(len(model))))
        normal_pieces = (
            piece for piece in pieces if not (piece[0] == "<" and piece[-1] == ">")
        )
        return cls(piece.replace("▁", " ").encode() for piece in normal_pieces)

    def __len__(self) -> int:
        return len(self.pieces)

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of one or more words by walking the trie from all offsets at once."""
        data, offsets = to_utf8_buffers(words)
        lengths = np.diff(offsets)
        word_indices = counts_to_parent_indices(lengths)
        end_offsets = offsets[1:][word_indices]

        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        arcs = []
        while len(starts):
            length = len(arcs) + 1
            states = (
                self._steps.get_indexer(states * 256 + data[starts + length - 1]) + 1
            )
            pieces = self._piece_at[states]
            matches = np.flatnonzero(pieces >= 0)
            sources = starts[matches] + word_indices[starts[matches]]
            arcs.append((sources, sources + length, pieces[matches]))
            active = np.flatnonzero(
                (states > 0) & (starts + length < end_offsets[starts])
            )
            starts, states = starts[active], states[active]

        boundary_counts = lengths + 1
        return Lattice(
            *map(np.concatenate, zip(*arcs)),
            counts_to_positions(boundary_counts),
            counts_to_parent_indices(boundary_counts),
            np.cumsum(boundary_counts) - 1,
        )
