"""Arrow and NumPy helpers for vectorised processing on executors.

A batch of texts is represented as one flat array plus an element count per text.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


class Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        encoded = pc.dictionary_encode(word_lists.flatten())
        counts = pc.list_value_length(word_lists).fill_null(0)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts.to_numpy())

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the word values in each text, given one value per distinct word."""
        totals = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        starts = counts_to_offsets(self.counts)[:-1][non_empty]
        totals[non_empty] = np.add.reduceat(
            values[self.codes], starts, dtype=np.float64
        )
        return totals


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return Words.from_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` to bound task memory. No text is split."""
    if len(texts):
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
        )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. Inverse of ``to_utf8_buffers``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its parent list."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()
