"""Word shingling and tensored MinHash LSH bucket keys (Andoni and Indyk, 2006)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size, transform, xxhash64
from xxhash import xxh3_64_intdigest

from barograph.llm.batches import counts_to_offsets, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lower-cased. A text with fewer words yields
    a single shingle, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[words.codes]
    sets = []
    for start, stop in pairwise(counts_to_offsets(words.counts).tolist()):
        window_size = max(1, min(shingle_size, stop - start))
        shingles = hashes[start : stop - window_size + 1].copy()
        for shift in range(1, window_size):
            shingles *= _HASH_MULTIPLIER
            shingles += hashes[start + shift : stop - window_size + 1 + shift]
        ordered = np.sort(shingles.view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding in which each of ``halves`` half-keys combines ``hashes_per_half`` minhashes,
    and every pair of half-keys forms the bucket key for one hash table.

    The defaults produce 190 tables with four minhashes per key from only 40 minhashes, whereas
    independent bands would require 760.
    """

    halves: int = 20
    hashes_per_half: int = 2
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (fewer than two half-keys match)."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half-keys per shingle set.

        Each half-key's index is mixed into its hash, so all half-keys can share one column.
        """
        n_hashes = self.halves * self.hashes_per_half
        factors = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, (n_hashes, 1), np.uint32
            )
            | 1
        )
        signatures = np.full((len(sets), n_hashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = factors * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(signature, permuted.min(1), out=signature)

        keys = np.arange(self.halves, dtype=np.uint64)
        for minhashes in np.split(signatures, self.hashes_per_half, axis=1):
            keys = (keys * _HASH_MULTIPLIER ^ minhashes) * _HASH_MULTIPLIER
        return keys.view(np.int64)


def lsh_bucket_keys(half_keys: Column) -> Column:
    """Hash every pair in a document's sorted array of half-keys into an LSH bucket key."""

    def hash_pairs(first: Column, index: Column) -> Column:
        remaining_keys = F.slice(half_keys, index + 2, size(half_keys))
        return transform(remaining_keys, lambda second: xxhash64(first, second))

    return flatten(transform(half_keys, hash_pairs))
