"""Bin packing with the multiway largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
import math
import random
from bisect import insort
from collections.abc import Iterable, Sequence
from typing import NamedTuple

_REBALANCE_FACTOR = 3
_MAX_REBALANCE_ATTEMPTS = 16


class Bin(NamedTuple):
    load: int
    items: list[int]


class ItemPart(NamedTuple):
    item: int
    skipped: int
    length: int


def balance_bins(
    items: Iterable[int], lengths: Sequence[int], n_bins: int
) -> list[Bin]:
    """Distribute items across at most ``n_bins`` balanced bins, sorted by ascending load.

    Each item starts in its own partition, with all other bins empty. The two partitions with the
    largest load difference are then merged so that their imbalances cancel, until one remains.
    """
    heap = [(-lengths[item], item, [Bin(lengths[item], [item])]) for item in items]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged = _merge_partitions(first, second, n_bins)
        min_load = merged[0].load if len(merged) == n_bins else 0
        heapq.heappush(heap, (min_load - merged[-1].load, tiebreaker, merged))
    return heap[0][2] if heap else []


def pack_bins(lengths: Sequence[int], capacity: int, slack: int) -> list[Bin]:
    """Pack all items into bins whose load is at most ``capacity``.

    Items are first balanced across the fewest bins that could hold them. While any bin overflows,
    bins filled to within ``slack`` of capacity are closed and the rest are rebalanced in small
    groups. More bins are added whenever rebalancing stops reducing the overflow.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    closed_bins = [
        Bin(capacity, [item]) for item, size in enumerate(lengths) if size == capacity
    ]
    items = [item for item, size in enumerate(lengths) if size < capacity]
    bins = balance_bins(
        items, lengths, _min_bin_count(lengths, capacity) - len(closed_bins)
    )

    shuffle = random.Random(0).shuffle
    target_overflow = math.inf
    stalled_rounds = 0
    while overflows := [bin_.load - capacity for bin_ in bins if bin_.load > capacity]:
        closed_bins += [bin_ for bin_ in bins if 0 <= capacity - bin_.load <= slack]
        bins = [bin_ for bin_ in bins if not 0 <= capacity - bin_.load <= slack]
        shuffle(bins)
        stalled_rounds += 1
        if stalled_rounds == _MAX_REBALANCE_ATTEMPTS:
            bins = _split_heaviest_bins(
                bins, math.ceil(len(overflows) / _MAX_REBALANCE_ATTEMPTS), lengths
            )
        if (
            stalled_rounds == _MAX_REBALANCE_ATTEMPTS
            or sum(overflows) < target_overflow
        ):
            target_overflow = 0.9 * sum(overflows)
            stalled_rounds = 0
        groups = (
            bins[start : start + _REBALANCE_FACTOR]
            for start in range(0, len(bins), _REBALANCE_FACTOR)
        )
        bins = [
            bin_
            for group in groups
            for bin_ in _rebalance_bins(group, lengths, len(group))
        ]
    return closed_bins + bins


def reduce_padding(
    bins: list[Bin], lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[ItemPart]]:
    """Return each bin's item parts, using few enough bins that the unused capacity is at most
    the fraction ``max_padding`` of the total, or less than one bin.

    This can require splitting items, e.g. when all are just over half a bin. Only if the limit is
    exceeded are the lightest bins redistributed into the largest gaps in the others, with at most
    one split per gap.
    """
    fractional_bins = sum(lengths) / capacity
    max_bins = max(
        math.ceil(fractional_bins), math.floor(fractional_bins / (1 - max_padding))
    )
    bin_parts = [
        [ItemPart(item, 0, lengths[item]) for item in bin_.items]
        for bin_ in sorted(bins)
    ]
    unassigned = [part for parts in bin_parts[:-max_bins] for part in parts]
    retained_bins = bin_parts[-max_bins:]
    for parts in retained_bins:
        free_space = capacity - sum(part.length for part in parts)
        while unassigned and free_space > 0:
            item, offset, length = unassigned.pop()
            parts.append(ItemPart(item, offset, min(length, free_space)))
            if length > free_space:
                unassigned.append(
                    ItemPart(item, offset + free_space, length - free_space)
                )
            free_space -= length
    return retained_bins


def _min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound based on total length and how many of the longest items fit in a bin."""
    ranked_lengths = enumerate(sorted(lengths, reverse=True), 1)
    cardinality_bounds = (
        count / (capacity // length) for count, length in ranked_lengths
    )
    return math.ceil(max([sum(lengths) / capacity, *cardinality_bounds]))


def _split_heaviest_bins(
    bins: list[Bin], n_splits: int, lengths: Sequence[int]
) -> list[Bin]:
    """Rebalance the ``n_splits`` heaviest bins across twice as many bins."""
    heaviest = heapq.nlargest(n_splits, bins)
    remaining = [bin_ for bin_ in bins if bin_ not in heaviest]
    return remaining + _rebalance_bins(heaviest, lengths, 2 * n_splits)


def _rebalance_bins(bins: list[Bin], lengths: Sequence[int], n_bins: int) -> list[Bin]:
    return balance_bins((item for bin_ in bins for item in bin_.items), lengths, n_bins)


def _merge_partitions(first: list[Bin], second: list[Bin], n_bins: int) -> list[Bin]:
    """Pair the heaviest bins of each partition with the lightest of the other.

    Empty bins are implicit, so only bins that cannot be paired with an empty one need merging.
    """
    larger, smaller = (first, second) if len(first) >= len(second) else (second, first)
    n_pairs = max(0, len(larger) + len(smaller) - n_bins)
    pairs = zip(larger[:n_pairs], reversed(smaller[:n_pairs]))
    merged = [
        Bin(left.load + right.load, left.items + right.items) for left, right in pairs
    ]
    del larger[:n_pairs]
    for bin_ in merged + smaller[n_pairs:]:
        insort(larger, bin_)
    return larger
