"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Items of equal length are interchangeable, so a packing is a list of patterns with a bin count for
each. Runtime and the number of patterns depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """``n_bins`` identical bins that each hold ``items``, given as ``(length, count)`` pairs."""

    items: tuple[tuple[int, int], ...]
    n_bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items into bin patterns, given the item count for each length."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


class _ItemInventory:
    """Tracks the items that have not been packed yet."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {length: count for length, count in counts.items() if count}
        self.lengths = sorted(self.counts)

    def largest(self, max_length: int, *taken: int) -> int:
        """Return the largest length up to ``max_length``, excluding ``taken`` items, or 0."""
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[length := self.lengths[index]] > taken.count(length):
                return length
        return 0

    def holds(self, free_space: int, n_items: int, above: int, taken: int) -> bool:
        """Return whether any ``n_items`` items longer than ``above`` fit, excluding ``taken``."""
        start = bisect_right(self.lengths, above)
        items = (
            length
            for length in self.lengths[start : start + n_items + 1]
            for _ in range(self.counts[length] - (length == taken))
        )
        smallest = list(islice(items, n_items))
        return len(smallest) == n_items and sum(smallest) <= free_space

    def fix(self, items: list[int]) -> BinPattern:
        """Fill as many bins as possible with these items and remove them from the inventory."""
        item_counts = Counter(items)
        n_bins = min(
            self.counts[length] // per_bin for length, per_bin in item_counts.items()
        )
        for length, per_bin in item_counts.items():
            self.counts[length] -= per_bin * n_bins
            if not self.counts[length]:
                del self.counts[length], self.lengths[bisect_left(self.lengths, length)]
        return BinPattern(tuple(item_counts.items()), n_bins)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins that belong to an optimal packing, and the remaining item counts.

    Following Martello and Toth (1990), a feasible set A for an item's bin dominates a set B if B
    can be partitioned into subsets that each fit in place of one item of A. A set of up to three
    items that dominates every alternative is fixed. Fixing only removes alternatives, so the same
    set is reused until its items run out.
    """
    inventory = _ItemInventory(counts)
    fixed_patterns = []
    for length in inventory.lengths[::-1]:
        while length in inventory.counts and (
            items := _find_dominant_bin(inventory, length, capacity)
        ):
            fixed_patterns.append(inventory.fix(items))
    return fixed_patterns, inventory.counts


def _find_dominant_bin(
    inventory: _ItemInventory, item: int, capacity: int
) -> list[int] | None:
    free_space = capacity - item
    second = inventory.largest(free_space, item)
    if not second:
        return [item]
    if second == free_space:
        return [item, second]
    if inventory.holds(free_space, 3, above=0, taken=item):
        return None
    if third := inventory.largest(free_space - second, item, second):
        # No pair's larger item exceeds ``second``, so only a larger third item could do better.
        return (
            None
            if inventory.holds(free_space, 2, above=third, taken=item)
            else [item, second, third]
        )
    for smaller in inventory.lengths[
        : bisect_right(inventory.lengths, free_space // 2)
    ]:
        is_available = inventory.counts[smaller] > (smaller == item)
        if (
            is_available
            and smaller + inventory.largest(free_space - smaller, item, smaller)
            > second
        ):
            return None
    return [item, second]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place each item, longest first, in the bin with the least free space that fits it.

    A bin that has just received an item remains the best fit for that length until it is full, so
    all bins with the same pattern are filled in a single step.
    """
    patterns_by_space: dict[int, list[BinPattern]] = {}
    free_spaces: list[int] = []

    def add_pattern(free_space: int, items: tuple, n_bins: int) -> None:
        if n_bins:
            if free_space not in patterns_by_space:
                insort(free_spaces, free_space)
            patterns_by_space.setdefault(free_space, []).append(
                BinPattern(items, n_bins)
            )

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            if index == len(free_spaces):
                free_space, items, n_bins = (
                    capacity,
                    (),
                    -(-remaining // (capacity // length)),
                )
            else:
                free_space = free_spaces[index]
                items, n_bins = patterns_by_space[free_space].pop()
                if not patterns_by_space[free_space]:
                    del patterns_by_space[free_space], free_spaces[index]
            per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            add_pattern(
                free_space - per_bin * length, (*items, (length, per_bin)), n_filled
            )
            add_pattern(free_space, items, n_bins - n_filled)
            remaining -= per_bin * n_filled
    return [
        pattern
        for free_space in free_spaces
        for pattern in patterns_by_space[free_space]
    ]
