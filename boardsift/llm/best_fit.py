"""Best-fit decreasing bin packing (Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces of equal length are interchangeable, as are bins with equal remaining capacity. The packing of a
whole corpus can therefore be computed from its histogram of piece lengths. The result is a list of steps
whose size depends only on the capacity.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class CapacityTree:
    """A segment tree over remaining capacities. Each node stores the largest one available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, is_open: bool) -> None:
        """Record whether any bin has exactly `free_space` remaining."""
        node = self._leaves + free_space
        self._largest[node] = free_space if is_open else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None. Runs in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


class PlacementStep(NamedTuple):
    """An assignment of pieces from `first_piece` to bins from `first_bin`, `per_bin` each, starting at `offset`."""

    first_piece: int
    first_bin: int
    per_bin: int
    offset: int
    length: int


def plan_best_fit(
    counts_by_length: Mapping[int, int], capacity: int
) -> list[PlacementStep]:
    """Assign each piece, longest first, to the open bin with the smallest remaining capacity that fits it.

    A bin that has just received a piece remains the best fit for equal-length pieces while they still fit,
    so one tree search can place a whole run of them with the same result as one search per piece.
    """
    tree = CapacityTree(capacity)
    steps = []
    n_placed = 0
    bins_by_free_space: dict[int, list[range]] = defaultdict(list)

    def add_open_bins(free_space: int, bins: range) -> None:
        if free_space and bins:
            bins_by_free_space[free_space].append(bins)
            tree.mark(free_space, True)

    add_open_bins(capacity, range(sum(counts_by_length.values())))
    for length, n_remaining in sorted(counts_by_length.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be packed into {capacity}."
            )
        while n_remaining:
            free_space = tree.tightest(length)
            bins = bins_by_free_space[free_space].pop()
            tree.mark(free_space, bool(bins_by_free_space[free_space]))
            per_bin = min(free_space // length, n_remaining)
            n_bins_used = min(len(bins), n_remaining // per_bin)
            steps.append(
                PlacementStep(
                    n_placed, bins.start, per_bin, capacity - free_space, length
                )
            )
            add_open_bins(free_space, bins[n_bins_used:])
            add_open_bins(free_space - per_bin * length, bins[:n_bins_used])
            n_placed = n_placed + n_bins_used * per_bin
            n_remaining = n_remaining - n_bins_used * per_bin
    return steps
