"""Bounded subset sum: choose how many items of each size to take to get closest to a budget.

Uses the balanced dynamic program of Pisinger (1999), "Linear Time Algorithms for Knapsack Problems
with Bounded Weights". Any selection is reachable from any other by adding an item while the sum is
under budget and removing one while it is over. The DP table therefore starts from one selection,
which it may change entirely, and only covers sums within the largest item size of the budget,
however large the budget is.
"""

import numpy as np

# Number of over-budget sums processed per batch; a removal of every size is tried on each.
_SUMS_PER_STEP = 64


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many items of each size to take so that their total is closest to ``budget``.

    ``sizes`` must be in descending order. The result is optimal, and ties go to the lower total.
    The search starts from a proportional allocation and stops at the first exact fit, so the
    result preserves the size distribution as far as the fit allows.
    """
    start = _allocate_proportionally(sizes, counts, budget)
    if not 0 < budget < sizes @ counts:
        return counts * (sizes > 0) * (budget > 0)
    table = _BalancedTable(sizes, start, budget)
    for size_idx in np.flatnonzero(sizes)[::-1]:
        if table.is_optimal():
            break
        table.offer(size_idx, counts[size_idx] - start[size_idx])
    return start + table.best_change()


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Take the same fraction of every size, carrying rounding remainders to the next smaller one."""
    allocation, remainder = np.zeros_like(counts), 0.0
    fraction = max(budget, 0) / max(int(sizes @ counts), 1)
    for size_idx in np.flatnonzero(sizes):
        remainder += fraction * sizes[size_idx] * counts[size_idx]
        allocation[size_idx] = min(counts[size_idx], remainder // sizes[size_idx])
        remainder -= allocation[size_idx] * sizes[size_idx]
    return allocation


class _BalancedTable:
    """DP table of the reachable sums near the budget, each with its lowest removal cursor.

    Items of the initial selection are removed in a fixed order. For each sum, ``_passed`` holds a
    cursor that counts the items removed or skipped to reach it, so no item is removed twice.
    """

    def __init__(self, sizes: np.ndarray, start: np.ndarray, budget: int):
        excess = int(sizes @ start) - budget
        gcd = int(np.gcd.reduce(sizes))
        self._sizes = sizes
        self._start = start
        self._ends = np.cumsum(start)
        # Sums are stored at an offset; this is the table index of the budget.
        self._budget = max(int(sizes.max()), abs(excess))
        self._ideal = self._budget + (budget + (gcd - 1) // 2) // gcd * gcd - budget
        self._unreached = self._ends[-1] + 1
        self._passed = np.full(2 * self._budget + 1, self._unreached)
        self._passed[self._budget + excess] = 0
        # Each step is stored for backtracking as (previous step, size index, 1 or -1).
        self._last_step = np.full(len(self._passed), -1)
        self._steps = []
        self._n_steps = 0

    def is_optimal(self) -> bool:
        """Return whether the multiple of the sizes' GCD closest to the budget has been reached."""
        return self._passed[self._ideal] < self._unreached

    def offer(self, size_idx: int, count: int) -> None:
        """Update the table to allow up to ``count`` additional items of one size."""
        under = np.flatnonzero(self._passed[: self._budget] < self._unreached)
        for _ in range(count):
            size_indices = np.full(len(under), size_idx)
            reached = self._move(under, size_indices, 1, self._passed[under])
            under = reached[reached < self._budget]
            over = reached[reached > self._budget]
            while len(over) and not self.is_optimal():
                reached = self._relieve(over[:_SUMS_PER_STEP])
                under = np.append(under, reached[reached < self._budget])
                over = np.append(over[_SUMS_PER_STEP:], reached[reached > self._budget])
            if len(under) == 0 or self.is_optimal():
                break

    def best_change(self) -> np.ndarray:
        """Backtrack from the closest sum and return the per-size delta to the initial selection."""
        sums = np.flatnonzero(self._passed < self._unreached)
        step = self._last_step[sums[np.abs(sums - self._budget).argmin()]]
        steps = np.vstack([np.empty((0, 3), int), *self._steps])
        delta = np.zeros_like(self._start)
        while step >= 0:
            step, size_idx, sign = steps[step]
            delta[size_idx] += sign
        return delta

    def _relieve(self, sums: np.ndarray) -> np.ndarray:
        """Try removing the next remaining item of each size from each sum; return improved sums."""
        rows, size_indices = np.nonzero(
            (self._passed[sums, None] < self._ends) & (self._start > 0)
        )
        cursors = (
            np.maximum(
                self._passed[sums[rows]], (self._ends - self._start)[size_indices]
            )
            + 1
        )
        return self._move(sums[rows], size_indices, -1, cursors)

    def _move(
        self, sums: np.ndarray, size_indices: np.ndarray, sign: int, cursors: np.ndarray
    ):
        """Record the transitions that lower a sum's removal cursor, and return those sums."""
        targets = sums + sign * self._sizes[size_indices]
        improved = np.flatnonzero(cursors < self._passed[targets])
        improved = improved[np.argsort(cursors[improved], kind="stable")]
        targets, first_idx = np.unique(targets[improved], return_index=True)
        best = improved[first_idx]
        steps = (
            self._last_step[sums[best]],
            size_indices[best],
            np.full(len(best), sign),
        )
        self._steps.append(np.column_stack(steps))
        self._passed[targets] = cursors[best]
        self._last_step[targets] = self._n_steps + np.arange(len(best))
        self._n_steps += len(best)
        return targets
