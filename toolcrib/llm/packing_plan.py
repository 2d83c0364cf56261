"""Compute a bin packing plan for training sequences from the histogram of piece lengths.

A pattern is a list of lengths that fit in one sequence. The configuration linear program minimizes the number of
sequences needed to cover the histogram, allowing fractional pattern counts (Gilmore and Gomory, 1961). It is solved
by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): every length has a price, a knapsack solver finds the
highest-value pattern, some amount of it is added to the solution, and the prices of the lengths it covers decay
multiplicatively. Running time depends on the sequence capacity, not on the size of the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from itertools import product

import numpy as np

Pattern = tuple[int, ...]

# Each phase covers an equal share of the histogram. Fewer distinct lengths allow more phases in the same time.
FEWEST_PHASES = 4
MOST_PHASES = 16
PURCHASES = 30_000
# Exponential decay rate of a length's price per share of its demand covered.
PRICE_STEP = 0.002
# Maximum relative gap between a pattern's value and the optimum.
PRICING_TOLERANCE = 0.0001


class Knapsack:
    """Dynamic programming solver for the unbounded knapsack problem. ``prices[n]`` is the price of length n.

    The caller may lower prices in place, or set one to negative infinity to exclude that length. The table then holds
    upper bounds, and entries are recomputed lazily when a solution is traced through them.
    """

    def __init__(self, prices: np.ndarray):
        self._prices = prices
        self._worth = np.zeros(len(prices))
        for capacity in range(1, len(prices)):
            self._choose(capacity)

    def _choose(self, capacity: int) -> int:
        """Recompute the table entry for ``capacity`` and return the best first length, or 0 to leave it empty."""
        candidate_values = self._prices[: capacity + 1] + self._worth[capacity::-1]
        candidate_values[0] = 0
        length = int(candidate_values.argmax())
        self._worth[capacity] = candidate_values[length]
        return length

    def fill(self, capacity: int, tolerance: float = PRICING_TOLERANCE) -> list[int]:
        """Return lengths that fit in ``capacity`` and whose total value is within ``tolerance`` of the optimum."""
        trace_cost = 0
        while True:
            lengths, remaining = [], [capacity]
            while length := self._choose(remaining[-1]):
                lengths.append(length)
                remaining.append(remaining[-1] - length)
            if (
                sum(map(self._prices.item, lengths))
                >= (1 - tolerance) * self._worth[capacity]
            ):
                return lengths
            # Rebuild the whole table once the failed traces have cost as much as a rebuild would.
            trace_cost += 2 * len(remaining)
            for stale_capacity in (
                range(1, capacity) if trace_cost > capacity else remaining[-2:0:-1]
            ):
                self._choose(stale_capacity)


def solve_fractional_cover(histogram: np.ndarray) -> dict[Pattern, float]:
    """Return fractional pattern counts that together cover ``histogram[n]`` pieces of each length n.

    In each phase, every length below its coverage target, longest first, adds the highest-value patterns containing it.
    """
    capacity = len(histogram) - 1
    demand = histogram.tolist()
    lengths = np.flatnonzero(histogram)[::-1].tolist()
    phases = min(MOST_PHASES, max(FEWEST_PHASES, PURCHASES // max(1, len(lengths))))
    # Long pieces are harder to pack, so they start with a slightly higher price per token.
    prices = np.where(
        histogram > 0, np.arange(capacity + 1) ** (1 + PRICE_STEP / 4), -np.inf
    )
    knapsack = Knapsack(prices)
    covered = [0.0] * (capacity + 1)
    amounts = Counter()
    for phase, target_length in product(range(1, phases + 1), lengths):
        while covered[target_length] < phase - 1e-9:
            pattern = tuple(
                sorted(
                    [target_length, *knapsack.fill(capacity - target_length)],
                    reverse=True,
                )
            )
            shares = {
                length: phases * copies / demand[length]
                for length, copies in Counter(pattern).items()
            }
            amount = min(
                min(1, phases - covered[length]) / share
                for length, share in shares.items()
            )
            amounts[pattern] += amount
            for length, share in shares.items():
                covered[length] += amount * share
                prices[length] *= math.exp(-PRICE_STEP * amount * share)
                if covered[length] >= phases - 1e-9:
                    prices[length] = -np.inf
    return amounts


def _pack_best_fit_decreasing(plan: Counter, residual_demand: np.ndarray) -> Counter:
    """Assign each remaining piece, longest first, to the fullest sequence it fits in, or else to a new one."""
    capacity = len(residual_demand) - 1
    groups = sorted(
        (capacity - sum(pattern), pattern, count) for pattern, count in plan.items()
    )
    groups.append((capacity, (), int(residual_demand.sum())))
    for length in np.flatnonzero(residual_demand)[::-1].tolist():
        remaining = int(residual_demand[length])
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    pattern + (length,) * copies,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, pattern, count - num_filled))
            remaining -= num_filled * copies
    final_plan = Counter()
    for _, pattern, count in groups:
        if pattern:
            final_plan[pattern] += count
    return final_plan


def plan_sequences(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return integer pattern counts that provide exactly one slot for each piece in the histogram.

    The fractional cover is rounded down, and the few remaining pieces are packed with best-fit decreasing.
    """
    plan = Counter()
    residual_demand = histogram.copy()
    for pattern, amount in solve_fractional_cover(histogram).items():
        lengths, copies = np.unique(pattern, return_counts=True)
        if count := min(
            int(amount + 1e-6), int((residual_demand[lengths] // copies).min())
        ):
            plan[pattern] = count
            residual_demand[lengths] -= count * copies
    return _pack_best_fit_decreasing(plan, residual_demand)
