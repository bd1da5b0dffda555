"""Bin packing on a length histogram, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each so that all pieces are covered by the fewest sequences. It is solved by multiplicative weights:
under-covered lengths get a higher price, and a knapsack solver finds the most valuable
configurations at those prices. Runtime depends only on the sequence length, not the piece count.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

# (learning rate, steps) for each phase; the early phases only warm up the prices. A step covers
# each length's demand at most once, which decays its price by the learning rate.
PHASES = ((0.03, 20), (0.008, 20), (0.002, 60))


def plan_packing(histogram: dict[int, int], capacity: int) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, giving every piece exactly one slot."""
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    plan, remaining = _round_down(solve_relaxation(demand), demand)
    return _place_best_fit(plan, remaining, capacity)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts covering about ``demand[length]`` pieces per length."""
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return {}
    prices = np.arange(len(demand)) * (demand > 0).astype(float)
    for learning_rate, num_steps in PHASES:
        fractional_plan, coverage = defaultdict(float), np.zeros(len(lengths))
        for _ in range(num_steps):
            remaining = demand.astype(float)
            for configuration, amount in _allocate_configurations(
                prices, remaining, slack=learning_rate
            ):
                fractional_plan[configuration] += amount
            step_coverage = 1 - remaining[lengths] / demand[lengths]
            prices[lengths] *= np.exp(-learning_rate * step_coverage)
            coverage += step_coverage
    median_coverage = np.median(coverage[coverage > 0])
    return {
        configuration: amount / median_coverage
        for configuration, amount in fractional_plan.items()
    }


def _allocate_configurations(
    prices: np.ndarray, remaining: np.ndarray, slack: float
) -> Iterator[tuple[Configuration, float]]:
    """Allocate ``remaining`` demand to configurations whose value is within ``slack`` of the best.

    Each starts from one length and is completed by backtracking through the knapsack table, using
    only lengths with unmet demand. Updates ``remaining`` in place.
    """
    capacity = len(prices) - 1
    best_values = _solve_knapsack(prices)
    min_value = (1 - slack) * best_values[capacity]
    active_prices = np.where(remaining > 0, prices, -np.inf)
    upper_bounds = active_prices + best_values[::-1]
    for first_length in np.flatnonzero(upper_bounds >= min_value)[::-1].tolist():
        while active_prices[first_length] > 0:
            lengths, free_space, value = (
                [first_length],
                capacity - first_length,
                prices[first_length],
            )
            while (
                free_space
                and active_prices[
                    length := _best_length(active_prices, best_values, free_space)
                ]
                > 0
            ):
                lengths.append(length)
                free_space = free_space - length
                value = value + prices[length]
            if value < min_value:
                break
            counts = {length: lengths.count(length) for length in set(lengths)}
            amount = min(remaining[length] / count for length, count in counts.items())
            for length, count in counts.items():
                remaining[length] -= amount * count
                if remaining[length] < 1e-6:
                    active_prices[length] = -np.inf
            yield tuple(sorted(lengths, reverse=True)), amount


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the optimal unbounded knapsack value for every capacity, by dynamic programming."""
    best_values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        length = _best_length(prices, best_values, capacity)
        best_values[capacity] = prices[length] + best_values[capacity - length]
    return best_values


def _best_length(prices: np.ndarray, best_values: np.ndarray, capacity: int) -> int:
    return (
        int((prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]).argmax()) + 1
    )


def _round_down(
    fractional_plan: dict[Configuration, float], demand: np.ndarray
) -> tuple[dict[Configuration, int], list[int]]:
    """Round the plan down within demand, longest pieces first, and return it with unmet demand."""
    plan, remaining = {}, demand.tolist()
    for configuration in sorted(fractional_plan, reverse=True):
        counts = Counter(configuration)
        num_bins = min(
            int(fractional_plan[configuration]),
            *(remaining[length] // n for length, n in counts.items()),
        )
        if num_bins:
            plan[configuration] = num_bins
            for length, count in counts.items():
                remaining[length] -= num_bins * count
    return plan, remaining


def _place_best_fit(
    plan: dict[Configuration, int], remaining: list[int], capacity: int
) -> dict[Configuration, int]:
    """Pack the pieces left over after rounding, using best-fit decreasing."""
    bins_by_space = [Counter() for _ in range(capacity + 1)]
    for configuration, num_bins in plan.items():
        bins_by_space[capacity - sum(configuration)][configuration] += num_bins
    bins_by_space[capacity][()] = sum(remaining)
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            configuration, available_bins = bins_by_space[free_space].popitem()
            pieces_per_bin = min(free_space // length, remaining[length])
            num_bins = min(available_bins, remaining[length] // pieces_per_bin)
            remaining[length] -= num_bins * pieces_per_bin
            new_configuration = tuple(
                sorted(configuration + (length,) * pieces_per_bin, reverse=True)
            )
            bins_by_space[free_space - length * pieces_per_bin][
                new_configuration
            ] += num_bins
            if available_bins > num_bins:
                bins_by_space[free_space][configuration] = available_bins - num_bins
    return {
        configuration: num_bins
        for bins in bins_by_space[:capacity]
        for configuration, num_bins in bins.items()
    }
