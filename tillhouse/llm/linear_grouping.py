"""The linear grouping scheme for bin packing (Fernandez de la Vega and Lueker, 1981).

Large items are sorted, split into groups of equal cardinality and rounded up to the largest size in
their group. With few distinct sizes left, the best mix of bin configurations can be found with a
small linear program. The original items then replace the rounded ones, and small items fill the
remaining space by best fit. Every step operates on a size histogram, so the cost does not grow
with the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from tillhouse.llm.best_fit import BestFitPacker, Histogram

# The LP has converged once no configuration's value exceeds the cost of one bin by more than this.
_TOLERANCE = 5e-4
_MAX_PIVOTS_PER_SIZE = 20
_EPSILON = 1e-9


def plan_packing(
    histogram: Histogram, capacity: int, max_groups: int, small_threshold: int
) -> BestFitPacker:
    """Pack items into bins of ``capacity``, rounding those above ``small_threshold`` to at most ``max_groups`` sizes."""
    run_ends = list(accumulate(count for _, count in histogram))
    packer = BestFitPacker(capacity)

    def get_run(item: int) -> tuple[int, int]:
        """Return an item's size and the number of items of that size from this index onward."""
        run_index = bisect_right(run_ends, item)
        return histogram[run_index][0], run_ends[run_index] - item

    def place_best_fit(item: int, stop: int) -> None:
        while item < stop:
            size, count = get_run(item)
            packer.place(item, size, min(count, stop - item))
            item += count

    # An item that leaves no room for another large item needs its own bin in any packing.
    first_large = sum(
        count
        for size, count in histogram
        if size > small_threshold and size >= capacity - small_threshold
    )
    first_small = sum(count for size, count in histogram if size > small_threshold)
    place_best_fit(0, first_large)

    cardinality = max(-(-(first_small - first_large) // max_groups), 1)
    group_starts: dict[int, int] = {}
    for item in range(first_large, first_small, cardinality):
        group_starts.setdefault(get_run(item)[0], item)
    next_unplaced = list(group_starts.values())
    group_stops = [*next_unplaced[1:], first_small]

    demand = np.diff([*next_unplaced, first_small])
    for configuration, planned_bins in _solve_configuration_lp(
        np.array(list(group_starts)), demand, capacity
    ):
        bin_limits = (
            (group_stops[group] - next_unplaced[group]) // configuration.count(group)
            for group in configuration
        )
        count = min(planned_bins, *bin_limits)
        items = []
        for group in configuration:
            items.append(next_unplaced[group])
            next_unplaced[group] += count
        # Actual sizes vary within a group, so open a configuration's bins in runs with identical item sizes.
        while count:
            item_sizes, run_lengths = zip(*map(get_run, items))
            run_length = min(count, *run_lengths)
            packer.start_bins(run_length, zip(items, item_sizes))
            items, count = [item + run_length for item in items], count - run_length

    for item, stop in zip(next_unplaced, group_stops):
        place_best_fit(item, stop)
    place_best_fit(first_small, run_ends[-1] if run_ends else 0)
    return packer


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each bin configuration, as a list of group indices, with its bin count rounded down.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961): the dual prices
    of the current basis define a knapsack subproblem, whose solution is the entering configuration.
    """
    if not len(sizes):
        return
    basis = [[group] * (capacity // size) for group, size in enumerate(sizes.tolist())]
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ demand
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        value, entering = _solve_unbounded_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        if value <= 1 + _TOLERANCE:
            break
        direction = basis_inverse[:, entering].sum(axis=1)
        ratios = np.divide(
            bin_counts.clip(min=0),
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _EPSILON,
        )
        leaving = int(ratios.argmin())
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts -= direction * ratios[leaving]
        basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    yield from zip(basis, (int(count + _TOLERANCE) for count in bin_counts.clip(min=0)))


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, list[int]]:
    """Return the maximum total price that fits in one bin and the group indices that achieve it."""
    # Sizes are descending, so a group is dominated unless its price exceeds that of every later group.
    non_dominated = np.flatnonzero(
        prices > np.append(np.maximum.accumulate(prices[:0:-1])[::-1], 0).clip(min=0)
    )
    sizes = sizes[non_dominated]
    prices = prices[non_dominated]
    # Negative remaining capacities index into the upper half, where -inf marks them as infeasible.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    min_size = int(sizes[-1])
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        best_values[capacities] = (
            best_values[capacities[:, None] - sizes] + prices
        ).max(axis=1)
    selected, remaining = [], capacity
    while remaining >= min_size:
        selected.append(int((best_values[remaining - sizes] + prices).argmax()))
        remaining -= sizes[selected[-1]]
    return best_values[capacity], sorted(non_dominated[selected].tolist())
