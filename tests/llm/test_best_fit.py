"""Tests for the bin packing planners: the balanced tree, run-length best-fit decreasing and linear grouping."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from math import log2
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.balanced_tree import insert, pop_ceiling
from tillhouse.llm.best_fit import best_fit_decreasing
from tillhouse.llm.linear_grouping import plan_packing


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def validate_and_get_bin_loads(packing, sizes):
    """Assert that every item is placed once and every bin is filled contiguously, then return the bin loads."""
    placements = sorted(packing.placements)
    bins = defaultdict(list)
    for item_index, size in enumerate(sorted(sizes, reverse=True)):
        placement = placements[bisect_left(placements, (item_index + 1,)) - 1]
        assert placement.size == size
        bin_delta, index_in_bin = divmod(item_index - placement.item, placement.per_bin)
        bins[placement.bin + bin_delta].append(
            (placement.offset + index_in_bin * size, size)
        )
    assert sorted(bins) == list(range(packing.bins))
    for items in map(sorted, bins.values()):
        assert [offset for offset, _ in items] == [
            0,
            *(offset + size for offset, size in items[:-1]),
        ]
    return [sum(size for _, size in bins[bin_id]) for bin_id in range(packing.bins)]


def test_tree_matches_sorted_list_and_stays_balanced():
    rng, tree, keys = Random(1), None, []
    for step in range(3000):
        key = (step if step < 500 else rng.randrange(1000), step)
        tree = insert(tree, key)
        insort(keys, key)
        if step % 3 == 0:
            index = bisect_left(keys, lower_bound := (rng.randrange(1100),))
            popped_key, tree = pop_ceiling(tree, lower_bound)
            assert popped_key == (keys.pop(index) if index < len(keys) else None)
        assert not tree or tree.height <= 1.45 * log2(len(keys) + 2)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_run_length_best_fit_matches_per_item_best_fit(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in expected if load + size <= 20]:
            expected[expected.index(max(candidate_loads))] += size
        else:
            expected.append(size)
    assert (
        validate_and_get_bin_loads(
            best_fit_decreasing(build_size_histogram(sizes), 20), sizes
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=60),
    st.integers(1, 9),
    st.integers(1, 12),
    st.integers(0, 25),
)
def test_linear_grouping_places_all_items_within_capacity(
    sizes, repeats, num_groups, small_threshold
):
    assert (
        max(
            validate_and_get_bin_loads(
                plan_packing(
                    build_size_histogram(sizes * repeats),
                    40,
                    num_groups,
                    small_threshold,
                ),
                sizes * repeats,
            ),
            default=0,
        )
        <= 40
    )


def test_linear_grouping_solves_best_fit_decreasing_worst_case():
    histogram = build_size_histogram([51, 27, 26, 23, 23] * 600)
    assert (
        best_fit_decreasing(histogram, 100).bins,
        plan_packing(histogram, 100, 50, 5).bins,
    ) == (1100, 900)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_is_compact_and_near_optimal_at_any_scale(scale):
    rng = Random(2)
    lengths = (int(rng.lognormvariate(6.3, 0.9)) % 1024 + 1 for _ in range(20_000))
    histogram = [(size, count * scale) for size, count in build_size_histogram(lengths)]
    packing = plan_packing(histogram, 1024, 200, 256)
    assert packing.bins * 1024 <= 1.005 * sum(size * count for size, count in histogram)
    assert len(packing.placements) < 10_000
