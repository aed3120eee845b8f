"""Test the distributed operators against plain Python references, using multi-partition input."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SKEW_JOIN_CONF,
    get_final_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.frames import create_local_df
from tillhouse.operators import joins, ordering, validation
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    generate_basket_pairs,
    rank_cooccurring_items,
)
from tillhouse.operators.distribution import compute_delay_distribution
from tillhouse.operators.skipping import build_key_range_filter, key_filter

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def keyed():
    """Return (position, key) rows in random order, including a hot key and null keys."""
    rng = Random(5)
    return [
        (row, rng.choice(["hot", None, f"k{row % 150}"]))
        for row in rng.sample(range(-50, 900), 400)
    ]


def test_deduplication_picks_first_and_latest_rows_by_position(spark, keyed):
    df = create_local_df(spark, keyed, "position bigint, key string")
    first = {key: position for position, key in sorted(keyed, reverse=True)}
    latest = {key: position for position, key in sorted(keyed) if key is not None}

    flagged_df = validation.flag_duplicates(df, "key", "position", "is_repeat")
    assert collect_sorted_rows(flagged_df) == [
        (position, key, position != first[key]) for position, key in sorted(keyed)
    ]
    assert (
        dict(
            collect_sorted_rows(
                validation.keep_first_per_key(df, "key", "position"), "key", "position"
            )
        )
        == first
    )
    assert (
        dict(
            collect_sorted_rows(
                validation.keep_latest_per_key(df, "key", "position"), "key", "position"
            )
        )
        == latest
    )


def test_reject_reason_is_first_failed_rule(spark):
    validated_df = validation.apply_rules(
        spark.range(4), {"even": F.expr("id % 2 = 0"), "small": F.expr("id < 2")}
    )
    assert collect_sorted_rows(validation.rejected(validated_df)) == [
        (0, "even"),
        (1, "small"),
        (2, "even"),
    ]
    assert collect_sorted_rows(validation.kept(validated_df)) == [(3,)]


def test_null_join_keys_match_only_with_match_nulls(spark):
    left_df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    right_df = create_local_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, value int"
    )
    assert collect_sorted_rows(joins.lookup_join(left_df, right_df, "key")) == [
        ("a", 1),
        ("a", 2),
        ("b", None),
        (None, None),
    ]
    assert collect_sorted_rows(
        joins.semi_join(left_df, right_df, "key", match_nulls=True)
    ) == [("a",), (None,)]
    assert collect_sorted_rows(joins.anti_join(left_df, right_df, "key")) == [
        ("b",),
        (None,),
    ]
    assert collect_sorted_rows(
        joins.flag_matches(left_df, right_df, "key", "known")
    ) == [("a", True), ("b", False), (None, False)]


def test_upsert_replaces_all_existing_rows_for_key(spark):
    existing_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    updates_df = create_local_df(
        spark, [("a", 5), ("c", 6), (None, 7)], "key string, value int"
    )
    assert collect_sorted_rows(joins.upsert_by_key(existing_df, updates_df, "key")) == [
        ("a", 5),
        ("b", 3),
        ("c", 6),
        (None, 7),
    ]


def test_skew_join_applies_between_two_aggregations_on_join_key(spark):
    ids_df = spark.range(0, 60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    with session_settings(spark, SKEW_JOIN_CONF):
        totals_df = (
            joins.lookup_join(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("text").alias("text"), F.sum("count"))
        )
        assert "skew=true" in get_final_plan(totals_df.filter("text < '001'"))


def test_point_in_time_join_includes_both_bounds_and_skips_empty_intervals(spark):
    july_days = [date(2024, 7, day) for day in range(1, 7)]
    versions = [
        ("a", "old", july_days[1], july_days[2]),
        ("a", "never", july_days[3], july_days[2]),
        ("a", "new", july_days[3], july_days[4]),
    ]
    df = create_local_df(
        spark,
        [*(("a", day) for day in july_days), (None, july_days[2])],
        "key string, day date",
    )
    history_df = create_local_df(
        spark, versions, "key string, name string, valid_from date, valid_to date"
    )
    names = [
        name
        for _, _, name in collect_sorted_rows(
            joins.point_in_time_join(df, history_df, "key", "day")
        )
    ]
    assert names == [None, "old", "old", "new", "new", None, None]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_point_in_time_join_handles_many_versions_with_gaps(spark, how):
    rng = Random(3)
    days = [date(1969, 6, 1) + timedelta(days=offset) for offset in range(700)]
    versions, start = [], 5
    while start < 600:
        end = start + rng.choice([0] * 20 + [1, 2, 70])
        versions.append(("busy", start, days[start], days[end]))
        start = end + rng.choice([1, 1, 1, 3])
    version_by_day = {
        day: name
        for _, name, valid_from, valid_to in versions
        for day in days
        if valid_from <= day <= valid_to
    }

    df = create_local_df(spark, [("busy", day) for day in days], "key string, day date")
    history_df = create_local_df(
        spark, versions, "key string, name int, valid_from date, valid_to date"
    )
    actual = collect_sorted_rows(
        joins.point_in_time_join(df, history_df, "key", "day", how), "day", "name"
    )
    assert actual == [
        (day, version_by_day.get(day))
        for day in days
        if how == "left" or day in version_by_day
    ]


def test_key_range_filter_covers_target_keys_and_stays_selective_with_outliers(spark):
    outlier_keys = ["", " K00007", "k09000", "é", "it's"]
    target_keys = [f"K{number:05}" for number in range(4000, 4300, 2)] + outlier_keys
    df = create_local_df(
        spark,
        [(key,) for key in [*(f"K{n:05}" for n in range(10_000)), *outlier_keys, None]],
        "key string",
    )
    keys_df = create_local_df(
        spark, [(key,) for key in [*target_keys, *outlier_keys, None]], "key string"
    )

    assert collect_sorted_rows(key_filter(keys_df, "key")(df)) == [
        (key,) for key in sorted(target_keys)
    ]
    assert df.filter(build_key_range_filter(keys_df, "key")).count() <= 2 * len(
        target_keys
    )
    assert key_filter(keys_df.limit(0), "key")(df).collect() == []
    assert (
        key_filter(keys_df, "key", match_nulls=True)(df).count() == len(target_keys) + 1
    )


def test_key_filter_matches_scattered_and_invalid_utf8_keys(spark):
    df = spark.range(3000).selectExpr("id", "string(unhex(md5(string(id)))) AS key")
    filtered_df = key_filter(df.filter("id % 100 < 3"), "key")(df)
    assert collect_sorted_rows(filtered_df, "id") == [
        (number,) for number in range(3000) if number % 100 < 3
    ]


def test_row_numbers_and_running_totals_continue_across_partitions(spark, keyed):
    df = create_local_df(spark, keyed, "position bigint, key string")
    positions = sorted((position for position, _ in keyed), reverse=True)

    numbered_df = ordering.with_row_number(df, [F.desc("position")], "number")
    assert collect_sorted_rows(numbered_df, "number", "position") == list(
        enumerate(positions, start=1)
    )
    totals_df = ordering.with_running_totals(
        df, [F.desc("position")], {"so_far": "position"}
    )
    expected = [
        (position, total, sum(positions))
        for position, total in zip(positions, accumulate(positions))
    ]
    assert collect_sorted_rows(
        totals_df, "position", "so_far", "so_far_overall"
    ) == sorted(expected)
    assert ordering.with_row_number(df.limit(0), ["position"], "number").collect() == []


def test_count_events_in_window_includes_bounds(spark):
    rng = Random(8)

    def generate_key_and_timestamp():
        return rng.choice(["hot", "cold", None]), datetime(2024, 7, 1) + timedelta(
            hours=rng.randrange(40)
        )

    rows = [(row, *generate_key_and_timestamp()) for row in range(80)]
    events = [(*generate_key_and_timestamp(), rng.randint(1, 3)) for _ in range(120)]
    counts_df = ordering.count_events_in_window(
        create_local_df(spark, rows, "row int, key string, at timestamp_ntz"),
        create_local_df(spark, events, "key string, at timestamp_ntz, count bigint"),
        "key",
        "at",
        3,
        "nearby",
    )
    max_gap = timedelta(hours=3)
    expected = [
        (
            row,
            sum(
                count
                for event_key, event_ts, count in events
                if key and key == event_key and abs(row_ts - event_ts) <= max_gap
            ),
        )
        for row, key, row_ts in rows
    ]
    assert collect_sorted_rows(counts_df, "row", "nearby") == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = (
        {node: 100 for node in range(101, 160)}
        | {node: 400 for node in [*range(401, 450), 500]}
        | {2: 1}
    )
    assert collect_sorted_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("block_items", "min_shared"), [(1000, 2), (5, 2), (1, 1), (5, 3), (3, 2)]
)
def test_cooccurrence_ranking_is_exact_for_any_block_size(
    spark, block_items, min_shared
):
    rng = Random(4)
    items = [f"p{number:02}" for number in range(40)]
    baskets = [
        rng.sample(items, size) for size in [1, 2, 2, 3, 4, 5] * 10 + [8, 12, 25, 40]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        ranking = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == item and count >= min_shared
        )
        expected += [
            (item, rank, other_item, -count)
            for rank, (count, other_item) in enumerate(ranking[:3], start=1)
        ]

    basket_items = [
        (f"b{number}", item) for number, basket in enumerate(baskets) for item in basket
    ]
    ranked_df = rank_cooccurring_items(
        create_local_df(spark, basket_items, "basket string, item string"),
        3,
        min_shared,
        block_items,
    )
    assert (
        collect_sorted_rows(ranked_df, "item", "rank", "companion", "shared")
        == expected
    )


def test_large_basket_pairs_are_distributed_across_all_partitions(spark):
    pairs_df = generate_basket_pairs(
        spark.range(600).selectExpr("'giant' AS basket", "id AS item"), block_items=30
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 599 // 2
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_delay_percentiles_use_nearest_rank_and_exclude_negative_delays(spark):
    delays = [("a", days) for days in (-2, 0, 1, 1, 10, None)] + [("b", -1)]
    df = create_local_df(spark, delays, "name string, delay int")
    distribution_df = compute_delay_distribution(
        df, "name", F.col("delay"), {"median": 50, "high": 76}
    )
    assert collect_sorted_rows(distribution_df) == [
        ("a", 5, 1, 3.0, 1, 10, 10),
        ("b", 1, 1, None, None, None, None),
    ]
