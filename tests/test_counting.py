"""Tests for computing value counts in slices."""

from collections import Counter

from tests.support import assert_same_rows
from tillhouse.operators import counting


def test_counts_are_exact_across_slices_and_partitions_scale_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "_SLICE_BYTES", 1)
    monkeypatch.setattr(counting, "_ROWS_PER_TASK", 10_000)
    for row_count, expected_partitions in ((0, 1), (25_000, 3)):
        ids_df = spark.range(0, row_count, numPartitions=1)
        df = ids_df.selectExpr("string(id) AS `a.b`", "IF(id % 3 = 0, NULL, 'é') AS b")
        expected = Counter(
            cell for row in df.collect() for cell in row.asDict().items()
        )
        counts_df = counting.count_values(df)
        assert_same_rows(
            counts_df.collect(), [(*cell, count) for cell, count in expected.items()]
        )
        assert max(counts_df.rdd.getNumPartitions(), 1) == expected_partitions
