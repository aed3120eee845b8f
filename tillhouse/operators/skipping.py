"""Data skipping for key lookups in large Parquet tables.

A join alone scans the whole table. Here the lookup keys are first covered by a few range predicates,
which Spark pushes down to the scan, so that files sorted by the key skip nearly every page. This
helps when the keys are few or clustered, as the ids of one day are. Otherwise the key column is
scanned. The keys are materialized so that the planner knows their size. If there are too many to
broadcast, only the rows that pass their Bloom filter are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import RowFilter
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.storage.scratch import materialize

_MAX_RANGES = 32
_MAX_PREFIX_LENGTH = 24


def key_filter(
    lookup_df: DataFrame, key: str, *, match_nulls: bool = False
) -> RowFilter:
    """Build a filter for rows whose string ``key`` is in ``lookup_df``. Nulls match only with ``match_nulls``."""
    keys_df = materialize(lookup_df.select(key).distinct())
    range_filter = build_key_range_filter(keys_df, key)
    if match_nulls:
        range_filter |= F.col(key).isNull()

    def filter_rows(df: DataFrame) -> DataFrame:
        return lookup_join(
            bloom_prefilter(df.filter(range_filter), keys_df, key),
            keys_df,
            key,
            "left_semi",
            match_nulls=match_nulls,
        )

    return filter_rows


def build_key_range_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that cover every non-null ``key`` in ``lookup_df``.

    Keys are grouped by the longest prefix that yields few groups. An outlier thus gets its own
    range instead of widening a single min/max range to the whole table.
    """
    # Binary sorts like strings and survives the round trip through Python even if it is invalid UTF-8.
    keys_df = lookup_df.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("binary").alias("key")
    )
    prefixes_df = keys_df.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(_MAX_PREFIX_LENGTH)))
    )
    prefix_counts_df = prefixes_df.groupBy("length").agg(
        F.expr("approx_count_distinct(substr(key, 1, length)) AS groups")
    )
    prefix_length = max(
        (row.length for row in prefix_counts_df.collect() if row.groups <= _MAX_RANGES),
        default=0,
    )

    bounds_df = keys_df.groupBy(F.substring("key", 1, prefix_length)).agg(
        F.min("key").alias("low"), F.max("key").alias("high")
    )
    ranges = bounds_df.take(2 * _MAX_RANGES)
    if len(ranges) == 2 * _MAX_RANGES:
        # The approximate count was far too low, and there may be more ranges than were fetched.
        return F.lit(True)
    predicates = (
        F.col(key).between(
            F.lit(row.low).cast("string"), F.lit(row.high).cast("string")
        )
        for row in ranges
    )
    return reduce(or_, predicates, F.lit(False))
