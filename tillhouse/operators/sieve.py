"""Bloom filter joins that avoid shuffling unmatched rows when few rows have a match.

The keys of the other side are added to a size-bounded Bloom filter, which is broadcast. It has no
false negatives, so only the rows that pass it need the exact join. The false positive rate grows
with the number of keys, which affects performance but not results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

# The filter has at most 2 ** 19 words of 64 bits, which suits a few million keys.
_WORD_INDEX_BITS = 19
_BITS_PER_KEY = 3


def flag_bloom_matches(
    df: DataFrame, other_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag the rows whose key exists in ``other_df``, with rare false positives. Null counts as a key."""
    # Keep the hash in its own column; otherwise a filter on the flag would recompute it for every bit.
    key_hash = F.expr(f"xxhash64(string({key}))").alias("_hash")
    word_index = F.expr(f"shiftrightunsigned(_hash, {64 - _WORD_INDEX_BITS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter_df = (
        other_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined_df = df.select("*", key_hash).join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    return joined_df.withColumn(
        flag_col, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_hash", "_word", "_bits")


def bloom_prefilter(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key may exist in ``other_df``. Follow with an exact join to drop false positives."""
    return (
        flag_bloom_matches(df, other_df, key, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, match_nulls: bool = False
) -> DataFrame:
    """Run a left ``lookup_join`` in which few rows match. ``df`` is read twice, so it should be a plain scan.

    ``lookup_df`` is materialized so that the planner knows its size, and the joined rows so that the
    result is cheap to read again.
    """
    lookup_df = materialize(lookup_df)
    flagged_df = flag_bloom_matches(df, lookup_df, key, "_may_match")
    joined_df = materialize(
        lookup_join(
            flagged_df.filter("_may_match"), lookup_df, key, match_nulls=match_nulls
        )
    )
    return joined_df.unionByName(
        flagged_df.filter("NOT _may_match"), allowMissingColumns=True
    ).drop("_may_match")
