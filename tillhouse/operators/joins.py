"""Joins that stay eligible for the skew join optimization of adaptive query execution (AQE)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted

# One day per bit of a bigint bitmask.
_DAYS_PER_BUCKET = 64


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _build_key_hash_sql(keys: Iterable[str], seed: int) -> str:
    # Cast to string so that equal int and bigint values have the same hash.
    return f"xxhash64({seed}, " + ", ".join(f"string({key})" for key in keys) + ")"


def _distinct_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    return df.select(*_as_list(keys)).distinct()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on same-named join keys and an optional SQL ``condition``.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate or another join on the same key,
    upstream or downstream, silently disables this. Here the join condition starts with a hash of the
    keys, seeded by the column names of both sides. No adjacent operator shares that partitioning, so
    the join stays eligible, and its sort compares numbers instead of ids with a long common prefix.
    Null keys match only with ``match_nulls``.
    """
    key_aliases = {key: f"_other_{key}" for key in _as_list(keys)}
    equality_op = "<=>" if match_nulls else "="
    seed = crc32(repr((df.columns, lookup_df.columns, how)).encode())
    predicates = [
        f"{_build_key_hash_sql(key_aliases, seed)} = {_build_key_hash_sql(key_aliases.values(), seed)}"
    ]
    predicates += [f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()]
    if condition:
        predicates.append(f"({condition})")
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined_df.drop(*key_aliases.values())


def semi_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: str | Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(
        df, _distinct_keys(other_df, keys), keys, "left_semi", match_nulls=match_nulls
    )


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: str | Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return lookup_join(
        df, _distinct_keys(other_df, keys), keys, "left_anti", match_nulls=match_nulls
    )


def flag_matches(
    df: DataFrame, other_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other_df``."""
    flagged_keys_df = _distinct_keys(other_df, key).withColumn(flag_col, F.lit(True))
    return lookup_join(df, flagged_keys_df, key).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def upsert_by_key(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: str | Sequence[str],
    stale_df: DataFrame | None = None,
) -> DataFrame:
    """Drop the target rows whose key is in ``stale_df`` (default: ``updates_df``), then append ``updates_df``."""
    unchanged_df = anti_join(
        target_df, updates_df if stale_df is None else stale_df, keys, match_nulls=True
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def point_in_time_join(
    df: DataFrame, versions_df: DataFrame, key: str, date_col: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its key that is valid on ``date_col``.

    ``versions_df`` has inclusive, non-overlapping ``valid_from`` and ``valid_to`` bounds. A plain
    range join would compare every row of a hot key with all of its versions. Here versions are
    grouped by start date into 64-day buckets, each one row with a bitmask of its start dates. A row
    is compared with only these few buckets, and a bit count gives the index of its version.
    """
    attribute_cols = [
        name
        for name in versions_df.columns
        if name not in (key, "valid_from", "valid_to")
    ]
    day_offset_sql = f"pmod(unix_date(valid_from), {_DAYS_PER_BUCKET})"
    buckets_df = (
        versions_df.filter("valid_from <= valid_to")
        .groupBy(key, F.expr(f"valid_from - {day_offset_sql} AS _pack"))
        .agg(
            F.min("valid_from").alias("_from"),
            F.max("valid_to").alias("_to"),
            F.expr(f"bit_or(shiftleft(1L, {day_offset_sql})) AS _beginnings"),
            F.sort_array(F.collect_list(F.struct("valid_to", *attribute_cols))).alias(
                "_versions"
            ),
        )
    )
    joined_df = lookup_join(
        df, buckets_df, key, how, condition=f"{date_col} BETWEEN _from AND _to"
    )
    remaining_days_sql = (
        f"greatest({_DAYS_PER_BUCKET - 1} - datediff({date_col}, _pack), 0)"
    )
    candidate_version_sql = (
        f"get(_versions, bit_count(shiftleft(_beginnings, {remaining_days_sql})) - 1)"
    )
    candidates_df = joined_df.withColumn("_version", F.expr(candidate_version_sql))
    is_valid = F.col(date_col) <= F.col("_version.valid_to")
    result_df = candidates_df.filter(is_valid) if how == "inner" else candidates_df
    attribute_exprs = (
        F.when(is_valid, F.col("_version")[name]).alias(name) for name in attribute_cols
    )
    return result_df.select(*map(quoted, df.columns), *attribute_exprs)
