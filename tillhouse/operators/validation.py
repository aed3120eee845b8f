"""Ordered validation rules and deduplication. A validated table holds every input row and its reject reason, if any."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.sieve import bloom_left_join

REJECT_REASON_COLUMN = "reject_reason"


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reject_reason``: the first reason whose condition is true, or null."""
    (first_reason, first_condition), *remaining_rules = rules.items()
    reject_reason = F.when(first_condition, first_reason)
    for reason, condition in remaining_rules:
        reject_reason = reject_reason.when(condition, reason)
    # Use explode to block predicate pushdown on this column, which would parse every value twice.
    return df.withColumn(REJECT_REASON_COLUMN, F.explode(F.array(reject_reason)))


def kept(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        REJECT_REASON_COLUMN
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, with their reject reason."""
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL")


def find_duplicate_keys(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return each duplicate key, including null, with its minimum ``order_col`` as ``_first``."""
    key_counts_df = df.groupBy(key).agg(
        F.min(order_col).alias("_first"), F.count("*").alias("_copies")
    )
    return key_counts_df.filter("_copies > 1").drop("_copies")


def flag_duplicates(
    df: DataFrame, key: str, order_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for all but the first row of each key. Null counts as a key.

    A window would send all rows of a hot key to one task. Here a partial aggregate over two
    columns finds the duplicate keys. Only their rows are joined, and that join can split a
    hot key.
    """
    joined_df = bloom_left_join(
        df, find_duplicate_keys(df, key, order_col), key, match_nulls=True
    )
    return joined_df.withColumn(
        flag_col, F.expr(f"({order_col} > _first) IS true")
    ).drop("_first")


def keep_first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate in a single shuffle, keeping the first row of each key. Null counts as a key.

    Spark also applies the limit before the shuffle, so each task sends only one row of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` per non-null key, using map-side aggregation."""
    value_struct = F.struct(*(quoted(name) for name in df.columns if name != key))
    latest_df = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.max_by(value_struct, order_col).alias("row"))
    )
    return latest_df.select(key, "row.*")
