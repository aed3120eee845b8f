"""Data profiling reports on the raw exports and how their values are parsed during cleaning."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import create_local_df, union_all
from tillhouse.functions.dates import parse_date, parse_free_form_date
from tillhouse.functions.numbers import parse_number
from tillhouse.functions.text import quoted, get_string_columns
from tillhouse.operators.counting import count_values
from tillhouse.operators.distribution import compute_delay_distribution
from tillhouse.operators.sieve import flag_bloom_matches
from tillhouse.plans.cleaning import (
    DATE_COLUMNS,
    DAY_FIRST_SOURCES,
    LABEL_COLUMNS,
    NUMBER_COLUMNS,
)
from tillhouse.sources.exports import EXPORT_SCHEMAS, SOURCES, Exports

ColumnParser = Callable[[str], Column]


def _count_values(
    exports: Exports, columns_by_source: Mapping[str, list[str]]
) -> DataFrame:
    """Count rows per source, column and distinct raw value, including null."""
    unpivoted_df = union_all(
        exports[source]
        .unpivot([], [quoted(name) for name in names], "column_name", "raw_value")
        .withColumn("source", F.lit(source))
        for source, names in columns_by_source.items()
    )
    return unpivoted_df.groupBy("source", "column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def _parse_distinct_values(
    exports: Exports,
    parsers: Mapping[str, Mapping[str, ColumnParser]],
    output_column: str,
) -> DataFrame:
    """Apply each column's parser to its distinct values, so that no value is parsed twice."""
    counts_df = _count_values(
        exports,
        {source: list(column_parsers) for source, column_parsers in parsers.items()},
    )
    parse_exprs = [
        F.when(
            F.expr(f"source = '{source}' AND column_name = '{column}'"),
            parser("raw_value"),
        )
        for source, column_parsers in parsers.items()
        for column, parser in column_parsers.items()
    ]
    return counts_df.filter("raw_value IS NOT NULL").select(
        "source",
        "column_name",
        "raw_value",
        F.coalesce(*parse_exprs).alias(output_column),
        "row_count",
    )


def profile_labels(exports: Exports) -> DataFrame:
    """Map each distinct raw name or label to its normalized value."""
    return _parse_distinct_values(exports, LABEL_COLUMNS, "clean_value")


def profile_numbers(exports: Exports) -> DataFrame:
    """Map each distinct raw quantity, price, cost and discount to its parsed number, or null if invalid."""
    parsers = {
        source: {
            name: partial(parse_number, decimal_type=data_type)
            for name, data_type in column_types.items()
        }
        for source, column_types in NUMBER_COLUMNS.items()
    }
    return _parse_distinct_values(exports, parsers, "number_value")


def profile_dates(exports: Exports) -> DataFrame:
    """Map each distinct raw date string to its parsed date, or null if invalid."""
    parsers = {
        source: {name: partial(parse_date, day_first=source in DAY_FIRST_SOURCES)}
        for source, name in DATE_COLUMNS.items()
    }
    return _parse_distinct_values(exports, parsers, "date_value")


def find_recoverable_dates(exports: Exports) -> DataFrame:
    """Return rows whose date fails strict parsing but can be parsed with the ``free_form_dates`` option."""

    def recover_dates(source: str, column: str) -> DataFrame:
        day_first = source in DAY_FIRST_SOURCES
        return exports[source].select(
            F.lit(source).alias("source"),
            "src_row",
            F.col(EXPORT_SCHEMAS[source].key).alias("business_key"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
            F.when(
                parse_date(column, day_first).isNull(),
                parse_free_form_date(column, day_first),
            ).alias("date_value"),
        )

    return union_all(
        recover_dates(*source_and_column) for source_and_column in DATE_COLUMNS.items()
    ).filter("date_value IS NOT NULL")


def profile_sources(exports: Exports) -> DataFrame:
    """Compute row, null, distinct and character counts for every string column of the six sources."""
    columns_by_source = {
        source: get_string_columns(exports[source]) for source in SOURCES
    }

    def profile_source(source: str) -> DataFrame:
        counts_df = count_values(
            exports[source].select(*map(quoted, columns_by_source[source]))
        )
        return counts_df.groupBy(F.lit(source).alias("source"), "column_name").agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(IF(raw_value IS NULL, row_count, 0)) AS missing_count"),
            F.expr("count(raw_value) AS distinct_count"),
            F.expr("sum(length(raw_value) * row_count) AS total_chars"),
        )

    profile_df = union_all(map(profile_source, SOURCES))
    source_column_pairs = [
        (source, name) for source, names in columns_by_source.items() for name in names
    ]
    all_columns_df = create_local_df(
        profile_df.sparkSession,
        source_column_pairs,
        "source string, column_name string",
    )
    return all_columns_df.join(profile_df, ["source", "column_name"], "left").fillna(0)


def find_duplicate_business_keys(exports: Exports) -> DataFrame:
    """Find business keys shared by multiple raw rows.

    A ``variant_count`` of 1 indicates exact duplicates; a higher count indicates conflicting records.
    Segment changes are keyed by customer and date. Keys are counted first, so that full rows are
    compared only for candidate duplicates.
    """

    def find_duplicates(source: str) -> DataFrame:
        raw_df = exports[source]
        is_change_source = source == "customer_changes"
        keyed_df = raw_df.select(
            F.col(EXPORT_SCHEMAS[source].key).alias("business_key"),
            (
                parse_date("change_date")
                if is_change_source
                else F.lit(None).cast("date")
            ).alias("key_date"),
            "src_row",
            F.struct(*map(quoted, get_string_columns(raw_df))).alias("content"),
        ).dropna(
            subset=(
                ["business_key", "key_date"] if is_change_source else ["business_key"]
            )
        )
        key_counts_df = count_values(raw_df.select(EXPORT_SCHEMAS[source].key))
        duplicate_keys_df = key_counts_df.filter("row_count > 1").selectExpr(
            "raw_value AS business_key"
        )
        candidates_df = flag_bloom_matches(
            keyed_df, duplicate_keys_df, "business_key", "may_repeat"
        ).filter("may_repeat")
        key_stats_df = candidates_df.groupBy(
            F.lit(source).alias("source"), "business_key", "key_date"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("content").alias("variant_count"),
            F.min("src_row").alias("first_src_row"),
            F.max("src_row").alias("last_src_row"),
        )
        return key_stats_df.filter("row_count > 1")

    return union_all(map(find_duplicates, SOURCES))


def compute_delivery_lags(exports: Exports) -> DataFrame:
    """Compute the distribution of days from event date to arrival for changes, orders and returns.

    Only rows with a valid date are included. These sources restate dates that are already loaded,
    so the lags determine the lookback window for a scheduled reload.
    """
    events_df = union_all(
        exports[source].select(
            F.lit(source).alias("source"),
            parse_date(DATE_COLUMNS[source]).alias("day"),
            "received_at",
        )
        for source in ("customer_changes", "orders", "returns")
    )
    percentiles = {"median_days": 50, "p95_days": 95, "p99_days": 99}
    return compute_delay_distribution(
        events_df, "source", F.datediff("received_at", "day"), percentiles
    )
