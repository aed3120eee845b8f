"""The customer, product and calendar dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_day, year_month
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.validation import keep_latest_per_key

# Sentinel dates for the start of a customer's first version and the end of the last.
MIN_VALID_FROM = "DATE '1900-01-01'"
MAX_VALID_TO = "DATE '9999-12-31'"

CUSTOMER_DETAIL_COLUMNS = ("full_name", "email", "country", "signup_date")
CUSTOMER_COLUMNS = (
    "customer_sk",
    "customer_id",
    *CUSTOMER_DETAIL_COLUMNS,
    "segment",
    "valid_from",
    "valid_to",
    "is_current",
)
# Identifies the source row of a version, independently of its surrogate key.
VERSION_LINEAGE_COLUMNS = ("is_change", "origin_row")


def _build_initial_versions(customers_df: DataFrame, *extra_cols: str) -> DataFrame:
    return customers_df.selectExpr(
        "customer_id",
        "segment",
        f"{MIN_VALID_FROM} AS valid_from",
        "false AS is_change",
        "src_row AS origin_row",
        *extra_cols,
    )


def _build_change_versions(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "new_segment AS segment",
        "change_date AS valid_from",
        "true AS is_change",
        "src_row AS origin_row",
    )


def _build_validity_columns(next_start: Column) -> dict[str, Column]:
    return {
        "valid_to": F.coalesce(F.date_sub(next_start, 1), F.expr(MAX_VALID_TO)),
        "is_current": next_start.isNull().cast("int"),
    }


def keyed_versions(customers_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment, with surrogate keys 1 to N.

    Each change for a known customer opens a version and closes the previous one a day earlier.
    Same-day changes are all retained, but only the last has a non-empty validity range. Keys follow
    the customers' file order, so the version after key n has key n + 1. Validity therefore comes from
    a self-join on that unique key, and no task has to hold all the changes of one customer.
    """
    customer_rows_df = customers_df.selectExpr("customer_id", "src_row AS customer_row")
    versions_df = _build_initial_versions(
        customers_df, "src_row AS customer_row"
    ).unionByName(
        lookup_join(
            _build_change_versions(changes_df), customer_rows_df, "customer_id", "inner"
        )
    )
    keyed_df = with_row_number(
        versions_df,
        ["customer_row", "is_change", "valid_from", "origin_row"],
        "customer_sk",
    )
    next_versions_df = keyed_df.filter("is_change").selectExpr(
        "customer_sk - 1 AS customer_sk", "valid_from AS next_start"
    )
    history_df = keyed_df.join(next_versions_df, "customer_sk", "left").withColumns(
        _build_validity_columns(F.col("next_start"))
    )
    return history_df.drop("next_start")


def with_customer_details(versions_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add customer attributes and a 1-based ``version_no`` to the output of ``keyed_versions``.

    The attributes are joined last, so that the sort that assigns keys shuffles only narrow rows.
    """
    first_keys_df = versions_df.groupBy("customer_row").agg(
        F.min("customer_sk").alias("first_sk")
    )
    details_df = customers_df.selectExpr(
        "src_row AS customer_row", *CUSTOMER_DETAIL_COLUMNS
    ).join(first_keys_df, "customer_row")
    return lookup_join(versions_df, details_df, "customer_row", "inner").selectExpr(
        *CUSTOMER_COLUMNS,
        "int(customer_sk - first_sk + 1) AS version_no",
        *VERSION_LINEAGE_COLUMNS,
    )


def build_customer_dimension(
    customers_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Build the full SCD Type 2 dimension from clean customers and clean segment changes."""
    return with_customer_details(keyed_versions(customers_df, changes_df), customers_df)


def effective_versions(customers_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the versions of ``build_customer_dimension`` valid for at least one day, without its global sort.

    This is sufficient for reports. ``customer_sk`` is unique but provisional. Changes are first
    deduplicated to one per customer and day, so the date range bounds each window partition.
    """
    daily_changes_df = (
        _build_change_versions(changes_df)
        .groupBy("customer_id", "is_change", "valid_from")
        .agg(
            F.max_by("segment", "origin_row").alias("segment"),
            F.max("origin_row").alias("origin_row"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "is_change", "valid_from"
    )
    version_starts_df = _build_initial_versions(
        customers_df, *CUSTOMER_DETAIL_COLUMNS
    ).unionByName(daily_changes_df, allowMissingColumns=True)
    versions_df = version_starts_df.withColumns(
        {
            **{
                name: F.first(name).over(customer_window)
                for name in CUSTOMER_DETAIL_COLUMNS
            },
            "is_orphan": F.first("is_change").over(customer_window),
            "next_start": F.lead("valid_from").over(customer_window),
            "customer_sk": F.expr("IF(is_change, ~origin_row, origin_row)"),
        }
    )
    history_df = versions_df.withColumns(_build_validity_columns(F.col("next_start")))
    return history_df.filter("NOT is_orphan AND valid_from <= valid_to").select(
        *CUSTOMER_COLUMNS
    )


def rebuild_customer_history(
    existing_df: DataFrame, customers_df: DataFrame, changes_df: DataFrame, max_key: int
) -> DataFrame:
    """Rebuild the versions of the given customers, to replace their rows in ``existing_df``.

    Existing versions keep their surrogate keys, so that loaded facts remain valid. New versions get
    keys above ``max_key``.
    """
    existing_keys_df = existing_df.selectExpr(
        *VERSION_LINEAGE_COLUMNS, "customer_sk AS stored_sk"
    )
    rebuilt_df = build_customer_dimension(customers_df, changes_df).join(
        existing_keys_df, list(VERSION_LINEAGE_COLUMNS), "left"
    )
    surrogate_key = F.coalesce("stored_sk", F.col("customer_sk") + max_key)
    return rebuilt_df.withColumn("customer_sk", surrogate_key).drop("stored_sk")


def get_versions_as_of(dimension_df: DataFrame, as_of_date: date | str) -> DataFrame:
    """Return the version of each customer that is valid on ``as_of_date``."""
    return dimension_df.filter(
        f"DATE '{as_day(as_of_date)}' BETWEEN valid_from AND valid_to"
    )


def build_product_dimension(products_df: DataFrame) -> DataFrame:
    """Return every clean product row, including extra columns. ``src_row`` identifies the latest duplicate."""
    return products_df.drop("received_at")


def get_latest_products(products_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest row for each product id."""
    df = products_df.select("product_id", "src_row", *columns)
    return keep_latest_per_key(df, "product_id", "src_row").drop("src_row")


def build_calendar_dimension(orders_df: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last order of any status. Dates span at most 584 years."""
    date_range_df = orders_df.selectExpr(
        "sequence(min(order_date), max(order_date)) AS days"
    )
    return date_range_df.selectExpr("explode(days) AS order_date").select(
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        year_month("order_date").alias("year_month"),
        F.quarter("order_date").alias("quarter"),
    )
