"""Named report entry points. Each takes a warehouse root, or a folder of Parquet exports to clean first.

Reports on raw values read the extracted text, which a warehouse contains if it was curated from CSV.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import union_all
from tillhouse.functions.dates import days_in_months, build_date_filter
from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.periods import YEAR_END
from tillhouse.reports import (
    customers,
    data_quality,
    estimates,
    products,
    raw_values,
    returns,
    sales,
)
from tillhouse.sources.exports import SOURCES
from tillhouse.warehouse.star import open_star_schema, get_results_warehouse


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Map raw spellings of names and labels to their normalized values."""
    return raw_values.profile_labels(open_star_schema(spark, folder).exports)


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Report which raw quantities, prices, costs and discounts parse as numbers and which do not."""
    return cast_decimals_to_double(
        raw_values.profile_numbers(open_star_schema(spark, folder).exports)
    )


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Map raw date strings to parsed dates and identify the invalid ones."""
    return raw_values.profile_dates(open_star_schema(spark, folder).exports)


def recover_free_form_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose date has a month name, a two-digit year or no separators, with the recovered date."""
    return raw_values.find_recoverable_dates(open_star_schema(spark, folder).exports)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys, distinguishing resent records from conflicting versions."""
    return raw_values.find_duplicate_business_keys(
        open_star_schema(spark, folder).exports
    )


def delivery_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag in days from event date to data delivery for segment changes, orders and returns."""
    return raw_values.compute_delivery_lags(open_star_schema(spark, folder).exports)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows rejected by each of the thirteen validation rules, alongside total and valid row counts."""
    star = open_star_schema(spark, folder)
    return data_quality.summarize_rejects(
        {source: star.checked(source) for source in SOURCES}
    )


def silent_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that pass validation but are dropped or left unmatched in the warehouse."""
    star = open_star_schema(spark, folder)
    return data_quality.find_silent_drops(
        *map(star.clean, ("customers", "customer_changes", "orders", "order_items"))
    )


def reject_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each orphan order line and return to the rejected product or line that caused it."""
    star = open_star_schema(spark, folder)
    return data_quality.trace_reject_root_causes(
        *map(star.checked, ("products", "order_items", "returns"))
    )


def gate_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fact rows that fail the quality gate, with the cause of each failure."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(
        data_quality.gate_violations(star.segmented_sales, star.checked("customers"))
    )


def customer_history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size of the customer dimension and counts of its anomalous versions."""
    return data_quality.check_customer_history(
        open_star_schema(spark, folder).dim_customer
    )


def line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize raw order lines by load outcome, including double-counted revenue."""
    star = open_star_schema(spark, folder)
    reconciliation_df = data_quality.reconcile_order_lines(
        star.checked("order_items"), star.clean("orders"), star.dim_product
    )
    return cast_decimals_to_double(reconciliation_df)


def imputation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue from rows with imputed prices and margin from rows with unknown costs."""
    return cast_decimals_to_double(
        data_quality.compute_imputation_impact(
            open_star_schema(spark, folder).flagged_sales
        )
    )


def implausible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue from rows that pass cleaning but have anomalous prices, discounts or quantities."""
    return cast_decimals_to_double(
        data_quality.implausible_sales(open_star_schema(spark, folder).flagged_sales)
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, margin and orders by quarter, category, channel and segment, with all subtotals."""
    return cast_decimals_to_double(
        sales.build_sales_cube(open_star_schema(spark, folder).segmented_sales)
    )


def country_quarter_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, buyers and orders by country and quarter, with year-over-year growth."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(
        sales.country_quarter_sales(star.sales, star.effective_versions)
    )


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report gap-filled daily revenue with a seven-day moving average, year-to-date total and prior-year value."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(sales.compute_daily_trend(star.sales, star.dim_date))


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the basket size, discount, refund, net revenue and margin of each order."""
    return cast_decimals_to_double(
        sales.build_order_baskets(open_star_schema(spark, folder).segmented_sales)
    )


def discount_band_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Report margin rate and return rate by channel and discount band."""
    return cast_decimals_to_double(
        sales.compute_discount_band_margins(open_star_schema(spark, folder).sales)
    )


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by net revenue for each category and quarter."""
    return cast_decimals_to_double(
        products.rank_top_products(open_star_schema(spark, folder).sales)
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by net revenue and assign ABC classes by cumulative share."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(
        products.compute_abc_classes(star.sales, star.dim_product)
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five products most often ordered with each product, with confidence and lift."""
    return products.find_co_purchased_products(
        open_star_schema(spark, folder).purchases
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all sets of two or more products that are frequently ordered together."""
    return products.find_frequent_itemsets(open_star_schema(spark, folder).purchases)


def returns_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize returns per order line, flagging lines with more units returned than ordered."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(
        returns.summarize_returns_per_line(
            star.clean("order_items"), star.valid_returns
        )
    )


def return_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay between order and return by category."""
    star = open_star_schema(spark, folder)
    return returns.compute_return_delays(star.purchases, star.valid_returns)


def refunds_by_return_month(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the refunds of each order month by return month."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(
        returns.allocate_refunds_by_return_month(star.sold_lines, star.valid_returns)
    )


def refund_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly revenue lost because refunds ignore line discounts."""
    return cast_decimals_to_double(
        returns.compute_excess_refunds(open_star_schema(spark, folder).sales)
    )


def customer_rfm(spark: SparkSession, folder: str, as_of: str = YEAR_END) -> DataFrame:
    """Score each customer with purchases by recency, frequency and monetary value (net spend)."""
    star = open_star_schema(spark, folder)
    summary_df = customers.summarize_purchases(
        star.sales, star.clean("customers"), as_of
    )
    return cast_decimals_to_double(customers.compute_rfm_scores(summary_df))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report buyer count, retention rate and net revenue by signup cohort and months since signup."""
    star = open_star_schema(spark, folder)
    return cast_decimals_to_double(
        customers.compute_cohort_retention(star.sales, star.clean("customers"))
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts of the same person by transitive matches on email or identity attributes."""
    return customers.resolve_customer_identities(
        open_star_schema(spark, folder).clean("customers")
    )


def approx_average_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the average basket value by month and segment, using approximate order counts."""
    return cast_decimals_to_double(
        estimates.estimate_average_basket(
            open_star_schema(spark, folder).segmented_sales
        )
    )


def approx_buyers_rollup(
    spark: SparkSession, folder: str, refresh: Collection[str] | None = None
) -> DataFrame:
    """Estimate distinct buyers per category and period from stored monthly sketches.

    The sketches are stored in the ``buyer_sketches`` table of the warehouse from ``get_results_warehouse``.
    Once the table exists, ``refresh`` limits which months are recomputed, e.g. ``["2024-07"]``.
    An empty collection reads no sales, while ``None`` rebuilds every month.
    """
    sketch_table = get_results_warehouse(spark, folder).table("buyer_sketches")
    if refresh is None or not sketch_table.exists():
        sketch_table.replace(
            estimates.build_monthly_buyer_sketches(
                open_star_schema(spark, folder).sold_lines
            )
        )
    elif refresh_dates := days_in_months(refresh):
        refreshed_df = estimates.build_monthly_buyer_sketches(
            open_star_schema(spark, folder).sold_lines.filter(
                build_date_filter("order_date", refresh_dates)
            )
        )
        sketch_table.replace(
            sketch_table.read()
            .filter(~build_date_filter("month", refresh_dates))
            .unionByName(refreshed_df)
        )
    return estimates.roll_up_buyer_sketches(sketch_table.read())


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate basket value quantiles for each segment."""
    return estimates.estimate_basket_quantiles(
        open_star_schema(spark, folder).segmented_sales
    )


def approx_dominant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products and customers that account for roughly 1% or more of raw lines and orders, respectively."""
    exports = open_star_schema(spark, folder).exports
    return union_all(
        estimates.find_heavy_hitters(exports[source], key_column).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source, key_column in (
            ("order_items", "product_id"),
            ("orders", "customer_id"),
        )
    )
