"""Star schema tables and KPIs, computed directly from a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.plans import dimensions, facts, kpis
from tillhouse.plans.star import StarSchema


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of completed orders with their customer version, returns, revenue, cost and margin."""
    return cast_decimals_to_double(StarSchema.from_parquet(spark, folder).fact)


def kpi_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue net of returns, with margin rate and month-over-month change."""
    return cast_decimals_to_double(
        kpis.compute_monthly_revenue(
            kpis.compute_monthly_sales(StarSchema.from_parquet(spark, folder).sales)
        )
    )


def kpi_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return rate (units returned / units sold) by product category, in descending order."""
    star = StarSchema.from_parquet(spark, folder)
    return cast_decimals_to_double(
        kpis.compute_return_rate(star.sales, star.dim_product)
    )


def kpi_average_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Return average net revenue per order by customer segment at order time, in descending order."""
    return cast_decimals_to_double(
        kpis.compute_average_basket(
            StarSchema.from_parquet(spark, folder).segmented_sales
        )
    )


def days_with_new_data(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each calendar day has completed orders for the daily run to load."""
    return facts.summarize_order_activity(
        StarSchema.from_parquet(spark, folder).clean("orders")
    )


def customer_snapshot(
    spark: SparkSession, folder: str, day: str = "2024-12-31"
) -> DataFrame:
    """Return a point-in-time snapshot of the customer dimension as of ``day``."""
    return dimensions.get_versions_as_of(
        StarSchema.from_parquet(spark, folder).dim_customer, day
    ).select(
        "customer_sk",
        "customer_id",
        "full_name",
        "country",
        "segment",
        "valid_from",
        "valid_to",
        "is_current",
    )
