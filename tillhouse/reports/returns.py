"""Reports on return volume and timing. Returns with no matching order line in the input are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.operators.distribution import compute_delay_distribution
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.facts import compute_returned_units
from tillhouse.plans.kpis import build_measure_aggregates


def summarize_returns_per_line(
    order_items_df: DataFrame, returns_df: DataFrame
) -> DataFrame:
    """Aggregate returns per returned order line and flag claims that exceed the ordered quantity."""
    return_totals_df = returns_df.groupBy("order_item_id").agg(
        F.count("*").alias("return_count"),
        F.sum("qty_returned").alias("qty_claimed"),
        F.min("return_date").alias("first_return_date"),
        F.max("return_date").alias("last_return_date"),
    )
    return order_items_df.join(return_totals_df, "order_item_id").select(
        "order_item_id",
        "quantity",
        "return_count",
        "qty_claimed",
        compute_returned_units("qty_claimed").alias("qty_returned"),
        F.expr("qty_claimed > quantity AS over_returned"),
        "first_return_date",
        "last_return_date",
    )


def compute_return_delays(fact_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Compute the distribution of days from order to return by category.

    This shows how far back returns can restate dates that are already loaded.
    """
    order_lines_df = fact_df.groupBy("order_item_id", "category").agg(
        F.min("order_date").alias("order_date")
    )
    matched_returns_df = lookup_join(
        returns_df.select("order_item_id", "return_date"),
        order_lines_df,
        "order_item_id",
        "inner",
    )
    delay_days = F.datediff("return_date", "order_date")
    delays_df = compute_delay_distribution(
        matched_returns_df, "category", delay_days, {"median_days": 50, "p95_days": 95}
    )
    return delays_df.withColumnsRenamed(
        {"row_count": "return_count", "early_rows": "early_returns"}
    )


def allocate_refunds_by_return_month(
    fact_df: DataFrame, returns_df: DataFrame
) -> DataFrame:
    """Break down the refunds booked in each order month by return month.

    Each return month is allocated the increase in the line's capped running total, so the
    allocations reconcile with the fact table.
    """
    monthly_returns_df = returns_df.groupBy(
        "order_item_id", year_month("return_date").alias("return_month")
    ).agg(F.sum("qty_returned").alias("claimed"))
    running_total = F.sum("claimed").over(
        Window.partitionBy("order_item_id").orderBy("return_month")
    )
    joined_df = lookup_join(
        fact_df,
        monthly_returns_df.withColumn("so_far", running_total),
        "order_item_id",
        "inner",
    )
    allocated_units = compute_returned_units("so_far") - compute_returned_units(
        F.col("so_far") - F.col("claimed")
    )
    return (
        joined_df.withColumn("units", allocated_units)
        .groupBy(year_month("order_date").alias("order_month"), "return_month")
        .agg(
            F.expr("sum(units) AS qte_retournee"),
            F.expr("sum(units * unit_price) AS montant_retourne"),
        )
    )


def compute_excess_refunds(fact_df: DataFrame) -> DataFrame:
    """Compute the monthly amount by which booked refunds exceed what customers paid.

    The fact table values refunds at the pre-discount unit price. ``ca_net_at_paid_price`` is the
    net revenue if refunds were valued at the discounted price instead.
    """
    excess_expr = (
        f"CAST(CAST(montant_retourne AS decimal(29,4)) * discount_pct AS {AMOUNT_TYPE})"
    )
    return (
        fact_df.withColumn("excess", F.expr(excess_expr))
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(
            F.expr("count_if(excess <> 0) AS affected_rows"),
            F.expr("sum(montant_retourne) AS montant_retourne"),
            F.expr("sum(excess) AS refund_excess"),
            *build_measure_aggregates("ca_net"),
            F.expr("sum(montant_net_de_retours + excess) AS ca_net_at_paid_price"),
        )
    )
