"""The monthly sales mart and the three business KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.numbers import subtract_amounts, rounded_ratio

# Maps each additive measure of the mart to the fact column it sums.
MEASURES = {
    "ca_net": "montant_net_de_retours",
    "marge": "marge",
    "qte_vendue": "quantity",
    "qte_retournee": "qty_returned",
}


def build_measure_aggregates(*measures: str) -> list[Column]:
    """Build sum expressions over the fact table for the given measures, defaulting to all four."""
    return [F.expr(f"sum({MEASURES[name]}) AS {name}") for name in measures or MEASURES]


def compute_monthly_sales(
    fact_df: DataFrame, calendar_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate to one row per month with sales, excluding dates outside ``calendar_df`` if it is given."""
    daily_df = fact_df.groupBy("order_date").agg(*build_measure_aggregates())
    if calendar_df is None:
        daily_df = daily_df.withColumn("year_month", year_month("order_date"))
    else:
        daily_df = daily_df.join(
            calendar_df.select("order_date", "year_month"), "order_date"
        )
    return daily_df.groupBy("year_month").agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def compute_monthly_revenue(mart_df: DataFrame) -> DataFrame:
    """Compute monthly net revenue, margin rate and revenue change from the previous month with sales."""
    # The mart has one row per month, so a single window partition is enough.
    monthly_df = mart_df.withColumn(
        "previous", F.lag("ca_net").over(Window.orderBy("year_month"))
    )
    return (
        monthly_df.withColumn("change", subtract_amounts("ca_net", "previous"))
        .select(
            "year_month",
            F.round("ca_net", 2).alias("ca_net"),
            F.round("marge", 2).alias("marge"),
            rounded_ratio("marge", "ca_net", 1, factor=100).alias("taux_marge_pct"),
            rounded_ratio("change", "previous", 1, factor=100).alias("variation_pct"),
        )
        .orderBy("year_month")
    )


def compute_return_rate(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute the return rate (units returned / units sold) by category, in descending order.

    The fact table is pre-aggregated by product so that best-sellers do not skew the join.
    """
    unit_measures = ("qte_vendue", "qte_retournee")
    product_totals_df = fact_df.groupBy("product_id").agg(
        *build_measure_aggregates(*unit_measures)
    )
    product_counts_df = products_df.groupBy("product_id", "category").agg(
        F.count("*").alias("rows")
    )
    category_totals_df = (
        product_totals_df.join(product_counts_df, "product_id")
        .groupBy("category")
        .agg(
            F.expr("sum(qte_vendue * CAST(rows AS decimal(15,0))) AS qte_vendue"),
            F.expr("sum(qte_retournee * rows) AS qte_retournee"),
        )
    )
    return_rate = rounded_ratio("qte_retournee", "qte_vendue", 2, factor=100)
    return category_totals_df.withColumn("taux_retour_pct", return_rate).orderBy(
        F.desc("taux_retour_pct"), "category"
    )


def compute_average_basket(fact_df: DataFrame) -> DataFrame:
    """Compute average net revenue per order by customer segment at order time, in descending order."""
    segment_totals_df = fact_df.groupBy("segment_at_order").agg(
        F.count_distinct("order_id").alias("nb_commandes"),
        *build_measure_aggregates("ca_net"),
    )
    return segment_totals_df.select(
        "segment_at_order",
        "nb_commandes",
        F.round("ca_net", 2).alias("ca_net_total"),
        rounded_ratio("ca_net", "nb_commandes", 2).alias("panier_moyen"),
    ).orderBy(F.desc("panier_moyen"), "segment_at_order")
