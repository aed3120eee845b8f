"""Sales reports by period, country, channel and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_quarter
from tillhouse.functions.numbers import subtract_amounts, safe_divide
from tillhouse.operators.joins import point_in_time_join
from tillhouse.plans.kpis import build_measure_aggregates

CUBE_DIMENSIONS = ("year_quarter", "category", "channel", "segment_at_order")
BASKET_KEYS = ("order_id", "order_date", "customer_id", "segment_at_order")

_DISCOUNT_AMOUNT_EXPR = "sum(montant_brut - montant_net) AS discount_amount"


def build_sales_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate revenue, margin and exact order counts by quarter, category, channel and segment, with subtotals.

    A distinct count inside ``cube`` would shuffle sixteen copies of every row. Nearly every order has
    a single quarter, channel and segment, so it can be counted once per category and once overall, and
    those counts are additive. Only orders with conflicting duplicates need the distinct count.
    """
    order_dimensions = [name for name in CUBE_DIMENSIONS if name != "category"]
    with_quarter_df = fact_df.withColumn("year_quarter", year_quarter("order_date"))
    order_cells_df = with_quarter_df.groupBy("order_id", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("fact_rows"), *build_measure_aggregates("ca_net", "marge")
    )
    # After this aggregation, each order has at most one row per cube cell.
    order_window = Window.partitionBy("order_id").orderBy(*order_dimensions)
    full_order_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dimension_struct = F.struct(*order_dimensions)
    flagged_df = order_cells_df.withColumns(
        {
            "is_first": F.row_number().over(order_window) == 1,
            "mixed_order": F.when(
                F.first(dimension_struct).over(full_order_window)
                != F.last(dimension_struct).over(full_order_window),
                F.col("order_id"),
            ),
        }
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("fact_rows", "ca_net", "marge")]
    preaggregated_df = flagged_df.groupBy(*CUBE_DIMENSIONS, "mixed_order").agg(
        *sum_exprs,
        F.expr("count_if(mixed_order IS NULL) AS orders_in_category"),
        F.expr("count_if(mixed_order IS NULL AND is_first) AS orders_overall"),
    )
    order_count_expr = "IF(grouping(category) = 1, sum(orders_overall), sum(orders_in_category)) + count(DISTINCT mixed_order)"
    cube_df = preaggregated_df.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.expr(order_count_expr).alias("nb_commandes"),
        *sum_exprs,
    )
    return cube_df.select(
        "grouping_level",
        *CUBE_DIMENSIONS,
        "fact_rows",
        "nb_commandes",
        "ca_net",
        "marge",
    )


def country_quarter_sales(fact_df: DataFrame, customer_dim_df: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by country and quarter, with year-over-year revenue growth."""
    orders_df = fact_df.groupBy("order_id", "customer_id", "order_date").agg(
        *build_measure_aggregates("ca_net")
    )
    country_history_df = customer_dim_df.select(
        "customer_id", "country", "valid_from", "valid_to"
    )
    quarterly_df = (
        point_in_time_join(orders_df, country_history_df, "customer_id", "order_date")
        .groupBy(
            "country",
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
        )
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count_distinct("order_id").alias("nb_commandes"),
            F.sum("ca_net").alias("ca_net"),
        )
    )
    prior_year_revenue = F.first("ca_net").over(
        Window.partitionBy("country", "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    growth_pct = 100 * safe_divide(subtract_amounts("ca_net", "earlier"), "earlier")
    return (
        quarterly_df.withColumn("earlier", prior_year_revenue)
        .withColumn("growth_pct", growth_pct)
        .drop("earlier")
    )


def compute_daily_trend(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute revenue for every calendar day.

    Includes a 7-day moving average, the year-to-date total and revenue on the same weekday a year earlier.
    """
    daily_sales_df = fact_df.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("nb_commandes"),
        *build_measure_aggregates("ca_net"),
    )
    all_days_df = (
        calendar_df.select("order_date")
        .join(daily_sales_df, "order_date", "left")
        .fillna(0)
    )
    # There is only one row per calendar day, so an unpartitioned window is safe.
    date_window = Window.orderBy("order_date")
    rolling_7d_window = date_window.rowsBetween(-6, 0)
    return all_days_df.withColumns(
        {
            "ca_net_avg_7d": safe_divide(
                F.sum("ca_net").over(rolling_7d_window),
                F.count("*").over(rolling_7d_window),
            ),
            "ca_net_ytd": F.sum("ca_net").over(
                Window.partitionBy(F.year("order_date")).orderBy("order_date")
            ),
            "ca_net_year_ago": F.lag("ca_net", 364).over(date_window),
        }
    )


def build_order_baskets(fact_df: DataFrame) -> DataFrame:
    """Aggregate one basket per order. Duplicates that conflict on date or customer produce separate baskets."""
    return fact_df.groupBy(*BASKET_KEYS).agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("count(DISTINCT product_id) AS product_count"),
        F.expr("sum(montant_brut) AS montant_brut"),
        F.expr(_DISCOUNT_AMOUNT_EXPR),
        F.expr("sum(montant_retourne) AS montant_retourne"),
        *build_measure_aggregates("ca_net", "marge"),
    )


def compute_discount_band_margins(fact_df: DataFrame) -> DataFrame:
    """Compute the margin rate and return rate by channel and discount band."""
    band_expr = """CASE WHEN discount_pct < 0 OR discount_pct > 1 THEN 'out_of_range'
                   WHEN discount_pct = 0 THEN 'none'
                   WHEN discount_pct <= 0.1 THEN 'low'
                   WHEN discount_pct <= 0.25 THEN 'medium'
                   ELSE 'high' END AS band"""
    band_totals_df = fact_df.groupBy("channel", F.expr(band_expr)).agg(
        F.expr("count(*) AS fact_rows"),
        F.expr(_DISCOUNT_AMOUNT_EXPR),
        *build_measure_aggregates(),
    )
    return band_totals_df.select(
        "channel",
        "band",
        "fact_rows",
        "discount_amount",
        "ca_net",
        (100 * safe_divide("marge", "ca_net")).alias("taux_marge_pct"),
        (100 * safe_divide("qte_retournee", "qte_vendue")).alias("taux_retour_pct"),
    )
