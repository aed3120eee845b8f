"""Approximate reports built on mergeable sketches, which keep shuffle size constant as the data grows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month, year_quarter
from tillhouse.functions.numbers import safe_divide
from tillhouse.plans.kpis import build_measure_aggregates
from tillhouse.reports.sales import BASKET_KEYS

# 2**14 registers give a standard error under 1% and near-exact results at low cardinality.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Keeps the error of a frequent-item count under 0.1% of all rows.
_MAX_TRACKED_KEYS = 4096


def _build_hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_PRECISION)


def estimate_average_basket(fact_df: DataFrame) -> DataFrame:
    """Estimate the average basket value by month and segment, using a HyperLogLog order count."""
    totals_df = fact_df.groupBy(
        year_month("order_date").alias("year_month"), "segment_at_order"
    ).agg(
        F.sum("montant_net_de_retours").alias("ca_net_total"),
        F.hll_sketch_estimate(_build_hll_sketch("order_id")).alias("nb_commandes"),
    )
    return totals_df.withColumn(
        "panier_moyen", safe_divide("ca_net_total", "nb_commandes")
    )


def build_monthly_buyer_sketches(fact_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month, to be stored and rolled up."""
    customer_sales_df = fact_df.filter("customer_id IS NOT NULL")
    return customer_sales_df.groupBy(
        "category", F.trunc("order_date", "month").alias("month")
    ).agg(
        F.count("*").alias("fact_rows"),
        _build_hll_sketch("customer_id").alias("buyers"),
    )


def roll_up_buyer_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per category by month, quarter, year and all time."""
    period_labels = F.array(
        year_month("month"),
        year_quarter("month"),
        F.year("month").cast("string"),
        F.lit("all"),
    )
    return (
        sketches_df.withColumn("period_label", F.explode(period_labels))
        .groupBy("category", "period_label")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
        )
    )


def estimate_basket_quantiles(
    fact_df: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate basket value percentiles per segment, to show the spread that the average hides."""
    baskets_df = fact_df.groupBy(*BASKET_KEYS).agg(*build_measure_aggregates("ca_net"))
    quantile_values = F.percentile_approx(
        F.col("ca_net").cast("double"),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    segment_stats_df = baskets_df.groupBy("segment_at_order").agg(
        F.count("*").alias("basket_count"), quantile_values.alias("values")
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("quantile_pct", "basket_value")
    return segment_stats_df.select(
        "segment_at_order", "basket_count", exploded_quantiles
    ).select("segment_at_order", "quantile_pct", "basket_count", "basket_value")


def find_heavy_hitters(
    df: DataFrame, key_column: str, min_share: float = 0.01
) -> DataFrame:
    """Find keys that account for roughly ``min_share`` of the rows or more, in one pass without shuffling by key.

    The threshold is 75% of ``min_share``, so that estimation error does not exclude a qualifying key.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(_MAX_TRACKED_KEYS, 30 * top_k)
    top_k_df = df.filter(f"{key_column} IS NOT NULL").selectExpr(
        f"approx_top_k({key_column}, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS source_rows",
    )
    candidates_df = top_k_df.selectExpr(
        "inline(top) AS (business_key, estimated_rows)", "source_rows"
    )
    return candidates_df.filter(
        F.col("estimated_rows") >= F.col("source_rows") * threshold
    )
