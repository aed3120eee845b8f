"""Product reports: revenue rankings, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import create_local_df
from tillhouse.functions.dates import year_quarter
from tillhouse.functions.numbers import subtract_amounts, safe_divide
from tillhouse.operators.cooccurrence import rank_cooccurring_items
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.operators.ordering import with_running_totals
from tillhouse.plans.kpis import build_measure_aggregates
from tillhouse.storage.scratch import materialize


def rank_top_products(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by net revenue for each quarter and category."""
    product_sales_df = fact_df.groupBy(
        year_quarter("order_date").alias("year_quarter"), "category", "product_id"
    ).agg(*build_measure_aggregates())
    # Spark also applies the rank limit before the shuffle, so a large category does not overload one task.
    rank_window = Window.partitionBy("year_quarter", "category").orderBy(
        F.desc("ca_net"), "product_id"
    )
    ranked_df = product_sales_df.withColumn(
        "product_rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("product_rank") <= top_n).select(
        "year_quarter",
        "category",
        "product_rank",
        "product_id",
        "ca_net",
        "marge",
        "qte_vendue",
        "qte_retournee",
    )


def compute_abc_classes(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Classify products by cumulative revenue share: A for the first 80%, B for the next 15%, C for the rest."""
    product_sales_df = fact_df.groupBy("product_id").agg(
        *build_measure_aggregates("ca_net")
    )
    catalogue_df = (
        products_df.select("product_id")
        .dropna()
        .distinct()
        .join(product_sales_df, "product_id", "left")
        .selectExpr(
            "product_id",
            "ca_net IS NULL AS unsold",
            "coalesce(ca_net, 0) AS ca_net",
            "greatest(ca_net, 0) AS earned",
            "1 AS one",
        )
    )
    ranked_df = with_running_totals(
        catalogue_df,
        [F.desc("ca_net"), "product_id"],
        {"place": "one", "so_far": "earned"},
    )
    preceding_revenue = subtract_amounts("so_far", "earned").cast("decimal(35,11)")
    total_revenue = F.col("so_far_overall").cast("decimal(35,11)")
    has_revenue = F.col("ca_net") > 0
    abc_class = (
        F.when(F.col("unsold"), "unsold")
        .when(~has_revenue, "no_revenue")
        .when(preceding_revenue * 5 < total_revenue * 4, "A")
        .when(preceding_revenue * 20 < total_revenue * 19, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "ca_net",
        F.when(has_revenue, F.col("place")).alias("revenue_rank"),
        F.when(has_revenue, safe_divide("so_far", "so_far_overall")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def _get_basket_items(fact_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct order (``basket``) and product (``item``) pairs, and the number of orders."""
    basket_items_df = materialize(
        fact_df.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    return basket_items_df, basket_items_df.select("basket").distinct().count()


def find_co_purchased_products(
    fact_df: DataFrame, top_n: int = 5, min_shared_orders: int = 2
) -> DataFrame:
    """Find the ``top_n`` products most often ordered with each product, with confidence and lift."""
    basket_items_df, order_count = _get_basket_items(fact_df)
    item_counts_df = basket_items_df.groupBy("item").agg(F.count("*").alias("orders"))
    pairs_df = lookup_join(
        rank_cooccurring_items(basket_items_df, top_n, min_shared_orders),
        item_counts_df,
        "item",
        "inner",
    )
    return lookup_join(
        pairs_df,
        item_counts_df.toDF("companion", "companion_orders"),
        "companion",
        "inner",
    ).selectExpr(
        "item AS product_id",
        "rank AS companion_rank",
        "companion AS companion_id",
        "shared AS shared_orders",
        "shared / orders AS confidence",
        f"confidence * {order_count} / companion_orders AS lift",
    )


def find_frequent_itemsets(
    fact_df: DataFrame, min_orders: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Find sets of two or more products in at least ``min_orders`` orders and ``1 / support_denominator`` of all orders.

    Infrequent products are pruned before baskets are collected. The number of remaining products is at most
    ``support_denominator`` times the mean basket size, which bounds every basket regardless of order size.
    """
    basket_items_df, order_count = _get_basket_items(fact_df)
    min_support_count = max(min_orders, -(-order_count // support_denominator))
    frequent_items_df = (
        basket_items_df.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support_count)
    )
    grouped_df = (
        semi_join(basket_items_df, frequent_items_df, "item")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    baskets_df = materialize(grouped_df.filter(F.size("items") > 1).select("items"))
    basket_count = baskets_df.count()
    if basket_count < min_support_count:
        itemsets_df = create_local_df(
            fact_df.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        # FP-growth rounds minSupport * basket_count up; subtracting 0.5 makes that exactly `min_support_count`.
        num_partitions = fact_df.sparkSession.sparkContext.defaultParallelism
        fp_growth = FPGrowth(
            minSupport=(min_support_count - 0.5) / basket_count,
            numPartitions=num_partitions,
        )
        itemsets_df = fp_growth.fit(baskets_df).freqItemsets
    return itemsets_df.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), "|").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        safe_divide("freq", F.lit(order_count)).alias("support"),
    )
