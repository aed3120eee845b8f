"""Top-N product recommendations per customer.

A product's score is the probability that it is the customer's next new purchase: their affinity for
its category times its share of that category's purchases. The ranking within a category is the same
for all customers, so the exact top N is found without scoring the whole catalogue per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.storage.scratch import materialize

# Smoothing pseudo-count, in purchases, that shrinks a customer's category affinity towards the global prior.
_GLOBAL_PRIOR_WEIGHT = 8.0
# Sentinel key for the overall ranking. It cannot collide, because no category is an empty string.
_ALL_CATEGORIES = ""


def recommend_products(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank, for each customer in ``purchases``, the ``top_n`` products that only other customers have bought.

    Assumes that a product has the same ``category`` in all its rows.
    """
    interactions = materialize(
        purchases.select("customer_id", "product_id", "category").distinct()
    )
    rankings = _rank_by_popularity(interactions)
    candidate_lists = materialize(_generate_candidates(interactions, rankings, top_n))
    candidates = candidate_lists.withColumn("place", F.explode("places")).drop("places")
    # Most customers share the same top-ranked candidates. Materialize these so the planner knows the table is small.
    candidate_products = materialize(
        semi_join(rankings.select("place", "product_id", "buyers"), candidates, "place")
    )
    score_expr = f"buyers * (own_share + try_divide({_GLOBAL_PRIOR_WEIGHT}D, {interactions.count()})) / (purchases + {_GLOBAL_PRIOR_WEIGHT}D)"
    scored = lookup_join(candidates, candidate_products, "place", "inner").selectExpr(
        "customer_id", "product_id", f"{score_expr} AS score"
    )

    # A product can come from both its category ranking and the overall one. Keep the higher score,
    # because only the category score includes the customer's affinity.
    deduplicated = (
        _select_top_n(scored, 2 * top_n)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_n(deduplicated, top_n).select(
        "customer_id", "suggestion_rank", "product_id", "score"
    )


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category and overall; ``place`` is a row number across all rankings."""
    popularity = interactions.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    entries = popularity.withColumn(
        "chart", F.explode(F.array("category", F.lit(_ALL_CATEGORIES)))
    )
    return with_row_number(entries, ["chart", F.desc("buyers"), "product_id"], "place")


def _generate_candidates(
    interactions: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` unpurchased positions (``places``) in each ranking a customer has bought from.

    Candidates are the gaps between purchased positions. A gap after k purchases ends by position k + top_n.
    """
    ranking_stats = rankings.groupBy("chart").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("buyers").alias("chart_purchases"),
    )
    entries = lookup_join(rankings, ranking_stats, "chart", "inner").selectExpr(
        "product_id",
        "place",
        "first_place",
        "last_place",
        "chart_purchases",
        f"chart = '{_ALL_CATEGORIES}' AS is_overall",
    )
    purchased = lookup_join(
        interactions.filter("customer_id IS NOT NULL"), entries, "product_id", "inner"
    ).repartition("customer_id")
    partition_clause = "PARTITION BY customer_id, first_place"
    windowed = purchased.selectExpr(
        "*",
        "count_if(is_overall) OVER (PARTITION BY customer_id) AS purchases",
        f"count(*) OVER ({partition_clause} ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS in_chart",
        f"row_number() OVER ({partition_clause} ORDER BY place) AS so_far",
        f"coalesce(lag(place) OVER ({partition_clause} ORDER BY place) + 1, first_place) AS gap_start",
    )

    def build_gap_expr(start: str, end: str, preceding_purchases: str) -> str:
        capped_end = f"least({end}, first_place + {preceding_purchases} + {top_n} - 1)"
        return f"IF({start} <= {capped_end}, sequence({start}, {capped_end}), array())"

    gap_before = build_gap_expr("gap_start", "place - 1", "so_far - 1")
    gap_after = build_gap_expr(
        "place + 1", "IF(so_far = in_chart, last_place, place)", "so_far"
    )
    own_share_expr = "IF(is_overall, 0, in_chart / chart_purchases) AS own_share"
    candidate_lists = windowed.selectExpr(
        "customer_id",
        "purchases",
        own_share_expr,
        f"concat({gap_before}, {gap_after}) AS places",
    )
    return candidate_lists.filter("size(places) > 0")


def _select_top_n(scored: DataFrame, top_n: int) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("suggestion_rank", F.row_number().over(window)).filter(
        F.col("suggestion_rank") <= top_n
    )
