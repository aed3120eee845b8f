"""Imputation of missing categories and unit costs in the product catalogue.

Each product is assigned to a split: ``train``, ``test`` (every fifth source row, held out for
evaluation) or ``unlabelled``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.validation import keep_latest_per_key
from tillhouse.plans.cleaning import DEFAULT_CATEGORY
from tillhouse.storage.scratch import materialize

# Feature selection threshold: a token's G statistic divided by the number of categories it occurs in.
_MIN_EVIDENCE = 3.0
# Smoothing pseudo-count, in products, that shrinks each token's category distribution towards the prior.
_SMOOTHING = 1.0


def _get_latest_with_split(
    products: DataFrame, columns: list[str], is_unlabelled: Column
) -> DataFrame:
    latest = keep_latest_per_key(
        products.select("product_id", "src_row", *columns), "product_id", "src_row"
    )
    split = (
        F.when(is_unlabelled, "unlabelled")
        .when(F.col("src_row") % 5 == 0, "test")
        .otherwise("train")
    )
    return latest.withColumn("data_split", split)


def _feature_tokens_column() -> Column:
    """Build feature tokens, prefixed by source, from the distinct name and description words and the price band."""

    def tokenize(column: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.upper(F.coalesce(column, F.lit("")))), F.lit(r"\p{L}+"), 0
        )
        return F.transform(
            F.array_distinct(words), lambda word: F.concat(F.lit(f"{column}:"), word)
        )

    price_band = F.expr(
        "concat('price:', floor(2 * ln(1 + greatest(double(list_price), 0))))"
    )
    return F.concat(
        tokenize("product_name"), tokenize("description"), F.array(price_band)
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Suggest a category for every product using naive Bayes over its words and price.

    The model is a table keyed by token and category rather than a vector, so vocabulary size is
    unbounded. Tokens whose category distribution is close to the prior are dropped; otherwise noise
    from a long description would outweigh the product name.
    """
    columns = ["category", "product_name", "description", "list_price"]
    latest = _get_latest_with_split(
        products, columns, F.col("category") == DEFAULT_CATEGORY
    )
    catalogue = materialize(
        latest.select(
            "product_id",
            "data_split",
            "category",
            _feature_tokens_column().alias("clues"),
        )
    )
    train_df = catalogue.filter("data_split = 'train'")
    category_sizes = materialize(
        train_df.groupBy("category").agg(F.count("*").alias("size"))
    )
    train_count, majority_category = category_sizes.selectExpr(
        "sum(size)", "min((-size, category)).category"
    ).first()
    priors = category_sizes.select(
        "category", (F.col("size") / F.lit(train_count)).alias("prior")
    )

    token_counts = (
        train_df.select("category", F.explode("clues").alias("clue"))
        .groupBy("clue", "category")
        .count()
    )
    token_stats = materialize(lookup_join(token_counts, priors, "category", "inner"))
    # G = 2 * sum(observed * ln(observed / expected)), over the categories in which the token occurs.
    evidence_expr = (
        "2 * (sum(count * ln(count / prior)) - sum(count) * ln(sum(count))) / count(*)"
    )
    selected_tokens = (
        token_stats.groupBy("clue")
        .agg(F.expr(evidence_expr).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    token_weights = token_stats.join(selected_tokens, "clue", "left_semi").selectExpr(
        "clue",
        "category AS candidate",
        "prior",
        f"ln(1 + count / ({_SMOOTHING} * prior)) AS vote",
    )

    product_weights = lookup_join(
        catalogue.select("product_id", F.explode("clues").alias("clue")),
        token_weights,
        "clue",
        "inner",
    )
    scores = product_weights.groupBy("product_id", "candidate", "prior").agg(
        F.expr("round(sum(vote) + ln(prior), 9) AS score")
    )
    predictions = scores.groupBy("product_id").agg(
        F.expr("min((-score, candidate)).candidate AS suggestion")
    )
    return catalogue.join(predictions, "product_id", "left").select(
        "product_id",
        "data_split",
        "category",
        F.coalesce("suggestion", F.lit(majority_category)).alias("suggested_category"),
    )


def estimate_costs(products: DataFrame) -> DataFrame:
    """Estimate each priced product's cost as its price times the median cost ratio of its category.

    Categories with fewer than three known costs fall back to the catalogue-wide median.
    """
    is_cost_missing = F.expr("coalesce(unit_cost, 0) <= 0")
    latest = _get_latest_with_split(
        products, ["category", "list_price", "unit_cost"], is_cost_missing
    )
    catalogue = materialize(
        latest.filter("list_price > 0").withColumn("category", F.lower("category"))
    )
    train_df = catalogue.filter("data_split = 'train'")
    median_ratio = F.expr(
        "percentile_approx(double(unit_cost) / double(list_price), 0.5) AS cost_ratio"
    )
    global_ratio = train_df.agg(median_ratio).first()[0]
    category_ratios = (
        train_df.groupBy("category")
        .agg(median_ratio, F.count("*").alias("known"))
        .filter("known >= 3")
    )
    estimate = F.col("list_price").cast("double") * F.coalesce(
        "cost_ratio", F.lit(global_ratio)
    )
    return lookup_join(catalogue, category_ratios, "category").select(
        "product_id",
        "data_split",
        "list_price",
        "unit_cost",
        estimate.alias("estimated_cost"),
    )
