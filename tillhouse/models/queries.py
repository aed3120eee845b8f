"""Entry points that train and apply the models on a warehouse root or a folder of Parquet exports.

Each model trains only on historical data or its training split, and returns actuals alongside predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_day
from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.models import catalogue, demand, recommendations, return_risk
from tillhouse.operators.joins import semi_join
from tillhouse.periods import LAST_QUARTER_START, YEAR_END
from tillhouse.reports.customers import summarize_purchases
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.star import open_star_schema, get_results_warehouse


def return_risk_model(
    spark: SparkSession,
    folder: str,
    scored_from: date | str = "2025-01-01",
    model_path: str | None = None,
    *,
    train: bool = True,
) -> DataFrame:
    """Predict the return probability of lines ordered on or after ``scored_from``, training on earlier ones.

    The model is saved under ``model_path``, by default ``models/return_risk`` in the folder's results
    warehouse (see ``get_results_warehouse``). With ``train=False``, training is skipped and the latest
    model saved there is used.
    """
    path = (
        model_path or f"{get_results_warehouse(spark, folder).root}/models/return_risk"
    )
    examples = return_risk.build_line_examples(
        open_star_schema(spark, folder).first_sales
    )
    is_before_cutoff = F.col("order_date") < as_day(scored_from)
    if train:
        examples = materialize(examples)
        return_risk.train(examples.filter(is_before_cutoff), path)
    return return_risk.score(examples.filter(~is_before_cutoff), path)


def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every product, training on the names and descriptions of categorised ones."""
    return catalogue.suggest_categories(open_star_schema(spark, folder).dim_product)


def unit_cost_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's unit cost, which the fact table treats as zero when missing."""
    return cast_decimals_to_double(
        catalogue.estimate_costs(open_star_schema(spark, folder).dim_product)
    )


def product_recommendations(
    spark: SparkSession, folder: str, before: str = LAST_QUARTER_START
) -> DataFrame:
    """Recommend ten unpurchased products per known customer, using orders earlier than the ``before`` date."""
    purchases = _get_known_customer_purchases(spark, folder)
    return recommendations.recommend_products(
        purchases.filter(F.col("order_date") < as_day(before))
    )


def demand_forecast(
    spark: SparkSession, folder: str, first: str = "2025-06-01", last: str = YEAR_END
) -> DataFrame:
    """Return forecast and actual units per category and day, from ``first`` to ``last``."""
    return cast_decimals_to_double(
        demand.forecast_daily_units(
            open_star_schema(spark, folder).sold_lines, first, last
        )
    )


def _get_known_customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    star = open_star_schema(spark, folder)
    return semi_join(star.purchases, star.clean("customers"), "customer_id")
