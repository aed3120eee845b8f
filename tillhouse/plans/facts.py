"""The sales fact table: one row per line of a completed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    AMOUNT_TYPE,
    DISCOUNT_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
)
from tillhouse.operators.joins import lookup_join, point_in_time_join
from tillhouse.operators.sieve import bloom_left_join
from tillhouse.plans.dimensions import build_calendar_dimension, get_latest_products
from tillhouse.sources.exports import EXPORT_SCHEMAS

COMPLETED_FILTER = "status = 'completed'"

# The monetary measures of a fact row. Refunds ignore the discount, and returns do not reduce the cost.
AMOUNT_FORMULAS = {
    "montant_brut": "quantity * unit_price",
    "montant_net": "quantity * unit_price * (1BD - discount_pct)",
    "montant_retourne": "qty_returned * unit_price",
    "montant_net_de_retours": "montant_net - montant_retourne",
    "cout_total": "quantity * unit_cost",
    "marge": "montant_net_de_retours - cout_total",
}
AMOUNT_COLUMNS = {
    name: f"CAST({formula} AS {AMOUNT_TYPE})"
    for name, formula in AMOUNT_FORMULAS.items()
}

FACT_TYPES = {
    "order_item_id": "string",
    "order_id": "string",
    "customer_id": "string",
    "customer_sk": "bigint",
    "segment_at_order": "string",
    "product_id": "string",
    "order_date": "date",
    "channel": "string",
    "quantity": QUANTITY_TYPE,
    "qty_returned": "bigint",
    "discount_pct": DISCOUNT_TYPE,
    "unit_price": PRICE_TYPE,
    "unit_cost": PRICE_TYPE,
    **dict.fromkeys(AMOUNT_FORMULAS, AMOUNT_TYPE),
}
FACT_COLUMNS = tuple(FACT_TYPES)
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_TYPES.items())


def with_customer_version(df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add the customer's surrogate key and segment as of the order date, or nulls if unmatched."""
    versions_df = dimension_df.selectExpr(
        "customer_id",
        "customer_sk",
        "segment AS segment_at_order",
        "valid_from",
        "valid_to",
    )
    return point_in_time_join(df, versions_df, "customer_id", "order_date")


def with_category(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the ``category`` from each product's latest row, for the category reports."""
    return lookup_join(
        fact_df, get_latest_products(products_df, "category"), "product_id"
    )


def build_order_headers(
    orders_df: DataFrame, dimension_df: DataFrame | None = None
) -> DataFrame:
    """Return the header columns of completed orders, with the customer version if ``dimension_df`` is given.

    Versions are resolved here, once per order, before the join to order lines fans out the rows.
    """
    headers_df = orders_df.filter(COMPLETED_FILTER).select(
        "order_id", "customer_id", "order_date", "channel"
    )
    return (
        headers_df
        if dimension_df is None
        else with_customer_version(headers_df, dimension_df)
    )


def get_first_order_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest ``order_date`` and its ``channel`` for each combination of ``keys``."""
    first_order = F.min(F.struct("order_date", "channel")).alias("ordered")
    return df.groupBy(*keys).agg(first_order).select(*keys, "ordered.*")


def get_product_costs(products_df: DataFrame) -> DataFrame:
    """Return the cost of each product row. A missing cost defaults to 0 and is flagged as ``cost_unknown``."""
    return products_df.selectExpr(
        "product_id",
        f"coalesce(unit_cost, CAST(0 AS {PRICE_TYPE})) AS unit_cost",
        "unit_cost IS NULL AS cost_unknown",
    )


def sold_lines(
    order_items_df: DataFrame, headers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Join order lines to their headers and product costs. Duplicate orders and products fan out rows.

    Headers are joined first, because a load of a few days has already filtered them.
    """
    lines_df = order_items_df.select(
        *EXPORT_SCHEMAS["order_items"].required, "price_filled"
    )
    return lookup_join(
        lookup_join(lines_df, headers_df, "order_id", "inner"),
        get_product_costs(products_df),
        "product_id",
        "inner",
    )


def compute_returned_units(
    claimed_qty: Column | str, ordered_qty: Column | str = "quantity"
) -> Column:
    """Compute the units returned: the claimed total, truncated to an integer and capped at the ordered quantity.

    There is no lower bound, and a null claimed quantity counts as 0.
    """
    claimed_qty, ordered_qty = (
        F.col(c) if isinstance(c, str) else c for c in (claimed_qty, ordered_qty)
    )
    return F.least(
        F.coalesce(claimed_qty.cast("bigint"), F.lit(0)), ordered_qty.cast("bigint")
    )


def sum_claimed_qty_per_line(returns_df: DataFrame) -> DataFrame:
    """Sum the returned quantity per order line as ``qty_claimed``, regardless of return date."""
    return returns_df.groupBy("order_item_id").agg(
        F.sum("qty_returned").alias("qty_claimed")
    )


def with_claimed_qty(lines_df: DataFrame, returns_df: DataFrame | None) -> DataFrame:
    """Add ``qty_claimed`` to order lines, which may contain duplicates. Pass ``None`` if there are no returns."""
    if returns_df is None:
        return lines_df.withColumn("qty_claimed", F.lit(0))
    return lookup_join(lines_df, sum_claimed_qty_per_line(returns_df), "order_item_id")


def with_amounts(lines_df: DataFrame) -> DataFrame:
    """Add returned units and the six exact amounts to sold lines that already have ``qty_claimed``."""
    amount_exprs = [f"{formula} AS {name}" for name, formula in AMOUNT_COLUMNS.items()]
    return lines_df.withColumn(
        "qty_returned", compute_returned_units("qty_claimed")
    ).selectExpr("*", *amount_exprs)


def build_sales_fact(
    order_items_df: DataFrame,
    headers_df: DataFrame,
    products_df: DataFrame,
    returns_df: DataFrame | None = None,
) -> DataFrame:
    """Build the fact rows for the given order headers, which must include their customer versions.

    Returns, which match few lines, are joined first. Headers double the row width and are joined
    last, so that both shuffles of the lines move narrow rows.
    """
    lines_df = order_items_df.select(*EXPORT_SCHEMAS["order_items"].required)
    if returns_df is None:
        with_claims_df = with_claimed_qty(lines_df, None)
    else:
        with_claims_df = bloom_left_join(
            lines_df, sum_claimed_qty_per_line(returns_df), "order_item_id"
        )
    capped_df = with_claims_df.withColumn(
        "qty_claimed", compute_returned_units("qty_claimed")
    )
    with_costs_df = lookup_join(
        capped_df, get_product_costs(products_df), "product_id", "inner"
    )
    return with_amounts(
        lookup_join(with_costs_df, headers_df, "order_id", "inner")
    ).select(*FACT_COLUMNS)


def summarize_order_activity(orders_df: DataFrame) -> DataFrame:
    """Count order rows per calendar day and flag the days on which the daily run has data to load."""
    daily_counts_df = orders_df.groupBy("order_date").agg(
        F.count("*").alias("rows"), F.count_if(F.expr(COMPLETED_FILTER)).alias("done")
    )
    return (
        build_calendar_dimension(daily_counts_df)
        .join(daily_counts_df, "order_date", "left")
        .selectExpr(
            "order_date AS ds",
            "coalesce(rows, 0) AS order_rows",
            "coalesce(done, 0) AS completed_rows",
            "completed_rows > 0 AS has_new_data",
        )
    )
