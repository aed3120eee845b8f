"""Test recommendations against a brute-force reference that scores every customer-product pair."""

from collections import Counter
from random import Random

from tests.support import assert_same_rows
from tests.test_incremental_cost import costing_at_most
from tillhouse.frames import create_local_df
from tillhouse.models.recommendations import recommend_products


def reference_recommendations(purchases, customer):
    buyer_counts = Counter(row[1:] for row in purchases)
    category_totals = Counter(row[2] for row in purchases)
    customer_products = {row[1:] for row in purchases if row[0] == customer}
    customer_category_counts = Counter(category for _, category in customer_products)
    scores = sorted(
        (
            -count
            * (
                customer_category_counts[category] / category_totals[category]
                + 8 / len(purchases)
            )
            / (len(customer_products) + 8),
            product,
        )
        for (product, category), count in buyer_counts.items()
        if (product, category) not in customer_products
    )
    return [
        (customer, rank, product, -score)
        for rank, (score, product) in enumerate(scores[:10], start=1)
    ]


def test_recommendations_match_reference_within_shuffle_budget(spark, empty_warehouse):
    rng = Random(5)
    products = [(f"P{n}", f"category {n % 6}") for n in range(200)]
    weights = [1 / (n + 1) for n in range(200)]
    purchases = {
        (f"C{n}", *product)
        for n in range(300)
        for product in rng.choices(products, weights, k=1 + n % 30)
    }
    purchases |= {(f"lacks {n}", *product) for n in (0, 3) for product in products[n:]}
    purchases_df = create_local_df(
        spark,
        sorted(purchases),
        "customer_id string, product_id string, category string",
    )
    with costing_at_most(empty_warehouse, shuffled=9 * len(purchases), written=0):
        actual = recommend_products(purchases_df).collect()
    assert_same_rows(
        actual,
        [
            row
            for customer in {row[0] for row in purchases}
            for row in reference_recommendations(purchases, customer)
        ],
    )
