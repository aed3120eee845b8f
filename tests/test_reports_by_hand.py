"""Test the reports against hand-calculated results for the small shop dataset."""

from datetime import date

import pytest

from tests import shop
from tests.shop import AUGUST_DAY, FIRST_DAY, LAST_DAY
from tests.support import collect_sorted_rows
from tillhouse.reports import queries
from tillhouse.reports.raw_values import profile_sources
from tillhouse.storage.scratch import scratch_scope

# Extra synthetic rows: two duplicate accounts for C1, five identical orders a year earlier, and an invalid sale.
EXTRA_CSV_LINES = {
    "customers": [
        "C5,other name, JP@example.com,france,pro,01/01/2024",
        "C6,OTHER name,,france,pro,01/01/2024",
    ],
    "orders": [
        *(f"B{n},C2,2023-08-01,completed,web" for n in range(5)),
        "O8,C3,2024-10-01,completed,web",
    ],
    "order_items": [
        *(f"B{n}{item},B{n},{item},1,,0" for n in range(5) for item in ("P1", "P2")),
        "I20,O8,P1,1,-5,0",
    ],
}
EXPECTED_WITH_EXTRA_LINES = {
    "country_quarter_sales": (
        "NOT country <=> 'France'",
        [
            ("Belgique", 2023, 3, 1, 5, 150.0, None),
            ("Belgique", 2024, 3, 1, 1, 40.0, -11000 / 150),
            (None, 2024, 4, 1, 1, -5.0, None),
        ],
    ),
    "customer_identity_groups": (
        "true",
        [
            ("C1", "C1", 3),
            ("C2", "C2", 1),
            ("C4", "C4", 1),
            ("C5", "C1", 3),
            ("C6", "C1", 3),
        ],
    ),
    "frequent_product_sets": ("true", [("P1|P2", 2, 6, 0.6)]),
    "gate_violations": (
        "true",
        [
            (
                "customer_sk nul",
                "customer_rejected",
                "I20",
                "O8",
                "C3",
                shop.OCTOBER_DAY,
                -5.0,
            ),
            (
                "montant_net_de_retours negatif",
                "negative_before_returns",
                "I20",
                "O8",
                "C3",
                shop.OCTOBER_DAY,
                -5.0,
            ),
        ],
    ),
    "implausible_sales": (
        "true",
        [
            ("2024-10", "price_not_positive", 1, -5.0, -11.0),
            ("2024-10", "sold_below_cost", 1, -5.0, -11.0),
        ],
    ),
    "products_bought_together": (
        "true",
        [("P1", 1, "P2", 6, 0.75, 1.25), ("P2", 1, "P1", 6, 1.0, 1.25)],
    ),
}


def test_source_profile_counts_missing_values_distinct_values_and_characters(spark):
    profile_df = (
        profile_sources(shop.exports(spark))
        .filter("source = 'products'")
        .drop("source")
    )
    assert collect_sorted_rows(profile_df) == [
        ("category", 4, 1, 2, 32),
        ("list_price", 4, 1, 3, 7),
        ("product_id", 4, 0, 4, 8),
        ("unit_cost", 4, 0, 4, 8),
    ]


def test_buyer_summaries_are_persisted_and_only_requested_months_are_refreshed(
    spark, loaded
):
    def count_garden_buyers(refresh_months):
        with scratch_scope(spark):
            rollup_df = queries.approx_buyers_rollup(spark, loaded.root, refresh_months)
            return (
                rollup_df.filter("category = 'Jardin' AND period_label = 'all'")
                .first()
                .buyers
            )

    assert count_garden_buyers(None) == 2
    loaded.fct_sales.clear()
    assert count_garden_buyers([]) == 2
    assert count_garden_buyers(["2024-08"]) == 1
