"""Test the star schema's query plans and compare its output with hand-calculated results for the shop dataset."""

import re
from datetime import date

import pytest

from tests import shop
from tests.support import get_final_plan, collect_sorted_rows, session_settings
from tillhouse.plans import dimensions, facts, kpis, queries
from tillhouse.plans.star import StarSchema

BEGINNING = date(1900, 1, 1)
END = date(9999, 12, 31)


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(shop.exports(spark))


def test_scd2_change_opens_new_version_and_closes_previous(star):
    c1_attributes = (
        "C1",
        "Jean-Pierre D'Arc",
        "jp@example.com",
        "France",
        date(2023, 4, 3),
    )
    assert collect_sorted_rows(star.dim_customer, *dimensions.CUSTOMER_COLUMNS) == [
        (1, *c1_attributes, "Particulier", BEGINNING, date(2024, 7, 31), 0),
        (2, *c1_attributes, "Pro", date(2024, 8, 1), date(2024, 9, 30), 0),
        (3, *c1_attributes, "Premium", date(2024, 10, 1), END, 1),
        (
            4,
            "C2",
            "Élodie Martin",
            None,
            "Belgique",
            date(2023, 12, 25),
            "Pro",
            BEGINNING,
            END,
            1,
        ),
        (
            5,
            "C4",
            "Ana Lopez",
            None,
            "Espagne",
            date(2023, 6, 15),
            "Premium",
            BEGINNING,
            END,
            1,
        ),
    ]


def test_fact_has_customer_version_as_of_order_date_and_exact_amounts(star):
    assert collect_sorted_rows(star.fact, *shop.FACT_COLUMNS) == shop.EXPECTED_FACT_ROWS
    assert dict(star.fact.dtypes) == facts.FACT_TYPES
    assert collect_sorted_rows(star.fact, "order_item_id", *facts.AMOUNT_FORMULAS)[
        :3
    ] == [
        ("I1", 40, 36, 10, 26, 24, 2),
        ("I2", 20, 20, 0, 20, 0, 20),
        ("I3", 200, 200, 200, 0, 140, -140),
    ]


def test_monthly_revenue_compares_with_previous_month_with_sales(star):
    assert kpis.compute_monthly_revenue(
        kpis.compute_monthly_sales(star.sales)
    ).collect() == [
        ("2024-07", 46, 22, 47.8, None),
        ("2024-08", 40, -130, -325.0, -13.0),
        ("2024-10", 270, 60, 22.2, 575.0),
    ]


def test_return_rate_and_average_basket_are_sorted_descending(star):
    rates = kpis.compute_return_rate(star.sales, star.dim_product).collect()
    assert rates == [
        ("Informatique", 5, 2, 40.0),
        ("Jardin", 9, 1, 11.11),
        ("Non categorise", 1, 0, 0.0),
    ]
    baskets = kpis.compute_average_basket(star.segmented_sales).collect()
    assert baskets == [
        ("Premium", 1, 270, 270.0),
        ("Particulier", 1, 46, 46.0),
        ("Pro", 2, 40, 20.0),
    ]


@pytest.mark.parametrize(
    ("quantities", "returned", "net"),
    [(["5"], 5, -10), (["-1.5"], -1, 50), (["0.9", "0.9"], 1, 30)],
)
def test_returns_are_summed_truncated_and_refunded_without_discount(
    spark, quantities, returned, net
):
    returns = [
        f"R1{index},I4,{quantity},2024-08-09"
        for index, quantity in enumerate(quantities)
    ]
    item_df = StarSchema(shop.exports(spark, returns=returns)).sales.filter(
        "order_item_id = 'I4'"
    )
    assert collect_sorted_rows(item_df, "qty_returned", "montant_net_de_retours") == [
        (returned, net)
    ]


def test_same_day_changes_keep_both_versions_and_fact_uses_latest(spark):
    star = StarSchema(shop.exports(spark, customer_changes=["C1,2024-08-01,vip"]))
    assert collect_sorted_rows(
        star.keyed_versions, "customer_sk", "segment", "valid_from", "valid_to"
    )[1:3] == [
        (2, "Pro", date(2024, 8, 1), date(2024, 7, 31)),
        (3, "Vip", date(2024, 8, 1), date(2024, 9, 30)),
    ]
    assert collect_sorted_rows(star.fact, *shop.FACT_COLUMNS[:3])[2:4] == [
        ("I3", 3, "Vip"),
        ("I4", 5, "Pro"),
    ]


def test_duplicate_product_overrides_price_and_fans_out_order_items(spark):
    items_df = StarSchema(
        shop.exports(spark, products=["P2,Jardin,5,25"])
    ).sales.filter("order_item_id = 'I2'")
    assert collect_sorted_rows(items_df, "unit_price", "unit_cost", "category") == [
        (25, 0, "Jardin"),
        (25, 5, "Jardin"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_kpi_plan_avoids_python_udfs_uses_equi_joins_and_prunes_columns(spark, folders):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(queries.kpi_average_basket(spark, folders["sample"]))
    assert not re.search("Python|CartesianProduct|Broadcast", plan)
    read_schemas = " ".join(re.findall(r"ReadSchema: \S+", plan))
    assert read_schemas.count("discount_pct") == 1
    assert not re.search(
        "description|return_note|email|full_name|received_at", read_schemas
    )
