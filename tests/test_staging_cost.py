"""Test the shuffle and write cost of staging a full export of orders or returns."""

import pytest

from tests.test_incremental_cost import (
    SOURCE_ROW_COUNTS,
    SALES,
    costing_at_most,
    generate_random_id_exports,
)
from tillhouse.warehouse import curation


def test_orders_are_staged_without_shuffle(spark, empty_warehouse):
    with costing_at_most(empty_warehouse, shuffled=1000, written=SALES):
        curation.stage(
            empty_warehouse,
            generate_random_id_exports(spark, SOURCE_ROW_COUNTS),
            ["orders"],
        )
        assert empty_warehouse.clean("orders").count() == SALES


@pytest.mark.usefixtures("as_if_large")
def test_validating_returns_does_not_shuffle_order_items_without_returns(
    spark, empty_warehouse
):
    exports = generate_random_id_exports(spark, SOURCE_ROW_COUNTS | {"returns": 100})
    curation.stage(empty_warehouse, exports, ["products", "order_items"])
    with costing_at_most(empty_warehouse, shuffled=2000, written=100):
        curation.stage(empty_warehouse, exports, ["returns"])
    assert empty_warehouse.clean("returns").count() == 100
