"""Tests for the cost of partitioning order lines by order date."""

import pytest

from tests.test_incremental_cost import (
    SOURCE_ROW_COUNTS,
    SALES,
    costing_at_most,
    generate_random_id_exports,
)
from tillhouse.sources.exports import Exports
from tillhouse.warehouse import curation
from tillhouse.warehouse.staging import PARTITION_DAY_COLUMN


@pytest.mark.usefixtures("as_if_large")
def test_partitioning_shuffles_each_order_line_once(spark, empty_warehouse):
    # Generate six lines per order, with too many orders to broadcast.
    order_count = SALES // 6
    exports = generate_random_id_exports(
        spark, SOURCE_ROW_COUNTS | {"orders": order_count}
    )
    curation.stage(empty_warehouse, exports, ["products", "orders"])
    lines_df = exports["order_items"].selectExpr(
        "* EXCEPT (order_id)", f"sha1(string(src_row % {order_count})) AS order_id"
    )
    with costing_at_most(
        empty_warehouse, shuffled=2 * SALES + 2 * order_count + 1000, written=SALES
    ):
        curation.stage(empty_warehouse, Exports(lambda _: lines_df), ["order_items"])
    staged_df = (
        empty_warehouse.staging("order_items")
        .filed()
        .join(empty_warehouse.clean("orders"), "order_id")
    )
    assert staged_df.filter(f"{PARTITION_DAY_COLUMN} = order_date").count() == SALES
