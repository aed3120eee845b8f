"""Tests for the shuffle cost of key lookups when the keys are scattered and cannot be broadcast."""

from tests.support import LARGE_DATA_CONF, session_settings
from tests.test_incremental_cost import (
    SOURCE_ROW_COUNTS,
    SALES,
    costing_at_most,
    generate_random_id_exports,
)
from tillhouse.operators.skipping import key_filter


def test_key_filter_prunes_unmatched_rows_before_shuffle(spark, empty_warehouse):
    orders_df = generate_random_id_exports(spark, SOURCE_ROW_COUNTS)["orders"]
    filter_by_order_id = key_filter(orders_df.filter("src_row % 100 = 0"), "order_id")
    with costing_at_most(
        empty_warehouse, shuffled=SALES // 20, written=0
    ), session_settings(spark, LARGE_DATA_CONF):
        assert filter_by_order_id(orders_df).count() == SALES // 100
