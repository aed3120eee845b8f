"""Test that the duplicate key report compares full rows only for duplicated keys."""

from tests.support import collect_sorted_rows
from tests.test_incremental_cost import (
    SOURCE_ROW_COUNTS,
    SALES,
    costing_at_most,
    key,
    generate_random_id_exports,
)
from tillhouse.reports.raw_values import find_duplicate_business_keys


def test_rows_with_unique_keys_are_not_shuffled(spark, empty_warehouse):
    exports = generate_random_id_exports(
        spark, SOURCE_ROW_COUNTS | {"order_items": SALES + 1}
    )
    with costing_at_most(empty_warehouse, shuffled=3 * SALES + 1000, written=0):
        actual = collect_sorted_rows(find_duplicate_business_keys(exports))
    assert actual == [("order_items", key(0), None, 2, 1, 0, SALES)]
