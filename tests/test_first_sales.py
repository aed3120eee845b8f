"""Tests that ``first_sales`` has one row per sold order line, even with duplicate orders or products."""

import pytest

from tests.support import assert_same_rows, get_final_plan
from tillhouse.models.return_risk import build_line_examples
from tillhouse.plans import facts
from tillhouse.plans.star import StarSchema


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_examples_match_deduplicated_sales_without_aggregating_order_lines(
    spark, folders, data
):
    star = StarSchema.from_parquet(spark, folders[data])
    line_columns = (
        "order_item_id",
        "category",
        "quantity",
        "unit_price",
        "discount_pct",
        "qty_returned",
    )
    examples_df = build_line_examples(star.first_sales)
    assert_same_rows(
        examples_df.collect(),
        build_line_examples(
            facts.get_first_order_per_key(star.sales, *line_columns)
        ).collect(),
    )
    assert not any(
        "Aggregate" in line and "unit_price#" in line
        for line in get_final_plan(examples_df).splitlines()
    )
