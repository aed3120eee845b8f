"""Tests that AQE splits skewed fact table joins across tasks when broadcast joins are disabled."""

import re

import pytest

from tests.support import SKEW_JOIN_CONF, get_final_plan, session_settings
from tillhouse.plans.star import StarSchema
from tillhouse.sources.exports import EXPORT_SCHEMAS, Exports

ROW_COUNT = 30_000


def generate_skewed_exports(spark, skewed_source, skewed_column):
    """Generate exports that join one-to-one, except that a third of ``skewed_source`` rows share a hot key."""

    def build_column_expr(source, column):
        if (source, column) == (skewed_source, skewed_column):
            return "sha1(string(IF(id % 3 = 0, 0, id)))"
        if column.endswith("_id"):
            return "sha1(string(id))"
        return (
            "'2024-07-01'"
            if column.endswith("_date")
            else "'completed'" if column == "status" else "'1'"
        )

    def create_source_df(source):
        columns = (
            f"{build_column_expr(source, column)} AS {column}"
            for column in EXPORT_SCHEMAS[source].required
        )
        return spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
            "id AS src_row", *columns
        )

    return Exports(create_source_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("source", "column"),
    [
        ("order_items", "product_id"),
        ("order_items", "order_id"),
        ("orders", "customer_id"),
    ],
)
def test_hot_key_triggers_skew_join(spark, source, column):
    sales_df = StarSchema(
        generate_skewed_exports(spark, source, column)
    ).segmented_sales
    with session_settings(spark, SKEW_JOIN_CONF):
        plan = get_final_plan(
            sales_df.groupBy("segment_at_order").agg(
                {"marge": "sum", "order_item_id": "max"}
            )
        )
    assert re.search(rf"SortMergeJoin\(skew=true\) \[xxhash64\(\d+, {column}#", plan)
