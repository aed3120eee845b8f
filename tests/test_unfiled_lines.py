"""Test loading order items that were staged before their orders and so have no partition date."""

import pyarrow.parquet as pq

from tests import shop
from tests.support import collect_sorted_rows
from tillhouse.functions.dates import day_range
from tillhouse.plans.star import StarSchema
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.warehouse import loading


def test_load_reads_only_columns_required_by_fact(spark, curated):
    days = day_range(shop.FIRST_DAY, shop.LAST_DAY)
    expected = collect_sorted_rows(loading.build_fact(curated, days))
    for source in ("order_items", "returns"):
        curated.staging(source).store_export(
            StarSchema(shop.exports(spark)).checked(source)
        )
    fact_df = loading.build_fact(curated, days)
    assert collect_sorted_rows(fact_df) == expected
    assert EXPORT_SCHEMAS["order_items"].required in {
        tuple(pq.read_schema(file).names) for file in fact_df.inputFiles()
    }


def test_load_skips_order_id_key_filter_when_few_items_are_unpartitioned(
    spark, curated, monkeypatch
):
    monkeypatch.delattr(loading, "key_filter")
    fact_df = loading.build_fact(curated, day_range(shop.FIRST_DAY, shop.LAST_DAY))
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        StarSchema(shop.exports(spark)).fact
    )
