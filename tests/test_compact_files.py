"""Tests for Parquet compression of the largest tables."""

import pyarrow.parquet as pq

from tests import shop
from tests.support import list_data_files
from tillhouse.plans.star import StarSchema


def test_raw_and_fact_tables_use_zstd_compression(spark, empty_warehouse):
    star = StarSchema(shop.exports(spark))
    empty_warehouse.raw("orders").replace(star.exports["orders"])
    empty_warehouse.fct_sales.replace_days(star.fact)
    footers = map(pq.read_metadata, list_data_files(empty_warehouse.root))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
