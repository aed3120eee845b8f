"""Tests for the Parquet encoding of the fact table."""

import pyarrow.parquet as pq

from tests import shop
from tests.support import list_data_files


def test_dictionary_encodes_categorical_columns_but_not_ids(
    spark, loaded_once, empty_warehouse
):
    replicated_df = (
        loaded_once.fact([shop.AUGUST_DAY]).crossJoin(spark.range(200)).drop("id")
    )
    empty_warehouse.fct_sales.replace_days(replicated_df)
    (file,) = list_data_files(empty_warehouse.fct_sales.path)
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_columns = {
        column["path_in_schema"]
        for column in columns
        if "RLE_DICTIONARY" in column["encodings"]
    }
    assert {"channel", "segment_at_order"} <= dictionary_columns
    assert not dictionary_columns & {
        "order_item_id",
        "order_id",
        "customer_id",
        "customer_sk",
        "product_id",
    }
