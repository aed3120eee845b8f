"""Tests that incremental loads shuffle and rewrite few rows, even with random IDs uncorrelated with time."""

import shutil
from contextlib import contextmanager
from hashlib import sha1

import pyarrow.parquet as pq
import pytest

from tests import shop
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    session_settings,
    write_raw_file,
)
from tillhouse.sources.exports import EXPORT_SCHEMAS, Exports
from tillhouse.streaming import loads
from tillhouse.streaming.batches import Inbox
from tillhouse.warehouse import curation, loading
from tillhouse.warehouse.store import Warehouse

# Synthetic exports: 1,000 orders per day for 60 days, each with one line and one return.
SALES, DAYS = 60_000, 60
SOURCE_ROW_COUNTS = dict.fromkeys(EXPORT_SCHEMAS, 50) | dict.fromkeys(
    ["orders", "order_items", "returns"], SALES
)
COLUMN_EXPRESSIONS = {
    "order_date": f"string(DATE '2024-07-01' + int(id % {DAYS}))",
    "status": "'completed'",
    "quantity": "'5'",
}
# Too low to broadcast a staged table, but high enough to broadcast the keys of a small batch.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "100k"}


def key(number):
    return sha1(str(number).encode()).hexdigest()


def generate_random_id_exports(spark, row_counts):
    def build_column_expr(column):
        if column.endswith("_id"):
            key_cardinalities = {
                "customer_id": row_counts["customers"],
                "product_id": row_counts["products"],
            }
            return f"sha1(string(id % {key_cardinalities.get(column, SALES)}))"
        return COLUMN_EXPRESSIONS.get(
            column, "'2024-01-01'" if column.endswith("_date") else "'1'"
        )

    return Exports(
        lambda source: spark.range(row_counts[source]).selectExpr(
            "id AS src_row",
            *(
                f"{build_column_expr(column)} AS {column}"
                for column in EXPORT_SCHEMAS[source].required
            ),
        )
    )


@pytest.fixture(scope="module")
def history_once(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    curation.curate(warehouse, generate_random_id_exports(spark, SOURCE_ROW_COUNTS))
    warehouse.fct_sales.replace_days(loading.build_fact(warehouse))
    loads.prepare_returns_mart(warehouse)
    return warehouse


@pytest.fixture
def history(spark, history_once, tmp_path):
    return Warehouse(
        spark, str(shutil.copytree(history_once.root, tmp_path / "warehouse"))
    )


def get_shuffled_rows_by_stage(spark):
    """Yield the stage ID and shuffle write record count for each recent Spark stage."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        stage = stages.next()
        yield stage.stageId(), stage.shuffleWriteRecords()


@contextmanager
def costing_at_most(warehouse, *, shuffled, written):
    existing_files, (last_stage_id, _) = list_data_files(warehouse.root), next(
        get_shuffled_rows_by_stage(warehouse.spark)
    )
    with session_settings(warehouse.spark, LOW_BROADCAST_THRESHOLD_CONF):
        yield
    total_shuffled = 0
    for stage_id, row_count in get_shuffled_rows_by_stage(warehouse.spark):
        if stage_id <= last_stage_id:
            break
        total_shuffled += row_count
    assert 0 < total_shuffled <= shuffled
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(warehouse.root) - existing_files
        )
        <= written
    )


def stream_single_row(warehouse, folder, start_stream, source, csv_line, src_row):
    write_raw_file(
        folder / "inbox" / source / "0.parquet",
        source,
        shop.parse_csv_lines(source, [csv_line], src_row),
    )
    with costing_at_most(warehouse, shuffled=1000, written=50):
        start_stream(warehouse, Inbox(str(folder / "inbox"))).awaitTermination()


def test_daily_load_processes_one_day_and_prunes_other_months(history):
    for source in ("orders", "order_items", "returns"):
        history.clean(source)
    august_files = [
        file
        for file in list_data_files(history.root)
        if "stage_month=2024-08" in file.parts
    ]
    assert len(august_files) >= 3
    for file in august_files:
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
    with costing_at_most(history, shuffled=8000, written=1001):
        assert collect_sorted_rows(
            loading.load_day(history, "2024-07-03"), "rows", "qty_returned"
        ) == [(1000, 1000)]


def test_single_order_line_batch_does_not_reprocess_history(history, tmp_path):
    stream_single_row(
        history,
        tmp_path,
        loads.start_line_cleaning,
        "order_items",
        f"{key(7)},{key(7)},{key(7)},9,1,0",
        -1,
    )
    assert collect_sorted_rows(history.read("rejects"), "src_row", "reason") == [
        (7, "doublon order_item_id")
    ]


def test_single_return_batch_does_not_reprocess_history(history, tmp_path):
    stream_single_row(
        history,
        tmp_path,
        loads.start_returns_mart,
        "returns",
        f"late,{key(7)},9,2025-01-10",
        SALES,
    )
    assert collect_sorted_rows(history.read("sales_monthly"), "qte_retournee") == [
        (29_000,),
        (31_004,),
    ]


def test_single_customer_change_batch_does_not_reprocess_other_customers(
    spark, empty_warehouse, tmp_path
):
    exports = generate_random_id_exports(
        spark, SOURCE_ROW_COUNTS | {"customers": SALES, "customer_changes": SALES}
    )
    curation.stage(empty_warehouse, exports, ["customers", "customer_changes"])
    curation.publish_customers(empty_warehouse)
    change_line = f"{key(7)},2024-05-01,vip"
    stream_single_row(
        empty_warehouse,
        tmp_path,
        loads.start_customer_history,
        "customer_changes",
        change_line,
        SALES,
    )
    versions_df = empty_warehouse.read("dim_customer_scd").filter(
        f"customer_id = '{key(7)}'"
    )
    assert collect_sorted_rows(versions_df, "segment", "is_current") == [
        ("1", 0),
        ("1", 0),
        ("Vip", 1),
    ]
