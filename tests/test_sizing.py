"""Test that curation parallelism scales with row count, even if the session is configured for fewer tasks."""

import re
from collections import Counter
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from tests.support import list_data_files, session_settings
from tests.test_incremental_cost import (
    SOURCE_ROW_COUNTS,
    SALES,
    generate_random_id_exports,
)
from tillhouse import sizing
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse import curation
from tillhouse.warehouse.store import Warehouse

ROWS_PER_TASK = 10_000
SINGLE_TASK_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1",
}
# Scale down Spark's minimum partition sizes to match the reduced row counts.
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def create_single_task_session(spark):
    session = spark.newSession()
    for name, value in (SINGLE_TASK_CONF | SMALL_PARTITIONS_CONF).items():
        session.conf.set(name, value)
    return session


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    for module in (sizing, curation):
        monkeypatch.setattr(module, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_parallelism_settings(spark):
    return [spark.conf.get(name) for name in SINGLE_TASK_CONF]


def count_rows_per_task(directory):
    row_counts = Counter()
    for file in list_data_files(directory):
        row_counts[re.match(r"part-\d+", file.name)[0]] += pq.read_metadata(
            file
        ).num_rows
    return row_counts.values()


def stored(exports):
    return Exports(
        lambda source: materialize(exports[source], {"maxRecordsPerFile": "2000"})
    )


def test_staging_orders_and_items_respects_rows_per_task_limit(spark, tmp_path):
    session = create_single_task_session(spark)
    warehouse = Warehouse(session, str(tmp_path))
    curation.stage(
        warehouse,
        stored(generate_random_id_exports(session, SOURCE_ROW_COUNTS)),
        ["products", "orders", "order_items"],
    )
    for table in ("stg_orders", "stg_order_items"):
        task_row_counts = count_rows_per_task(tmp_path / table)
        assert sum(task_row_counts) == SALES and max(task_row_counts) <= ROWS_PER_TASK
    assert warehouse.staging("order_items").unfiled_rows() == 0
    assert get_parallelism_settings(session) == ["1"] * 3


def test_rejects_from_one_source_are_written_by_multiple_tasks(spark, tmp_path):
    session = create_single_task_session(spark)
    valid_exports = generate_random_id_exports(
        session, SOURCE_ROW_COUNTS | {"returns": 50}
    )
    # Set the quantity to zero so that every order item is rejected.
    invalid_items_df = valid_exports["order_items"].selectExpr(
        "* EXCEPT (quantity)", "'0' AS quantity"
    )
    exports = Exports(
        lambda source: (
            invalid_items_df if source == "order_items" else valid_exports[source]
        )
    )
    curation.curate(Warehouse(session, str(tmp_path)), exports)
    task_row_counts = count_rows_per_task(tmp_path / "rejects" / "source=order_items")
    assert sum(task_row_counts) == SALES and max(task_row_counts) <= SALES // 2


def test_overlapping_jobs_use_max_parallelism_and_restore_session_conf(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    original_settings = get_parallelism_settings(session)
    with pytest.raises(InterruptedError), ExitStack() as first_job:
        first_job.enter_context(
            sizing.scale_parallelism(session, (cores + 30) * ROWS_PER_TASK - 1)
        )
        with sizing.scale_parallelism(session, (cores + 20) * ROWS_PER_TASK - 1):
            assert get_parallelism_settings(session) == [str(cores + 30)] * 3
            first_job.close()
            assert get_parallelism_settings(session) == [str(cores + 20)] * 3
            raise InterruptedError
    assert get_parallelism_settings(session) == original_settings


def test_scale_parallelism_preserves_higher_session_setting(spark):
    session = create_single_task_session(spark)
    with session_settings(
        session, {"spark.sql.shuffle.partitions": "500"}
    ), sizing.scale_parallelism(session, 25_000):
        assert get_parallelism_settings(session) == ["3", "500", "3"]
