"""Shared fixtures: the Spark session, input data directories and prebuilt warehouses."""

from __future__ import annotations

import shutil

import pytest

from tests import shop
from tests.odd_exports import generate_edge_case_exports
from tests.support import (
    LARGE_DATA_CONF,
    get_sample_folder,
    session_settings,
    write_exports,
)
from tillhouse.session import build_session
from tillhouse.warehouse import curation, loading
from tillhouse.warehouse.store import Warehouse

# The tests run thousands of tiny jobs, so the optimising JIT compiler costs more time than it saves.
QUICK_JVM = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(QUICK_JVM),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Parquet export directories keyed by dataset name: sample data, edge cases and empty tables."""
    return {
        "sample": get_sample_folder("sf0.001"),
        "odd": write_exports(
            tmp_path_factory.mktemp("odd"), generate_edge_case_exports()
        ),
        "empty": write_exports(tmp_path_factory.mktemp("empty"), {}),
    }


def _copy_warehouse(warehouse: Warehouse, target_dir) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root, target_dir / "warehouse"))
    )


@pytest.fixture(scope="session")
def curated_once(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("curated")))
    curation.curate(warehouse, shop.exports(spark))
    return warehouse


@pytest.fixture(scope="session")
def loaded_once(curated_once, tmp_path_factory):
    warehouse = _copy_warehouse(curated_once, tmp_path_factory.mktemp("loaded"))
    loading.backfill(warehouse, shop.FIRST_DAY, shop.LAST_DAY)
    loading.refresh_mart(warehouse)
    return warehouse


@pytest.fixture
def empty_warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def curated(curated_once, tmp_path):
    """A per-test copy of the curated shop warehouse, before any load."""
    return _copy_warehouse(curated_once, tmp_path)


@pytest.fixture
def loaded(loaded_once, tmp_path):
    """A per-test copy of the shop warehouse, with all days backfilled and the mart refreshed."""
    return _copy_warehouse(loaded_once, tmp_path)
