"""Corpus fixtures, including Spark settings that make small inputs span task and batch boundaries like large ones."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support import LARGE_DATA_CONF, session_settings


@pytest.fixture
def scattered(spark):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, LARGE_DATA_CONF | spark_conf):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
