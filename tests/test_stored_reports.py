"""Test that each report on a fully loaded warehouse matches its reference SQL run on the raw exports."""

from functools import partial

import pytest

from tests.support import assert_matches_sql, run_query
from tillhouse.definitions import list_defined_queries, get_query_sql
from tillhouse.frames import run_concurrently
from tillhouse.reports import queries
from tillhouse.sources.exports import SOURCES, Exports
from tillhouse.warehouse import curation, loading
from tillhouse.warehouse.store import Warehouse

REPORTS = list_defined_queries("reports")


@pytest.fixture(scope="module")
def results(spark, folders, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    exports = Exports.from_parquet(spark, folders["odd"])
    run_concurrently(
        spark,
        *(partial(warehouse.raw(source).replace, exports[source]) for source in SOURCES)
    )
    curation.curate(warehouse, exports)
    warehouse.fct_sales.replace_days(loading.build_fact(warehouse))
    report_jobs = (
        partial(run_query, spark, getattr(queries, name), warehouse.root)
        for name in REPORTS
    )
    return dict(zip(REPORTS, run_concurrently(spark, *report_jobs)))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_stored_tables_matches_reference_sql(name, results, folders):
    assert_matches_sql(results[name], get_query_sql("reports", name), folders["odd"])
