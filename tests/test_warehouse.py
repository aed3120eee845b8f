"""Test curation, loads, the data mart, the quality gate and the daily run on a persisted warehouse."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.shop import AUGUST_DAY, FIRST_DAY, LAST_DAY, OCTOBER_DAY
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_final_plan,
    collect_sorted_rows,
    query_star_schema,
)
from tillhouse.plans import facts
from tillhouse.sources.exports import EXPORT_SCHEMAS, SOURCES, Exports
from tillhouse.warehouse import ad_hoc, curation, loading, queries
from tillhouse.warehouse.staging import PARTITION_DAY_COLUMN, DAY_PARTITIONED_SOURCES


def test_every_raw_row_is_either_staged_or_quarantined(curated):
    timestamped_rejects_df = curated.read("rejects").dropna(subset="rejected_at")
    assert (
        collect_sorted_rows(timestamped_rejects_df, "source", "business_key", "reason")
        == shop.EXPECTED_REJECTS
    )
    reject_counts = Counter(source for source, _, _ in shop.EXPECTED_REJECTS)
    for source in SOURCES:
        assert curated.clean(source).count() + reject_counts[source] == len(
            shop.SOURCE_CSV_LINES[source]
        )
    assert curated.read("audit_runs").collect() == []


def test_curation_rerun_overwrites_published_tables_and_preserves_fact_and_audit(
    spark, loaded
):
    files_before = list_data_files(loaded.fct_sales.path) | list_data_files(
        loaded.audit_runs.path
    )
    single_row_exports = Exports(
        lambda source: shop.raw(
            spark, source, shop.SOURCE_CSV_LINES[source][:1]
        ).withColumn("till", F.lit("07"))
    )
    curation.curate(loaded, single_row_exports)
    assert loaded.read("rejects").collect() == []
    assert collect_sorted_rows(loaded.read("dim_product"), "product_id", "till") == [
        ("P1", "07")
    ]
    assert collect_sorted_rows(loaded.read("dim_date")) == [
        (FIRST_DAY, 2024, 7, "2024-07", 3)
    ]
    assert (
        list_data_files(loaded.fct_sales.path) | list_data_files(loaded.audit_runs.path)
        == files_before
    )


def test_free_form_dates_are_accepted_only_when_enabled(spark, empty_warehouse):
    exports = shop.exports(spark, orders=["O7,C1,5 Jul 2024,completed,web"])
    for free_form_dates, expected_dates in ((False, []), (True, [(date(2024, 7, 5),)])):
        curation.stage(
            empty_warehouse, exports, ["orders"], free_form_dates=free_form_dates
        )
        assert (
            collect_sorted_rows(
                empty_warehouse.clean("orders").filter("order_id = 'O7'"), "order_date"
            )
            == expected_dates
        )


def test_daily_loads_match_backfill_and_rerun_only_adds_audit_row(curated):
    for day in (OCTOBER_DAY, AUGUST_DAY, FIRST_DAY, AUGUST_DAY):
        loading.load_day(curated, day)
    assert (
        collect_sorted_rows(curated.fact(), *shop.FACT_COLUMNS)
        == shop.EXPECTED_FACT_ROWS
    )
    audit_rows = collect_sorted_rows(
        curated.read("audit_runs"), "run_ds", "rows_loaded"
    )
    assert audit_rows == [
        (FIRST_DAY, 2),
        (AUGUST_DAY, 2),
        (AUGUST_DAY, 2),
        (OCTOBER_DAY, 1),
    ]


def test_backfill_audit_includes_days_without_sales(loaded):
    assert (
        collect_sorted_rows(loaded.fact(), *shop.FACT_COLUMNS)
        == shop.EXPECTED_FACT_ROWS
    )
    assert Counter(row.rows_loaded for row in loaded.read("audit_runs").collect()) == {
        0: 61,
        1: 1,
        2: 2,
    }
    assert collect_sorted_rows(loaded.read("sales_monthly")) == shop.EXPECTED_MART_ROWS


def test_failed_load_preserves_existing_rows_and_is_not_audited(loaded):
    failing_df = loaded.fact().withColumn(
        "channel", F.raise_error("bad row").cast("string")
    )
    with pytest.raises(Exception, match="bad row"):
        loading.load_days(loaded, [AUGUST_DAY], fact=failing_df)
    assert (
        collect_sorted_rows(loaded.fact(), *shop.FACT_COLUMNS)
        == shop.EXPECTED_FACT_ROWS
    )
    assert loaded.read("audit_runs").count() == 64


def test_load_succeeds_without_staged_returns(spark, empty_warehouse):
    curation.stage(empty_warehouse, shop.exports(spark), set(SOURCES) - {"returns"})
    assert curation.publish_customers(empty_warehouse) == (5, 3)
    assert collect_sorted_rows(loading.load_day(empty_warehouse, AUGUST_DAY)) == [
        (AUGUST_DAY, 2, 0, 240)
    ]


def test_staged_sales_are_partitioned_by_order_date_and_sorted_by_day_and_key(
    spark, empty_warehouse, folders
):
    curation.stage(
        empty_warehouse,
        Exports.from_parquet(spark, folders["odd"]),
        ["products", *DAY_PARTITIONED_SOURCES],
    )
    unique_date_sql = """(SELECT min(order_date) FROM clean_orders o
                   WHERE o.order_id = l.order_id HAVING count(DISTINCT order_date) = 1)"""
    expected_sql = {
        "orders": "SELECT order_date, order_id FROM clean_orders",
        "order_items": f"SELECT {unique_date_sql}, order_item_id FROM clean_lines l",
        "returns": f"SELECT {unique_date_sql}, return_id FROM clean_returns JOIN clean_lines l USING (order_item_id)",
    }
    for source, statement in expected_sql.items():
        actual = []
        for file in list_data_files(
            f"{empty_warehouse.root}/stg_{source}/stage_outcome=kept"
        ):
            arrow_table = pq.ParquetFile(file).read(
                [PARTITION_DAY_COLUMN, EXPORT_SCHEMAS[source].key]
            )
            rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
            assert rows == sorted(
                rows, key=lambda row: [(value is not None, value) for value in row]
            )
            assert all(
                file.parents[1].name.endswith(f"{day:%Y-%m}" if day else "PARTITION__")
                for day, _ in rows
            )
            actual += rows
        assert_same_rows(actual, query_star_schema(folders["odd"], statement))


def test_resumed_backfill_preserves_files_of_audited_days_in_same_month(
    spark, empty_warehouse
):
    exports = shop.exports(
        spark,
        orders=["O7,C1,2024-08-02,completed,web"],
        order_items=["I10,O7,P1,1,10,0"],
    )
    curation.curate(empty_warehouse, exports)
    loading.backfill(empty_warehouse, AUGUST_DAY, AUGUST_DAY)
    audited_files = list_data_files(empty_warehouse.fct_sales.path)
    loading.backfill(empty_warehouse, AUGUST_DAY, "2024-08-31", resume=True)
    assert audited_files < list_data_files(empty_warehouse.fct_sales.path)
    assert collect_sorted_rows(empty_warehouse.fact(), "order_item_id") == [
        ("I10",),
        ("I3",),
        ("I4",),
    ]


def test_reading_one_day_uses_partition_pruning(loaded):
    assert "PartitionFilters: [isnotnull(year_month" in get_final_plan(
        loaded.fact([AUGUST_DAY])
    )


def test_with_category_enriches_stored_fact(loaded):
    enriched_df = facts.with_category(
        loaded.fact([FIRST_DAY]), loaded.read("dim_product")
    )
    assert collect_sorted_rows(enriched_df, "order_item_id", "category") == [
        ("I1", "Jardin"),
        ("I2", "Non categorise"),
    ]


def test_sql_script_splits_only_on_semicolons_outside_quotes_and_comments(
    loaded, tmp_path
):
    script = tmp_path / "review.sql"
    script.write_text(
        "SELECT ';', count(*) FROM fct_sales; -- it's; done\n/* ; */ SELECT max(ca_net) FROM sales_monthly;\n-- end"
    )
    assert [result.collect() for result in ad_hoc.run_script(loaded, script)] == [
        [(";", 5)],
        [(270,)],
    ]


def test_example_script_runs_on_fully_loaded_warehouse(spark, folders):
    rows_per_statement = Counter(
        row.statement_no
        for row in queries.warehouse_ad_hoc_sql(spark, folders["odd"]).collect()
    )
    counts_sql = "SELECT (SELECT count(*) FROM mart), (SELECT count(DISTINCT reason) FROM rejects)"
    assert [(rows_per_statement[1], rows_per_statement[4])] == query_star_schema(
        folders["odd"], counts_sql
    )
