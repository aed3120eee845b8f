"""Entry points that run each warehouse job on a folder of Parquet exports in a temporary warehouse.

Every function reads back and returns the output of its job. The late-arriving data scenarios replay
history: they build the warehouse as of a cutoff date, then run the job to bring it up to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import (
    run_concurrently,
    collect_distinct_values,
    create_local_df,
    union_all,
)
from tillhouse.functions.dates import as_day, day_range, get_distinct_months, year_month
from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.periods import LAST_QUARTER_START, YEAR_END, YEAR_START
from tillhouse.plans.dimensions import VERSION_LINEAGE_COLUMNS
from tillhouse.plans.facts import AMOUNT_COLUMNS
from tillhouse.plans.star import StarSchema
from tillhouse.sources.exports import CUSTOMER_SOURCES, EXPORT_SCHEMAS, Exports
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse import ad_hoc, curation, loading
from tillhouse.warehouse.store import Warehouse

_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "unit_cost",
    "list_price",
    "description",
)
_DAILY_RUN_SCHEMA = "run_no int, ds date, outcome string, failed_check string, fact_rows bigint, audit_rows bigint, mart_ca_net double"


def _open(spark: SparkSession, folder: str) -> tuple[Warehouse, Exports]:
    """Return an empty temporary warehouse and the Parquet exports in ``folder``."""
    return Warehouse.temporary(spark), Exports.from_parquet(spark, folder)


def _build_curated_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse, exports = _open(spark, folder)
    curation.curate(warehouse, exports)
    return warehouse


def _curate_and_load(warehouse: Warehouse, exports: Exports) -> None:
    curation.curate(warehouse, exports)
    warehouse.fct_sales.replace_days(loading.build_fact(warehouse))


def _stage_and_read_source(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Stage one source, quarantine its rejects and return its valid rows. Parent sources are cleaned on the fly."""
    warehouse, exports = _open(spark, folder)
    warehouse.staging(source).store_export(StarSchema(exports).checked(source))
    curation.publish_rejects(warehouse, [source])
    return cast_decimals_to_double(warehouse.clean(source))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated customers with valid signup dates, normalized text and missing emails flagged."""
    return _stage_and_read_source(spark, folder, "customers").select(
        *EXPORT_SCHEMAS["customers"].columns, "email_manquant"
    )


def clean_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return segment changes that have a valid date, with the segment normalized."""
    return _stage_and_read_source(spark, folder, "customer_changes").select(
        *EXPORT_SCHEMAS["customer_changes"].columns
    )


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that have a price, with numeric prices and costs and missing categories filled."""
    return _stage_and_read_source(spark, folder, "products").select(
        "src_row", *_PRODUCT_COLUMNS
    )


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that have an id and a valid date, with status and channel lowercased."""
    return _stage_and_read_source(spark, folder, "orders").select(
        *EXPORT_SCHEMAS["orders"].columns
    )


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated order lines with valid quantities and known products, with missing prices filled."""
    return _stage_and_read_source(spark, folder, "order_items").select(
        *EXPORT_SCHEMAS["order_items"].columns
    )


def clean_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated return records with numeric quantities, known order lines and valid dates."""
    return _stage_and_read_source(spark, folder, "returns").select(
        *EXPORT_SCHEMAS["returns"].columns, "return_note"
    )


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row that fails a validation rule, with its key and reject reason."""
    warehouse, exports = _open(spark, folder)
    curation.stage(warehouse, exports)
    curation.publish_rejects(warehouse)
    return warehouse.read("rejects").drop("rejected_at")


def dim_customer_scd(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension: one version per segment period, with a dense surrogate key."""
    warehouse, exports = _open(spark, folder)
    curation.publish_customers(warehouse, StarSchema(exports).dim_customer)
    return warehouse.read("dim_customer_scd")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily calendar dimension covering the date range of all orders."""
    warehouse, exports = _open(spark, folder)
    warehouse.dim_date.replace(StarSchema(exports).dim_date)
    return warehouse.read("dim_date")


def publish_reference_tables(
    spark: SparkSession, folder: str, cutoff: str = LAST_QUARTER_START
) -> DataFrame:
    """Publish as of ``cutoff``, republish from the full exports and return the product dimension."""
    warehouse, exports = _open(spark, folder)
    curation.curate(warehouse, exports.received_before(cutoff))
    curation.curate(warehouse, exports)
    return cast_decimals_to_double(
        warehouse.read("dim_product").select(*_PRODUCT_COLUMNS)
    )


def sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly mart of net revenue, margin and units."""
    warehouse, exports = _open(spark, folder)
    loading.write_mart(warehouse, StarSchema(exports).sales)
    return cast_decimals_to_double(warehouse.read("sales_monthly"))


def load_fact_day(
    spark: SparkSession,
    folder: str,
    days: Sequence[str] = ("2024-11-28", "2024-11-29", "2024-11-29"),
) -> DataFrame:
    """Load ``days`` one at a time and return the fact table. Reloading a day does not duplicate its rows."""
    warehouse = _build_curated_warehouse(spark, folder)
    for day in days:
        loading.load_day(warehouse, day)
    return cast_decimals_to_double(warehouse.fact())


def backfill_fact_range(
    spark: SparkSession, folder: str, first: str = YEAR_START, last: str = YEAR_END
) -> DataFrame:
    """Backfill a date range and return each day's audit row joined with its stored net revenue."""
    warehouse = _build_curated_warehouse(spark, folder)
    days = loading.backfill(warehouse, first, last)
    daily_totals = loading.read_daily_totals(warehouse, days).selectExpr(
        "order_date AS run_ds", "ca_net AS stored_ca_net"
    )
    return cast_decimals_to_double(
        warehouse.read("audit_runs").drop("logged_at").join(daily_totals, "run_ds")
    )


def backfill_resume(
    spark: SparkSession,
    folder: str,
    first: str = YEAR_START,
    stopped_on: str = "2024-11-29",
    last: str = YEAR_END,
) -> DataFrame:
    """Simulate a backfill that fails after writing a day but before auditing it, then resume it."""
    warehouse = _build_curated_warehouse(spark, folder)
    written_days = day_range(first, stopped_on)
    warehouse.fct_sales.replace_days(
        loading.build_fact(warehouse, written_days), written_days
    )
    loading.audit_days(
        warehouse, day_range(first, as_day(stopped_on) - timedelta(days=1)), "attempt-1"
    )
    loading.backfill(warehouse, first, last, resume=True, run_id="attempt-2")

    attempt = F.regexp_extract("run_id", r"attempt-(\d+)", 1).cast("int")
    audit_summary = (
        warehouse.audit_runs.read()
        .groupBy("run_ds")
        .agg(F.max(attempt).alias("attempt"), F.count("*").alias("audit_rows"))
    )
    daily_totals = loading.read_daily_totals(
        warehouse, day_range(first, last)
    ).selectExpr(
        "order_date AS run_ds", "rows AS stored_rows", "ca_net AS stored_ca_net"
    )
    return cast_decimals_to_double(audit_summary.join(daily_totals, "run_ds"))


def warehouse_ad_hoc_sql(
    spark: SparkSession, folder: str, script: str = str(ad_hoc.EXAMPLE_SCRIPT)
) -> DataFrame:
    """Run a SQL script against a fully loaded warehouse and return every result row as JSON."""
    warehouse = _build_curated_warehouse(spark, folder)
    loading.load_days(
        warehouse, collect_distinct_values(warehouse.read("dim_date"), "order_date")
    )
    loading.refresh_mart(warehouse)
    return union_all(
        result.select(
            F.lit(statement_no).alias("statement_no"),
            F.to_json(F.struct("*")).alias("result_row"),
        )
        for statement_no, result in enumerate(
            ad_hoc.run_script(warehouse, script), start=1
        )
        if result.columns
    )


def refresh_mart_months(
    spark: SparkSession, folder: str, first_new_day: str = "2025-05-20"
) -> DataFrame:
    """Load the days from ``first_new_day`` onward, refresh only the affected months and return the mart."""
    warehouse, exports = _open(spark, folder)
    fact = materialize(StarSchema(exports).fact.drop(*AMOUNT_COLUMNS))
    is_new = F.col("order_date") >= as_day(first_new_day)
    warehouse.fct_sales.replace_days(fact.filter(~is_new))
    loading.refresh_mart(warehouse)
    existing_months = collect_distinct_values(
        warehouse.read("sales_monthly"), "year_month"
    )

    new_days = collect_distinct_values(fact.filter(is_new), "order_date")
    loading.load_days(warehouse, new_days, fact=fact)
    affected_months = get_distinct_months(new_days)
    loading.refresh_mart(warehouse, affected_months)
    month = F.col("year_month")
    action = (
        F.when(~month.isin(affected_months), "kept")
        .when(month.isin(existing_months), "updated")
        .otherwise("inserted")
    )
    return cast_decimals_to_double(
        warehouse.read("sales_monthly").withColumn("merge_action", action)
    )
