"""The curation job: extract, validate and stage the exports, then publish the dimensions and quarantine table.

Every step overwrites its tables, so the job is safe to rerun after a failure at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import run_concurrently, create_local_df, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.operators.validation import REJECT_REASON_COLUMN
from tillhouse.plans import cleaning, dimensions
from tillhouse.sizing import ROWS_PER_TASK, scale_parallelism, count_total_rows
from tillhouse.sources.csv_exports import open_csv_exports
from tillhouse.sources.exports import CUSTOMER_SOURCES, EXPORT_SCHEMAS, SOURCES, Exports
from tillhouse.storage.scratch import scratch_scope
from tillhouse.warehouse.staging import DELIVERY_COLUMN, PARTITION_DAY_COLUMN
from tillhouse.warehouse.store import AUDIT_SCHEMA, Warehouse

log = logging.getLogger(__name__)

# Staged last and in this order, because each depends on its staged parent sources.
_CHILD_SOURCES = ("order_items", "returns")


class SourceCounts(NamedTuple):
    """A source's valid row count and its rejected row counts by reason."""

    kept: int
    rejected: dict[str, int]


def extract(warehouse: Warehouse, source_folder: str) -> Exports:
    """Copy the six CSV sources into raw tables and clear the rejects of the previous run.

    No table is modified if a source or a required column is missing, or if any file is malformed.
    """

    def copy_source(exports: Exports, source: str) -> None:
        warehouse.staging(source).clear_rejects()
        warehouse.raw(source).replace(exports[source])

    with scratch_scope(warehouse.spark):
        csv_exports = open_csv_exports(warehouse.spark, source_folder)
        run_concurrently(
            warehouse.spark,
            *(partial(copy_source, csv_exports, source) for source in SOURCES),
        )
    return Exports(lambda source: warehouse.raw(source).read())


def stage(
    warehouse: Warehouse,
    exports: Exports,
    sources: Collection[str] = SOURCES,
    *,
    free_form_dates: bool = False,
) -> None:
    """Validate the given sources against their staged parents and overwrite their staging tables.

    Order lines and returns are partitioned by order date. Restaging a parent invalidates that
    partitioning, so loads fall back to full scans until both child sources have been restaged too.
    """
    child_sources = [source for source in _CHILD_SOURCES if source in sources]
    previously_staged = {
        source for source in _CHILD_SOURCES if warehouse.staging(source).exists()
    }
    if previously_staged and ("orders" in sources or "order_items" in sources):
        warehouse.moved_orders.lose_track()

    def stage_source(
        source: str, raw_df: DataFrame, duplicate_ids: DataFrame | None = None
    ) -> None:
        validated_df = _validate_and_assign_partitions(
            warehouse, source, raw_df, duplicate_ids, product_counts, free_form_dates
        )
        warehouse.staging(source).store_export(validated_df)

    def prepare_or_stage(source: str) -> tuple[DataFrame, ...] | None:
        # Duplicate detection needs no parent table, so it runs for child sources while the parents are staged.
        raw_df = exports[source]
        if source == "order_items":
            return raw_df, cleaning.find_duplicate_line_ids(raw_df)
        return (
            (cleaning.flag_source_duplicates(source, raw_df),)
            if source in child_sources
            else stage_source(source, raw_df)
        )

    with scratch_scope(warehouse.spark):
        row_count, product_counts = _count_rows(exports, sources)
        with scale_parallelism(warehouse.spark, row_count):
            prepared = dict(
                zip(
                    sources,
                    run_concurrently(
                        warehouse.spark,
                        *(partial(prepare_or_stage, source) for source in sources),
                    ),
                )
            )
            for source in child_sources:
                stage_source(source, *prepared[source])
    if previously_staged | {"order_items"} <= set(child_sources):
        warehouse.moved_orders.reset()


def _count_rows(
    exports: Exports, sources: Collection[str]
) -> tuple[int, DataFrame | None]:
    """Return the total row count and any per-product line counts, which validation reuses to avoid a scan."""
    row_count = count_total_rows(
        exports[source] for source in sources if source != "order_items"
    )
    if "order_items" not in sources:
        return row_count, None
    product_counts = cleaning.count_lines_per_product(exports["order_items"])
    return (
        row_count + (product_counts.agg(F.sum("count")).first()[0] or 0),
        product_counts,
    )


def _validate_and_assign_partitions(
    warehouse: Warehouse,
    source: str,
    raw_df: DataFrame,
    duplicate_ids: DataFrame | None,
    product_counts: DataFrame | None,
    free_form_dates: bool,
) -> DataFrame:
    if source == "returns":
        lines = bloom_prefilter(
            warehouse.staging("order_items").filed(), raw_df, "order_item_id"
        )
        return cleaning.validate_returns(
            raw_df,
            lines,
            free_form_dates=free_form_dates,
            inherit=[PARTITION_DAY_COLUMN],
        )
    if source != "order_items":
        return cleaning.validate_source(
            source, raw_df, warehouse.clean, free_form_dates=free_form_dates
        )
    validated_df = cleaning.validate_exported_order_items(
        raw_df, warehouse.clean("products"), duplicate_ids, product_counts
    )
    if not warehouse.staging("orders").exists():
        return validated_df
    partition_day = F.expr(
        "IF(min(order_date) = max(order_date), min(order_date), NULL)"
    ).alias(PARTITION_DAY_COLUMN)
    order_days = warehouse.clean("orders").groupBy("order_id").agg(partition_day)
    # Shuffle hash join: each task holds one narrow row per order in its partition, so the wide lines are sorted only once.
    return lookup_join(validated_df, order_days.hint("shuffle_hash"), "order_id")


def staged_counts(warehouse: Warehouse) -> dict[str, SourceCounts]:
    """Count and log the valid and rejected rows of each source, ignoring order fixes."""
    reasons = union_all(
        warehouse.staging(source)
        .as_delivered()
        .select(F.lit(source).alias("source"), REJECT_REASON_COLUMN)
        for source in SOURCES
    )
    reason_counts = reasons.groupBy("source", REJECT_REASON_COLUMN).count().collect()
    counts = {}
    for source in SOURCES:
        by_reason = {
            reason: row_count
            for name, reason, row_count in reason_counts
            if name == source
        }
        counts[source] = SourceCounts(
            by_reason.pop(None, 0), dict(sorted(by_reason.items()))
        )
        log.info(
            "%s: %d rows kept, rejected: %s",
            source,
            counts[source].kept,
            counts[source].rejected or "none",
        )
    return counts


def build_customer_dimension_from_staging(warehouse: Warehouse) -> DataFrame:
    """Build the customer dimension from the staged customers and changes, regenerating surrogate keys."""
    return dimensions.build_customer_dimension(
        warehouse.clean("customers"), warehouse.clean("customer_changes")
    )


def publish_customers(
    warehouse: Warehouse, dimension: DataFrame | None = None
) -> tuple[int, int]:
    """Overwrite the customer dimension, rebuilding it by default. Return the version and customer counts."""
    warehouse.dim_customer_scd.replace(
        build_customer_dimension_from_staging(warehouse)
        if dimension is None
        else dimension
    )
    count_exprs = ("count(*)", "count_if(version_no = 1 AND customer_id IS NOT NULL)")
    version_count, customer_count = (
        warehouse.dim_customer_scd.read().selectExpr(*count_exprs).first()
    )
    log.info(
        "dim_customer_scd: %d versions of %d customers", version_count, customer_count
    )
    return version_count, customer_count


def publish_products(warehouse: Warehouse) -> None:
    """Overwrite the product dimension."""
    warehouse.dim_product.replace(
        dimensions.build_product_dimension(warehouse.clean("products"))
    )


def publish_calendar(warehouse: Warehouse) -> None:
    """Overwrite the calendar dimension to cover the date range of the staged orders."""
    warehouse.dim_date.replace(
        dimensions.build_calendar_dimension(warehouse.clean("orders"))
    )


def extend_calendar(warehouse: Warehouse, orders: DataFrame) -> None:
    """Extend the calendar dimension to cover newly staged ``orders`` without rescanning earlier orders."""
    existing_dates = (
        warehouse.read("dim_date")
        if warehouse.has("dim_date")
        else warehouse.clean("orders")
    )
    days = existing_dates.select("order_date").union(orders.select("order_date"))
    warehouse.dim_date.replace(dimensions.build_calendar_dimension(days))


def publish_rejects(
    warehouse: Warehouse,
    sources: Collection[str] | None = None,
    deliveries: Collection[str] | None = None,
) -> None:
    """Overwrite the quarantine table with the staged rejects, optionally only for some sources and deliveries."""
    staged_sources = sources or [
        source
        for source in EXPORT_SCHEMAS
        if source in SOURCES or warehouse.staging(source).exists()
    ]
    rejected_df = union_all(
        warehouse.staging(source).quarantined(deliveries) for source in staged_sources
    )
    timestamped_df = rejected_df.withColumn(
        "rejected_at", F.date_trunc("second", F.current_timestamp())
    )
    partition_filters = {
        name: values
        for name, values in (("source", sources), (DELIVERY_COLUMN, deliveries))
        if values
    }
    # Also rebalance by src_row range to avoid skew: by source alone, one task would sort all rejects of a large export.
    bucketed_df = timestamped_df.withColumn(
        "_stretch", F.expr(f"src_row DIV {ROWS_PER_TASK}")
    )
    warehouse.rejects.replace(
        bucketed_df.hint("rebalance", "source", "_stretch").drop("_stretch"),
        **partition_filters,
    )


def create_audit_log(warehouse: Warehouse) -> None:
    """Create an empty audit log if it does not exist."""
    if not warehouse.audit_runs.exists():
        warehouse.audit_runs.replace(
            create_local_df(warehouse.spark, [], f"{AUDIT_SCHEMA}, run_id string")
        )


def publish(warehouse: Warehouse, customers: DataFrame | None = None) -> None:
    """Overwrite the three dimensions and the quarantine table. Fact and audit rows are not modified."""
    run_concurrently(
        warehouse.spark,
        partial(publish_customers, warehouse, customers),
        partial(publish_products, warehouse),
        partial(publish_calendar, warehouse),
        partial(publish_rejects, warehouse),
        partial(create_audit_log, warehouse),
    )


def curate(
    warehouse: Warehouse, exports: Exports, *, free_form_dates: bool = False
) -> dict[str, SourceCounts]:
    """Stage all six sources, publish, and return the ``staged_counts``.

    Nothing is published if any source fails. Existing order fixes and their rejects are preserved.
    The customer dimension is built concurrently with the staging of the much larger sales sources.
    """
    stage_sources = partial(stage, warehouse, exports, free_form_dates=free_form_dates)
    sales_sources = [source for source in SOURCES if source not in CUSTOMER_SOURCES]

    def prepare_customers() -> DataFrame:
        stage_sources(CUSTOMER_SOURCES)
        return build_customer_dimension_from_staging(warehouse)

    row_count = count_total_rows(exports[source] for source in SOURCES)
    with scratch_scope(warehouse.spark), scale_parallelism(warehouse.spark, row_count):
        _, customers = run_concurrently(
            warehouse.spark, partial(stage_sources, sales_sources), prepare_customers
        )
        _, counts = run_concurrently(
            warehouse.spark,
            partial(publish, warehouse, customers),
            partial(staged_counts, warehouse),
        )
    return counts


def curate_csv(
    warehouse: Warehouse, source_folder: str, *, free_form_dates: bool = False
) -> dict[str, SourceCounts]:
    """Run the full curation job on a folder containing the six CSV sources."""
    return curate(
        warehouse, extract(warehouse, source_folder), free_form_dates=free_form_dates
    )
