"""Load the fact table by day and refresh the mart built on it.

Each loaded day has its rows overwritten and then gets an audit row. Any set of days is loaded by a
single Spark plan, so loading a year takes one pass over the staging tables instead of 365.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import all_rows, collect_distinct_values, create_local_df
from tillhouse.functions.dates import (
    as_day,
    day_range,
    days_in_months,
    build_date_filter,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skipping import key_filter
from tillhouse.plans import facts, kpis
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import COMPACT_WRITE_OPTIONS
from tillhouse.warehouse.staging import build_day_partition_filter, unfiled
from tillhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_TOTALS_SCHEMA = (
    "order_date date, rows bigint, qty_returned bigint, ca_net decimal(38,11)"
)


def has_new_data(warehouse: Warehouse, day: date | str) -> bool:
    """Return whether the day has a completed order, even if it is already loaded."""
    return (
        not warehouse.clean("orders", build_day_partition_filter([as_day(day)]))
        .filter(facts.COMPLETED_FILTER)
        .isEmpty()
    )


def build_fact(warehouse: Warehouse, days: Collection[date] | None = None) -> DataFrame:
    """Build the fact rows for the given days (default: all) from the staging tables. Returns data is optional.

    Reads of orders, lines and returns are partition-pruned, so the cost scales with the requested
    days rather than the full history, regardless of how the ids are distributed.
    """
    orders = warehouse.clean(
        "orders", all_rows if days is None else build_day_partition_filter(days)
    )
    dimension = warehouse.read("dim_customer_scd")
    if days:
        dimension = dimension.filter(
            f"valid_from <= DATE '{max(days)}' AND valid_to >= DATE '{min(days)}'"
        )
    headers = facts.build_order_headers(orders, dimension)
    lines, returns = _read_lines_and_returns(warehouse, orders, days)
    # Force a sort-merge join: staged lines compress so well that Spark would otherwise broadcast millions of rows.
    return facts.build_sales_fact(
        lines.hint("merge"), headers, warehouse.clean("products"), returns
    )


def _read_lines_and_returns(
    warehouse: Warehouse, orders: DataFrame, days: Collection[date] | None
) -> tuple[DataFrame, DataFrame | None]:
    """Read a superset of the lines and returns of ``orders`` on ``days``. Rows with no partition day are fetched by key."""
    partition_days = None if days is None else warehouse.moved_orders.filed_days(days)
    if partition_days is None:
        return warehouse.clean("order_items"), warehouse.returns()

    required_columns = EXPORT_SCHEMAS["order_items"].required
    unassigned_lines = materialize(
        _read_unassigned_lines(warehouse, orders.filter(facts.COMPLETED_FILTER)).select(
            *required_columns
        ),
        COMPACT_WRITE_OPTIONS,
    )
    lines = (
        warehouse.clean("order_items", build_day_partition_filter(partition_days))
        .select(*required_columns)
        .unionByName(unassigned_lines)
    )
    if not warehouse.staging("returns").exists():
        return lines, None
    unassigned_ids = unassigned_lines.select("order_item_id")
    unassigned_returns = warehouse.clean(
        "returns",
        lambda df: lookup_join(
            unfiled(df), unassigned_ids, "order_item_id", "left_semi"
        ),
    )
    return lines, warehouse.clean(
        "returns", build_day_partition_filter(partition_days)
    ).unionByName(unassigned_returns)


def _read_unassigned_lines(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read the lines with no partition day, filtering by the keys of ``orders`` only if the lines outnumber them."""
    if warehouse.staging("order_items").unfiled_rows() <= orders.count():
        return warehouse.clean("order_items", unfiled)
    order_filter = key_filter(orders, "order_id")
    return warehouse.clean("order_items", lambda df: order_filter(unfiled(df)))


def read_daily_totals(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Read each day's row count, returned units and net revenue from the fact table, with zeros for empty days.

    The result is an in-memory snapshot with one row per day, so later writes do not affect it.
    """
    fact_by_day = warehouse.fact(days).groupBy("order_date")
    totals_by_day = {
        row[0]: row
        for row in fact_by_day.agg(
            F.count("*"), *kpis.build_measure_aggregates("qte_retournee", "ca_net")
        ).collect()
    }
    return create_local_df(
        warehouse.spark,
        [totals_by_day.get(day, (day, 0, 0, 0)) for day in days],
        _TOTALS_SCHEMA,
    )


def load_days(
    warehouse: Warehouse,
    days: Collection[date],
    *,
    fact: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite and audit the given days, and return their totals from ``read_daily_totals``.

    Pass ``fact`` to load precomputed rows. Reusing a ``run_id`` overwrites its audit rows instead
    of appending, which makes micro-batch retries idempotent.
    """
    days = sorted(set(days))
    with scratch_scope(warehouse.spark):
        warehouse.fct_sales.replace_days(
            build_fact(warehouse, days) if fact is None else fact, days
        )
    totals = audit_days(warehouse, days, run_id or _generate_run_id())
    warehouse.stale_days.settle_days(days)
    return totals


def audit_days(warehouse: Warehouse, days: Collection[date], run_id: str) -> DataFrame:
    """Write an audit row with each day's stored row count, and return the totals from ``read_daily_totals``."""
    totals = read_daily_totals(warehouse, days)
    audit = totals.select(
        F.col("order_date").alias("run_ds"),
        F.lit("fct_sales").alias("table_name"),
        F.col("rows").alias("rows_loaded"),
        F.lit("success").alias("status"),
        F.date_trunc("second", F.current_timestamp()).alias("logged_at"),
        F.lit(run_id).alias("run_id"),
    )
    warehouse.audit_runs.replace(audit.coalesce(1), run_id=[run_id])
    log.info("fct_sales: %s loaded %d days", run_id, len(days))
    return totals


def load_day(warehouse: Warehouse, day: date | str) -> DataFrame:
    """Overwrite and audit one day. Raise ``ValueError`` if ``day`` is missing or malformed."""
    return load_days(warehouse, [as_day(day)])


def backfill(
    warehouse: Warehouse,
    first: date | str,
    last: date | str,
    *,
    resume: bool = False,
    days_per_step: int | None = None,
    run_id: str | None = None,
) -> list[date]:
    """Load every day in an inclusive range and return the days loaded. The mart is not refreshed.

    With ``resume``, days that have an audit row are skipped; a day that was written but not audited
    is overwritten. ``days_per_step`` limits the work lost on failure, at the cost of one pass per step.
    """
    days = day_range(first, last)
    if resume and warehouse.has("audit_runs"):
        audited_days = set(
            collect_distinct_values(
                warehouse.read("audit_runs").filter(build_date_filter("run_ds", days)),
                "run_ds",
            )
        )
        days = [day for day in days if day not in audited_days]
    run_id = run_id or _generate_run_id()
    step = days_per_step or len(days) or 1
    for start in range(0, len(days), step):
        load_days(
            warehouse, days[start : start + step], run_id=f"{run_id}-from-{days[start]}"
        )
    return days


def refresh_mart(warehouse: Warehouse, months: Collection[str] | None = None) -> None:
    """Rebuild the mart from the fact table. The mart is empty if the fact table does not exist.

    Given ``months`` such as ``2024-07``, only those months are read and recomputed.
    """
    if months is None or not warehouse.has("sales_monthly"):
        write_mart(warehouse, warehouse.fact())
    else:
        write_mart(warehouse, warehouse.fact(days_in_months(months)), months)


def write_mart(
    warehouse: Warehouse, fact: DataFrame, months: Collection[str] | None = None
) -> None:
    """Overwrite the mart with the monthly totals of ``fact``, either in full or only for the ``months`` it covers."""
    mart = kpis.compute_monthly_sales(
        fact, warehouse.read("dim_date") if warehouse.has("dim_date") else None
    )
    if months is not None:
        mart = (
            warehouse.read("sales_monthly")
            .filter(~F.col("year_month").isin(list(months)))
            .unionByName(mart)
        )
    warehouse.sales_monthly.replace(mart)


def _generate_run_id() -> str:
    return f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
