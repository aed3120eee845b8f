"""Streaming jobs that incrementally update the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import run_concurrently, collect_distinct_values, create_local_df
from tillhouse.functions.dates import get_distinct_months
from tillhouse.operators.skipping import key_filter
from tillhouse.plans import dimensions, facts, kpis
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.streaming.batches import Inbox, start_foreach_batch
from tillhouse.warehouse import curation, deliveries, loading
from tillhouse.warehouse.store import Warehouse

# Value of the ``step`` column for the totals accumulated before the latest returns micro-batch.
_BASELINE_STEP = "earlier"


def start_fact_load(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Stage incoming orders and reload each day for which the micro-batch has a completed order.

    Each day is rebuilt from all staged orders, so a late-arriving order never erases earlier ones.
    Requires staged products and order lines, and a published customer dimension.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        orders = deliveries.stage_delivery(warehouse, "orders", batch_df, batch_id)
        days = collect_distinct_values(
            orders.filter(facts.COMPLETED_FILTER), "order_date"
        )
        run_concurrently(
            warehouse.spark,
            lambda: curation.extend_calendar(warehouse, orders),
            lambda: loading.load_days(warehouse, days, run_id=batch_id),
        )
        loading.refresh_mart(warehouse, get_distinct_months(days))

    return start_foreach_batch(
        warehouse,
        inbox,
        "fact_load",
        inbox.read(warehouse.spark, "orders"),
        process_batch,
    )


def start_line_cleaning(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Validate incoming order lines against the staged products and stage them.

    Deduplication keeps the lowest ``src_row``, whereas ``dropDuplicates`` would keep the first row to
    arrive. An already staged row is quarantined if a duplicate with a lower ``src_row`` arrives later.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deliveries.stage_delivery(warehouse, "order_items", batch_df, batch_id)

    return start_foreach_batch(
        warehouse,
        inbox,
        "line_cleaning",
        inbox.read(warehouse.spark, "order_items"),
        process_batch,
    )


def start_customer_history(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Merge incoming segment changes, which may arrive out of order, into the customer dimension.

    Requires staged customers. A missing dimension is initialized with one version per customer. Each
    micro-batch writes only the affected customers; the next curation or compaction consolidates these writes.
    """
    if not warehouse.has("dim_customer_scd"):
        schema = (
            "src_row bigint, customer_id string, change_date date, new_segment string"
        )
        initial_dimension = dimensions.build_customer_dimension(
            warehouse.clean("customers"), create_local_df(warehouse.spark, [], schema)
        )
        warehouse.dim_customer_scd.replace(initial_dimension)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deliveries.merge_customer_history(warehouse, batch_id, changes=batch_df)

    return start_foreach_batch(
        warehouse,
        inbox,
        "customer_history",
        inbox.read(warehouse.spark, "customer_changes"),
        process_batch,
    )


def get_sold_lines_table(warehouse: Warehouse) -> Table:
    """Return the table of sales before returns, which ``start_returns_mart`` uses to look up returned lines."""
    return warehouse.table("sold_lines", sorted_by=["order_item_id"])


def prepare_returns_mart(warehouse: Warehouse) -> None:
    """Write the sold lines and their monthly mart. Rerun between micro-batches if orders, lines or products change."""
    headers = facts.build_order_headers(warehouse.clean("orders"))
    lines = facts.sold_lines(
        warehouse.clean("order_items").hint("merge"),
        headers,
        warehouse.clean("products"),
    )
    table = get_sold_lines_table(warehouse)
    table.replace(
        lines.select(
            "order_item_id",
            "order_date",
            "quantity",
            "unit_price",
            "discount_pct",
            "unit_cost",
        )
    )
    _get_mart_deltas_table(warehouse).replace(
        _compute_monthly_sales(table.read(), warehouse.returns()).withColumn(
            "step", F.lit(_BASELINE_STEP)
        )
    )
    publish_mart_deltas(warehouse)


def start_returns_mart(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Stage incoming returns and update the mart for the months in which the returned lines were ordered.

    Each micro-batch aggregates only the affected lines, before and after its returns, and adds the
    delta to the mart. The latest delta is stored separately so that retries are idempotent.
    """
    if not (
        _get_mart_deltas_table(warehouse).exists() and warehouse.has("sales_monthly")
    ):
        prepare_returns_mart(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        line_filter = key_filter(
            deliveries.stage_delivery(warehouse, "returns", batch_df, batch_id),
            "order_item_id",
        )
        lines = materialize(line_filter(get_sold_lines_table(warehouse).read()))
        returns = warehouse.staging("returns")
        deltas_table = _get_mart_deltas_table(warehouse)
        before, after = (
            _compute_monthly_sales(lines, returns.clean(line_filter, before=cutoff))
            for cutoff in (batch_id, None)
        )
        delta = after.union(
            before.select("year_month", *(-F.col(name) for name in kpis.MEASURES))
        )
        baseline = _sum_deltas(deltas_table.read().filter(F.col("step") != batch_id))
        deltas_table.replace(
            baseline.withColumn("step", F.lit(_BASELINE_STEP)).union(
                delta.withColumn("step", F.lit(batch_id))
            )
        )
        publish_mart_deltas(warehouse)

    return start_foreach_batch(
        warehouse,
        inbox,
        "returns_mart",
        inbox.read(warehouse.spark, "returns"),
        process_batch,
    )


def publish_mart_deltas(warehouse: Warehouse) -> None:
    """Overwrite the mart with the baseline totals plus the delta of the latest returns micro-batch."""
    warehouse.sales_monthly.replace(
        _sum_deltas(_get_mart_deltas_table(warehouse).read())
    )


def _get_mart_deltas_table(warehouse: Warehouse) -> Table:
    return warehouse.table("sales_monthly_steps")


def _compute_monthly_sales(lines: DataFrame, returns: DataFrame | None) -> DataFrame:
    return kpis.compute_monthly_sales(
        facts.with_amounts(facts.with_claimed_qty(lines, returns))
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("year_month").agg(
        *(F.sum(name).alias(name) for name in kpis.MEASURES)
    )
