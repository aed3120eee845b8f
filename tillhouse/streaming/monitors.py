"""Streaming jobs that monitor the volume and quality of incoming data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import collect_distinct_values, union_all
from tillhouse.functions.dates import build_date_filter
from tillhouse.operators.ordering import count_events_in_window
from tillhouse.operators.validation import REJECT_REASON_COLUMN, kept
from tillhouse.plans import cleaning
from tillhouse.plans.facts import COMPLETED_FILTER
from tillhouse.storage.table import DailyTable, Table
from tillhouse.streaming.batches import (
    Inbox,
    build_small_state_session,
    start_streaming_aggregate,
    start_foreach_batch,
)
from tillhouse.warehouse.store import Warehouse

LATE_THRESHOLD_DAYS = 2
MATCH_WINDOW_HOURS = 24

# Sources with only row-level validation rules, so later data never changes a row's result.
_ROW_VALIDATORS = {
    "customer_changes": cleaning.check_customer_changes,
    "products": cleaning.check_products,
    "orders": cleaning.check_orders,
}


def get_daily_orders_table(warehouse: Warehouse) -> Table:
    """Return the table of order counts maintained by ``start_daily_orders``."""
    return warehouse.table("daily_orders")


def start_daily_orders(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Count valid orders per day and channel, with completion rate and late arrivals.

    The state store holds one entry per day and channel, regardless of order volume.
    """
    orders = kept(
        cleaning.check_orders(
            inbox.read(build_small_state_session(warehouse.spark), "orders")
        )
    )
    counts = orders.groupBy("order_date", "channel").agg(
        F.expr("count(*) AS order_rows"),
        F.expr(f"count_if({COMPLETED_FILTER}) AS completed_rows"),
        F.expr(
            f"count_if(datediff(date(received_at), order_date) >= {LATE_THRESHOLD_DAYS}) AS late_rows"
        ),
    )
    rates = counts.withColumn("completion_rate", F.expr("completed_rows / order_rows"))
    return start_streaming_aggregate(
        warehouse, inbox, "daily_orders", rates, get_daily_orders_table(warehouse)
    )


def get_reject_rates_table(warehouse: Warehouse) -> Table:
    """Return the table of reject rates maintained by ``start_reject_monitor``."""
    return warehouse.table("reject_rates")


def start_reject_monitor(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Track the reject rate of customer changes, products and orders over seven-day sliding windows."""
    spark = build_small_state_session(warehouse.spark)
    validation_results = union_all(
        validate(inbox.read(spark, source)).select(
            F.lit(source).alias("source"), "received_at", REJECT_REASON_COLUMN
        )
        for source, validate in _ROW_VALIDATORS.items()
    )
    counts = validation_results.groupBy(
        "source", F.window("received_at", "7 days", "1 day")
    ).agg(
        F.count("*").alias("received_rows"),
        F.count(REJECT_REASON_COLUMN).alias("rejected_rows"),
    )
    rates = counts.selectExpr(
        "source",
        "date(window.start) AS period_start",
        "received_rows",
        "rejected_rows",
        "rejected_rows / received_rows AS rejected_share",
    )
    return start_streaming_aggregate(
        warehouse, inbox, "reject_monitor", rates, get_reject_rates_table(warehouse)
    )


def get_line_match_table(warehouse: Warehouse) -> DailyTable:
    """Return the output table of ``start_line_match``, partitioned by order arrival date."""
    return warehouse.daily_table("order_line_match", "arrival_day")


def start_line_match(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """For each completed order, count the raw order lines that arrived within a day of it.

    A stream-stream join would pair every duplicate of an order with every line, and would not emit the
    latest orders until a later row advanced the watermark. Instead, both streams are written to one arrival
    log, and each micro-batch recomputes the orders that arrived within a day of any of its rows.
    """
    spark = warehouse.spark
    orders = kept(cleaning.check_orders(inbox.read(spark, "orders"))).filter(
        COMPLETED_FILTER
    )
    arrivals = union_all(
        [
            orders.select("order_id", "received_at", "src_row", "order_date"),
            inbox.read(spark, "order_items")
            .filter("order_id IS NOT NULL")
            .select("order_id", "received_at"),
        ]
    ).withColumn("arrival_day", F.to_date("received_at"))
    arrival_log = warehouse.table("order_line_arrivals", {"batch": "string"})

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Lines have a null src_row here, so an order's lines with the same timestamp aggregate to one row with a count.
        entries = (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .withColumn("batch", F.lit(batch_id))
        )
        arrival_log.replace(
            entries.sortWithinPartitions("batch", "arrival_day"), batch=[batch_id]
        )
        log_df = arrival_log.read()
        days = _include_adjacent_days(
            collect_distinct_values(
                log_df.filter(F.col("batch") == batch_id), "arrival_day"
            )
        )
        affected_orders = (
            log_df.filter(build_date_filter("arrival_day", days))
            .filter("src_row IS NOT NULL")
            .drop("count", "batch")
        )
        lines = log_df.filter(
            build_date_filter("arrival_day", _include_adjacent_days(days))
        ).filter("src_row IS NULL")
        matched = count_events_in_window(
            affected_orders,
            lines,
            "order_id",
            "received_at",
            MATCH_WINDOW_HOURS,
            "lines_on_time",
        )
        result = matched.drop("received_at").withColumn(
            "lines_missing", F.expr("lines_on_time = 0")
        )
        get_line_match_table(warehouse).replace_days(result, days)

    return start_foreach_batch(warehouse, inbox, "line_match", arrivals, process_batch)


def _include_adjacent_days(days: Collection[date]) -> list[date]:
    return sorted(
        {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}
    )
