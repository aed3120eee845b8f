"""Two small marker tables that track changes to the staged orders by day.

Their size is bounded by the calendar, so both are read in full.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import collect_distinct_values, create_local_df
from tillhouse.functions.dates import build_date_filter
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.table import Table


class _MarkerTable:
    schema: str

    def __init__(self, table: Table):
        self._table = table

    def read(self) -> DataFrame:
        """Return all markers, or an empty DataFrame if the table does not exist."""
        return self._table.read() if self._table.exists() else self._frame([])

    def reset(self) -> None:
        """Delete all markers."""
        self._table.clear()

    def _frame(self, rows: list[tuple]) -> DataFrame:
        return create_local_df(self._table.spark, rows, self.schema)

    def _add(self, markers: DataFrame) -> None:
        self._table.replace(self.read().union(markers).distinct().coalesce(1))

    def _remove(self, condition: Column) -> None:
        if self._table.exists():
            self._table.replace(self._table.read().filter(~condition))


class StaleDayTracker(_MarkerTable):
    """Tracks the days whose staged rows have changed since their last load, and the cause of each change."""

    schema = "day date, cause string"

    def mark(self, days: Collection[date], cause: str) -> None:
        """Mark the given days as stale because of a fix export or a delivery."""
        self._add(self._frame([(day, cause) for day in days]))

    def caused_by(self, cause: str) -> list[date]:
        """Return the days that are still stale for the given cause."""
        return collect_distinct_values(
            self.read().filter(F.col("cause") == cause), "day"
        )

    def settle_days(self, days: Collection[date]) -> None:
        """Clear the markers for days that have been loaded."""
        self._remove(build_date_filter("day", days))

    def settle_cause(self, cause: str) -> None:
        """Clear the markers for a cause whose remaining days were found to be unchanged."""
        self._remove(F.col("cause") == cause)


class MovedOrderTracker(_MarkerTable):
    """Maps an order date to the other partitions that hold its lines and returns after an order's date changed.

    A marker with null dates means that they may be in any partition.
    """

    schema = "day date, filed_day date"

    def note(self, orders: DataFrame, previous_orders: DataFrame) -> None:
        """Record the date changes between ``orders`` and ``previous_orders``, joined on ``order_id``."""
        current_days = orders.selectExpr("order_id", "order_date AS day").distinct()
        previous_days = previous_orders.selectExpr(
            "order_id", "order_date AS filed_day"
        ).distinct()
        self._add(
            lookup_join(
                current_days,
                previous_days,
                "order_id",
                "inner",
                condition="day <> filed_day",
            ).drop("order_id")
        )

    def lose_track(self) -> None:
        """Disable partition pruning for loads of lines and returns until both have been restaged."""
        self._add(self._frame([(None, None)]))

    def filed_days(self, days: Collection[date]) -> set[date] | None:
        """Return the partitions that may hold lines of orders on ``days``, or ``None`` if a full scan is needed."""
        if not self._table.exists():
            return set(days)
        markers = self._table.read().filter(
            build_date_filter("day", days) | F.col("day").isNull()
        )
        other_partition_days = {
            row.filed_day for row in markers.select("filed_day").distinct().collect()
        }
        return None if None in other_partition_days else {*days, *other_partition_days}
