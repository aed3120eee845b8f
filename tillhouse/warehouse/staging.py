"""Staging tables that hold the typed rows of each source, split into valid and rejected rows.

Orders, order items and returns are partitioned by order month and sorted by order date within each
file. A read for specific days therefore prunes the other months and skips the Parquet pages of the
other days. Rows whose order is unknown, or has several dates, have no partition day and go to the
null partition.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import RowFilter, all_rows, collect_distinct_values
from tillhouse.functions.dates import get_distinct_months, build_date_filter, year_month
from tillhouse.operators.joins import lookup_join, upsert_by_key
from tillhouse.operators.validation import REJECT_REASON_COLUMN
from tillhouse.plans.cleaning import DUPLICATE_REASONS, build_quarantine_records
from tillhouse.sources.exports import BUSINESS_KEYS, EXPORT_SCHEMAS
from tillhouse.storage.table import Table, no_dictionary_options

# The column that identifies the delivery (ingestion batch) a row arrived in.
DELIVERY_COLUMN = "stage_delivery"
# The delivery name for a full export, as opposed to a later incremental load.
FULL_EXPORT_DELIVERY = "export"
# The date column that determines a row's partition, and the sources that have it.
PARTITION_DAY_COLUMN = "stage_day"
DAY_PARTITIONED_SOURCES = ("orders", "order_items", "returns")

_OUTCOME, _MONTH = "stage_outcome", "stage_month"
_ROW_ID_COLUMNS = [DELIVERY_COLUMN, "src_row"]
# Row numbers and IDs are increasing, so delta encoding halves the file size, while a dictionary would only overflow.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    **no_dictionary_options("src_row", "received_at", *BUSINESS_KEYS),
}
# Zstd level 1 is about as fast as Snappy and produces smaller files.
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Keep pages small: a file may hold only a few thousand rows per day, and a page is the smallest unit a read can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "5000"}


def build_day_partition_filter(days: Collection[date]) -> RowFilter:
    """Build a filter that selects the rows whose partition day is in ``days``."""
    return lambda rows: rows.filter(
        F.col(_MONTH).isin(get_distinct_months(days))
        & build_date_filter(PARTITION_DAY_COLUMN, days)
    )


def unfiled(rows: DataFrame) -> DataFrame:
    """Return the rows that have no partition day."""
    return rows.filter(F.col(_MONTH).isNull())


class StagingTable:
    """The validated rows of one source, partitioned by validation outcome and delivery, and sorted by key.

    Valid and rejected rows are written in one pass, and reading either does not scan the other.
    A row later found to duplicate a row of another delivery is not rewritten. It is recorded in a
    small tombstone table of displaced rows, which is applied at read time.

    Reads accept a ``row_filter``, which is pushed down to the scan before any join.
    """

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.source = source
        self._is_filed = source in DAY_PARTITIONED_SOURCES
        self._rows = Table(
            spark,
            f"{root}/stg_{source}",
            dict.fromkeys(
                [_OUTCOME, *[_MONTH] * self._is_filed, DELIVERY_COLUMN], "string"
            ),
            sorted_by=[
                *[PARTITION_DAY_COLUMN] * self._is_filed,
                EXPORT_SCHEMAS[source].key,
            ],
            options=_DELTA_ENCODING_OPTIONS | _FAST_ZSTD_OPTIONS | _SMALL_PAGE_OPTIONS,
        )
        self._displaced = Table(
            spark, f"{root}/stg_{source}_displaced", {"displaced_by": "string"}
        )

    def exists(self) -> bool:
        """Return whether any data has been staged."""
        return self._rows.exists()

    def store_export(self, validated_df: DataFrame) -> None:
        """Overwrite all deliveries with a full export.

        Order items and returns without a ``PARTITION_DAY_COLUMN`` go to the null partition.
        """
        self._rows.replace(self._placed(validated_df, FULL_EXPORT_DELIVERY))
        self._displaced.clear()

    def store_delivery(self, validated_df: DataFrame, delivery: str) -> None:
        """Write a delivery, overwriting any existing delivery of the same name."""
        self._rows.replace(
            self._placed(validated_df, delivery), **{DELIVERY_COLUMN: [delivery]}
        )

    def store_displaced(self, rows: DataFrame, delivery: str) -> None:
        """Write tombstones (delivery, ``src_row`` and key) for the duplicates found when staging ``delivery``."""
        self._displaced.replace(
            rows.withColumn("displaced_by", F.lit(delivery)), displaced_by=[delivery]
        )

    def clear_rejects(self) -> None:
        """Delete the rows that failed validation."""
        self._rows.clear(**{_OUTCOME: ["rejected"]})

    def as_delivered(self) -> DataFrame:
        """Return all rows with their delivery and their reject reason before cross-delivery deduplication."""
        return self._rows.read().drop(_OUTCOME, _MONTH, PARTITION_DAY_COLUMN)

    def checked(self) -> DataFrame:
        """Return all rows with their delivery and final reject reason."""
        if not self._displaced.exists():
            return self.as_delivered()
        duplicates_df = (
            self._repeats()
            .select(*_ROW_ID_COLUMNS, F.col(REJECT_REASON_COLUMN).alias("_repeat"))
            .distinct()
        )
        flagged_df = self.as_delivered().join(duplicates_df, _ROW_ID_COLUMNS, "left")
        return flagged_df.withColumn(
            REJECT_REASON_COLUMN, F.coalesce("_repeat", REJECT_REASON_COLUMN)
        ).drop("_repeat")

    def clean(
        self, row_filter: RowFilter = all_rows, *, before: str | None = None
    ) -> DataFrame:
        """Return the valid rows. Pass the latest delivery's name as ``before`` to get those valid before it was staged."""
        return self.filed(row_filter, before=before).drop(PARTITION_DAY_COLUMN)

    def filed(
        self, row_filter: RowFilter = all_rows, *, before: str | None = None
    ) -> DataFrame:
        """Return the same rows as ``clean``, including the partition day column."""
        return self._undisplaced("kept", row_filter, before).drop(
            _OUTCOME, DELIVERY_COLUMN, _MONTH, REJECT_REASON_COLUMN
        )

    def unfiled_rows(self) -> int:
        """Count the rows that were valid within their delivery and have no partition day. Reads no data columns."""
        return unfiled(self._rows.read().filter(F.col(_OUTCOME) == "kept")).count()

    def delivered_in(self, delivery: str) -> DataFrame:
        """Return the rows that were valid within one delivery, including any that have since been superseded."""
        return self._rows.read().filter(
            (F.col(_OUTCOME) == "kept") & (F.col(DELIVERY_COLUMN) == delivery)
        )

    def quarantined(self, deliveries: Collection[str] | None = None) -> DataFrame:
        """Return the rejected rows as quarantine records with their delivery."""
        quarantine_df = build_quarantine_records(
            self.source, self._undisplaced("rejected"), DELIVERY_COLUMN
        )
        if self._displaced.exists():
            quarantine_df = quarantine_df.union(
                build_quarantine_records(
                    self.source, self._repeats(), DELIVERY_COLUMN
                ).distinct()
            )
        return (
            quarantine_df
            if deliveries is None
            else quarantine_df.filter(F.col(DELIVERY_COLUMN).isin(list(deliveries)))
        )

    def deliveries_displaced_by(self, delivery: str) -> list[str]:
        """Return the deliveries that had rows marked as duplicates when ``delivery`` was staged."""
        return collect_distinct_values(
            self._displaced.read().filter(F.col("displaced_by") == delivery),
            DELIVERY_COLUMN,
        )

    def _placed(self, validated_df: DataFrame, delivery: str) -> DataFrame:
        is_valid = F.col(REJECT_REASON_COLUMN).isNull()
        rows = validated_df.withColumns(
            {
                _OUTCOME: F.when(is_valid, "kept").otherwise("rejected"),
                DELIVERY_COLUMN: F.lit(delivery),
            }
        )
        if not self._is_filed:
            return rows
        if PARTITION_DAY_COLUMN not in rows.columns:
            return rows.withColumns(
                {
                    PARTITION_DAY_COLUMN: F.lit(None).cast("date"),
                    _MONTH: F.lit(None).cast("string"),
                }
            )
        dated_df = rows.withColumn(
            PARTITION_DAY_COLUMN, F.when(is_valid, F.col(PARTITION_DAY_COLUMN))
        )
        if self.source == "order_items" or (self.source, delivery) == (
            "orders",
            FULL_EXPORT_DELIVERY,
        ):
            # Order items are already evenly distributed by the order date join, and a full orders export by its scan.
            # Skip the rebalance and let each task write its own files.
            return dated_df.withColumn(_MONTH, year_month(PARTITION_DAY_COLUMN))
        return _rebalance_by_month(dated_df)

    def _repeats(self) -> DataFrame:
        return self._displaced.read().withColumn(
            REJECT_REASON_COLUMN, F.lit(DUPLICATE_REASONS[self.source])
        )

    def _undisplaced(
        self, outcome: str, row_filter: RowFilter = all_rows, before: str | None = None
    ) -> DataFrame:
        rows = row_filter(
            self._rows.read().filter(
                (F.col(_OUTCOME) == outcome)
                & ~F.col(DELIVERY_COLUMN).eqNullSafe(before)
            )
        )
        if not self._displaced.exists():
            return rows
        tombstones_df = self._displaced.read().filter(
            ~F.col("displaced_by").eqNullSafe(before)
        )
        return rows.join(tombstones_df, _ROW_ID_COLUMNS, "left_anti")


class OrderStagingTable(StagingTable):
    """The staging table for orders, with active corrections stored separately and merged on read.

    A correction overrides every delivered row of its order, including rows that arrive later. Correcting
    an order therefore rewrites no delivered rows, and restaging the orders preserves all corrections.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "orders")
        self._fixes = Table(
            spark,
            f"{root}/stg_orders_fixed",
            {_MONTH: "string"},
            sorted_by=[PARTITION_DAY_COLUMN, "order_id"],
        )

    def merge_fixes(self, fixes_df: DataFrame, days: Collection[date]) -> None:
        """Upsert order corrections. ``days`` must cover their order dates and those of the corrections they replace."""
        if self._fixes.exists():
            existing_fixes_df = self._fixes.read().filter(
                F.col(_MONTH).isin(get_distinct_months(days))
            )
            fixes_df = upsert_by_key(existing_fixes_df, fixes_df, "order_id")
        self._fixes.replace(
            _rebalance_by_month(
                fixes_df.withColumn(PARTITION_DAY_COLUMN, F.col("order_date"))
            ),
            **{_MONTH: get_distinct_months(days)},
        )

    def checked(self) -> DataFrame:
        if not self._fixes.exists():
            return super().checked()
        return (
            super()
            .checked()
            .filter(F.col(REJECT_REASON_COLUMN).isNotNull())
            .unionByName(self.clean(), allowMissingColumns=True)
        )

    def filed(
        self, row_filter: RowFilter = all_rows, *, before: str | None = None
    ) -> DataFrame:
        delivered_df = super().filed(row_filter, before=before)
        if not self._fixes.exists():
            return delivered_df
        fixes_df = self._fixes.read()
        uncorrected_df = lookup_join(
            delivered_df, fixes_df.select("order_id"), "order_id", "left_anti"
        )
        return uncorrected_df.unionByName(
            row_filter(fixes_df).drop(_MONTH), allowMissingColumns=True
        )

    def _placed(self, validated_df: DataFrame, delivery: str) -> DataFrame:
        return super()._placed(
            validated_df.withColumn(PARTITION_DAY_COLUMN, F.col("order_date")), delivery
        )


def _rebalance_by_month(rows: DataFrame) -> DataFrame:
    # Rebalancing writes a small month to a single file and splits a large one across as many tasks as needed.
    return rows.withColumn(_MONTH, year_month(PARTITION_DAY_COLUMN)).hint(
        "rebalance", _MONTH
    )
