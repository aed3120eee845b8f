"""Storage layout and read access for the warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import RowFilter, all_rows, create_local_df
from tillhouse.plans.dimensions import CUSTOMER_COLUMNS
from tillhouse.plans.facts import AMOUNT_COLUMNS, FACT_COLUMNS, FACT_SCHEMA
from tillhouse.sources.exports import BUSINESS_KEYS, EXPORT_SCHEMAS
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.storage.table import (
    COMPACT_WRITE_OPTIONS,
    DailyTable,
    Table,
    UpsertTable,
)
from tillhouse.warehouse.day_notes import MovedOrderTracker, StaleDayTracker
from tillhouse.warehouse.staging import DELIVERY_COLUMN, OrderStagingTable, StagingTable

AUDIT_SCHEMA = "run_ds date, table_name string, rows_loaded bigint, status string, logged_at timestamp"

# The published tables and the columns exposed to analysts; None exposes all columns.
PUBLISHED_TABLES = {
    "dim_customer_scd": CUSTOMER_COLUMNS,
    "dim_product": None,
    "dim_date": None,
    "fct_sales": FACT_COLUMNS,
    "sales_monthly": None,
    "rejects": ("source", "src_row", "business_key", "reason", "rejected_at"),
    "audit_runs": ("run_ds", "table_name", "rows_loaded", "status", "logged_at"),
}


class Warehouse:
    """The tables under one root directory, on any file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}
        self._daily_tables: dict[str, DailyTable] = {}
        self.dim_customer_scd = UpsertTable(
            spark, f"{self.root}/dim_customer_scd", "customer_id"
        )
        self.dim_product = self.table("dim_product")
        self.dim_date = self.table("dim_date")
        self.fct_sales = self.daily_table("fct_sales", "order_date", AMOUNT_COLUMNS)
        self.sales_monthly = self.table("sales_monthly")
        self.rejects = self.table(
            "rejects", {"source": "string", DELIVERY_COLUMN: "string"}
        )
        self.audit_runs = self.table("audit_runs", {"run_id": "string"})
        self.stale_days = StaleDayTracker(self.table("stale_days"))
        self.moved_orders = MovedOrderTracker(self.table("moved_orders"))
        self._staging = {
            source: StagingTable(spark, self.root, source) for source in EXPORT_SCHEMAS
        }
        self._staging["orders"] = OrderStagingTable(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(
        self,
        name: str,
        partitions: Mapping[str, str] | None = None,
        sorted_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a table under the root, whether or not it exists yet."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", partitions, sorted_by=sorted_by
            )
        return self._tables[name]

    def daily_table(
        self,
        name: str,
        date_column: str,
        derived_columns: Mapping[str, str] | None = None,
    ) -> DailyTable:
        """Return a handle to a table under the root that is overwritten per day, based on ``date_column``."""
        if name not in self._daily_tables:
            id_columns = (*BUSINESS_KEYS, "customer_sk")
            self._daily_tables[name] = DailyTable(
                self.spark,
                f"{self.root}/{name}",
                date_column,
                derived=derived_columns,
                ids=id_columns,
            )
        return self._daily_tables[name]

    def raw(self, source: str) -> Table:
        """Return the raw table that holds a source's extracted, untyped rows."""
        name = f"raw_{source}"
        return self._tables.setdefault(
            name,
            Table(self.spark, f"{self.root}/{name}", options=COMPACT_WRITE_OPTIONS),
        )

    def staging(self, source: str) -> StagingTable:
        """Return the staging table that holds a source's typed and validated rows."""
        return self._staging[source]

    def clean(self, source: str, row_filter: RowFilter = all_rows) -> DataFrame:
        """Return a source's staged rows that passed validation, optionally filtered by ``row_filter``."""
        return self.staging(source).clean(row_filter)

    def returns(self) -> DataFrame | None:
        """Read the valid rows of the ``returns`` source, or return ``None`` if it was never staged."""
        return self.clean("returns") if self.staging("returns").exists() else None

    def has(self, name: str) -> bool:
        """Return whether a published table exists."""
        return getattr(self, name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a published table without its internal metadata columns."""
        columns = PUBLISHED_TABLES[name]
        df = getattr(self, name).read()
        return df.select(*columns) if columns else df

    def fact(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the sales fact table, optionally restricted to ``days``. It is empty before the first load."""
        if not self.has("fct_sales"):
            return create_local_df(self.spark, [], FACT_SCHEMA)
        return (
            self.read("fct_sales")
            if days is None
            else self.fct_sales.read_days(days).select(*FACT_COLUMNS)
        )

    def register_views(self) -> list[str]:
        """Register the existing published tables as temporary views for ``spark.sql`` and return their names."""
        table_names = [name for name in PUBLISHED_TABLES if self.has(name)]
        for name in table_names:
            self.read(name).createOrReplaceTempView(name)
        return table_names
