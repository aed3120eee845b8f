"""Schemas, column validation and lazy loading for the raw exports.

All columns of a raw table are strings, except ``src_row``, the row's unique position in its export,
and the optional arrival timestamp ``received_at``. Missing values are null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import as_day
from tillhouse.functions.text import replace_missing_with_null


@dataclass(frozen=True)
class ExportSchema:
    """The required and optional columns of an export. The first required column is the business key."""

    required: tuple[str, ...]
    usual_extras: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the business key column."""
        return self.required[0]

    @property
    def columns(self) -> tuple[str, ...]:
        """``src_row`` followed by the required columns."""
        return "src_row", *self.required

    @property
    def schema(self) -> str:
        """The DDL schema of an incoming Parquet file."""
        string_fields = [f"{name} string" for name in self.required + self.usual_extras]
        return ", ".join(
            ["src_row bigint", *string_fields, "received_at timestamp_ntz"]
        )


_ORDERS_SCHEMA = ExportSchema(
    ("order_id", "customer_id", "order_date", "status", "channel")
)

EXPORT_SCHEMAS = {
    "customers": ExportSchema(
        ("customer_id", "full_name", "email", "country", "segment", "signup_date")
    ),
    "customer_changes": ExportSchema(("customer_id", "change_date", "new_segment")),
    "products": ExportSchema(
        ("product_id", "category", "unit_cost", "list_price"),
        ("product_name", "description"),
    ),
    "orders": _ORDERS_SCHEMA,
    "order_items": ExportSchema(
        (
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount_pct",
        )
    ),
    "returns": ExportSchema(
        ("return_id", "order_item_id", "qty_returned", "return_date"), ("return_note",)
    ),
    "order_fixes": _ORDERS_SCHEMA,
}

# The exports required by every curation run. Order fixes are delivered separately.
SOURCES = (
    "customers",
    "customer_changes",
    "products",
    "orders",
    "order_items",
    "returns",
)
CUSTOMER_SOURCES = ("customers", "customer_changes")
BUSINESS_KEYS = tuple(
    dict.fromkeys(export_schema.key for export_schema in EXPORT_SCHEMAS.values())
)


def require_columns(source: str, columns: Collection[str]) -> None:
    """Raise ``ValueError`` if any required column of the source is missing from ``columns``."""
    if missing_columns := [
        name for name in EXPORT_SCHEMAS[source].required if name not in columns
    ]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_columns)}")


class Exports:
    """Raw tables keyed by source name. Each is loaded lazily on first access."""

    def __init__(self, load_source: Callable[[str], DataFrame]):
        self._open_source = load_source
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str) -> Exports:
        """Exports stored as ``<folder>/<source>_raw.parquet``."""

        def load_source(source: str) -> DataFrame:
            raw_df = spark.read.parquet(f"{base_dir}/{source}_raw.parquet")
            require_columns(source, raw_df.columns)
            return replace_missing_with_null(raw_df)

        return cls(load_source)

    def __getitem__(self, source: str) -> DataFrame:
        if source not in self._opened:
            self._opened[source] = self._open_source(source)
        return self._opened[source]

    def received_before(
        self, day: date | str, sources: Collection[str] = tuple(EXPORT_SCHEMAS)
    ) -> Exports:
        """Filter the given sources (all by default) to rows received before ``day``, leaving the rest unfiltered."""
        before_cutoff = f"received_at < {_midnight_literal(day)}"
        return Exports(
            lambda source: (
                self[source].filter(before_cutoff)
                if source in sources
                else self[source]
            )
        )

    def received_since(self, day: date | str) -> Exports:
        """Filter all sources to rows received on or after ``day``."""
        return Exports(
            lambda source: self[source].filter(
                f"received_at >= {_midnight_literal(day)}"
            )
        )


def _midnight_literal(day: date | str) -> str:
    return f"TIMESTAMP_NTZ '{as_day(day)} 00:00:00'"
