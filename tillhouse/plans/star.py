"""The full star schema, derived from the raw exports without writing it to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.validation import kept
from tillhouse.plans import cleaning, dimensions, facts
from tillhouse.sources.exports import EXPORT_SCHEMAS, Exports


class StarSchema:
    """Query plans for every table in the schema. A source is opened only if a requested table needs it.

    The fact table has several variants, from ``sold_lines`` to the full ``fact``, so that a report
    runs only the joins it needs. Each variant joins the order lines to the product catalogue once,
    for price, cost and category together. The lines are shuffled at most three times: by line,
    by product and by order.
    """

    def __init__(self, exports: Exports):
        self.exports = exports
        self._checked: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> StarSchema:
        """The schema of the exports stored as ``<folder>/<source>_raw.parquet``."""
        return cls(Exports.from_parquet(spark, folder))

    def checked(self, source: str) -> DataFrame:
        """Return all rows of a source, cast to their types, with a reject reason on invalid rows."""
        if source not in self._checked:
            raw_df = self.exports[source]
            self._checked[source] = cleaning.validate_source(
                source, raw_df, lambda parent: kept(self.checked(parent))
            )
        return self._checked[source]

    def clean(self, source: str) -> DataFrame:
        """Return the rows of a source that pass its validation rules."""
        if source not in self._clean:
            deduplicated_df = cleaning.deduplicate_source(source, self.exports[source])
            self._clean[source] = kept(
                cleaning.validate_source(source, deduplicated_df, self.clean)
            )
        return self._clean[source]

    @cached_property
    def valid_returns(self) -> DataFrame:
        """Returns validated without the orphan check, intended for joining to clean order lines."""
        return kept(
            cleaning.validate_returns(
                cleaning.deduplicate_source("returns", self.exports["returns"]), None
            )
        )

    @cached_property
    def keyed_versions(self) -> DataFrame:
        """Each customer version's segment and validity period. Access triggers surrogate key assignment."""
        return dimensions.keyed_versions(
            self.clean("customers"), self.clean("customer_changes")
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension: ``keyed_versions`` enriched with customer attributes."""
        return dimensions.with_customer_details(
            self.keyed_versions, self.clean("customers")
        )

    @cached_property
    def effective_versions(self) -> DataFrame:
        """Customer versions that are valid for at least one day, with provisional surrogate keys."""
        return dimensions.effective_versions(
            self.clean("customers"), self.clean("customer_changes")
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension, built from the clean products."""
        return dimensions.build_product_dimension(self.clean("products"))

    @cached_property
    def dim_date(self) -> DataFrame:
        """The date dimension, covering the date range of the clean orders."""
        return dimensions.build_calendar_dimension(self.clean("orders"))

    @cached_property
    def purchases(self) -> DataFrame:
        """Lines of completed orders with no fan-out from duplicate products, for queries that ignore duplicates."""
        return self._sold(with_costs=False)

    @cached_property
    def sold_lines(self) -> DataFrame:
        """Fact rows with their ``category``, but without returns, amounts or customer versions."""
        return self._sold()

    @cached_property
    def sales(self) -> DataFrame:
        """``sold_lines`` with returns and amounts."""
        return facts.with_amounts(self._sold(with_returns=True))

    @cached_property
    def first_sales(self) -> DataFrame:
        """One row per sold line, using its first order record, with ``category`` and returned units but no amounts."""
        lines_df = self._sold(with_returns=True, with_costs=False, first_orders=True)
        return lines_df.withColumn(
            "qty_returned", facts.compute_returned_units("qty_claimed")
        )

    @cached_property
    def flagged_sales(self) -> DataFrame:
        """Sales with the ``price_filled`` and ``cost_unknown`` flags, which mark imputed values."""
        return self.sales

    @cached_property
    def segmented_sales(self) -> DataFrame:
        """``sales`` with segments and provisional customer keys, which are null wherever the final keys are null."""
        return facts.with_amounts(
            self._sold(lambda: self.effective_versions, with_returns=True)
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact table as stored in the warehouse."""
        lines_df = self._sold(lambda: self.keyed_versions, with_returns=True)
        return facts.with_amounts(lines_df).select(*facts.FACT_COLUMNS)

    def _sold(
        self,
        get_versions: Callable[[], DataFrame | None] = lambda: None,
        *,
        with_returns: bool = False,
        with_costs: bool = True,
        first_orders: bool = False,
    ) -> DataFrame:
        # Opening a source lists its files and reads a footer, so build the join inputs concurrently.
        lines_df, claimed_qty_df, catalogue_df, orders_df, versions_df = (
            run_concurrently(
                SparkSession.active(),
                self._first_lines,
                lambda: (
                    facts.sum_claimed_qty_per_line(self.valid_returns)
                    if with_returns
                    else None
                ),
                partial(self._catalogue, with_costs),
                partial(self.clean, "orders"),
                get_versions,
            )
        )
        if with_returns:
            # Deduplication leaves the lines unique and partitioned by the join key, so they are not reshuffled.
            lines_df = lines_df.join(claimed_qty_df, "order_item_id", "left")
        valid_lines_df = kept(
            cleaning.validate_order_items(lines_df, catalogue_df)
        ).drop("src_row")
        headers_df = facts.build_order_headers(orders_df, versions_df)
        if first_orders:
            headers_df = facts.get_first_order_per_key(headers_df, "order_id")
        return lookup_join(valid_lines_df, headers_df, "order_id", "inner")

    def _first_lines(self) -> DataFrame:
        lines_df = self.exports["order_items"].select(
            *EXPORT_SCHEMAS["order_items"].columns
        )
        return cleaning.deduplicate_source("order_items", lines_df)

    def _catalogue(self, with_costs: bool) -> DataFrame:
        latest_df = dimensions.get_latest_products(
            self.dim_product, "list_price", "category"
        )
        return (
            lookup_join(
                facts.get_product_costs(self.dim_product),
                latest_df,
                "product_id",
                "inner",
            )
            if with_costs
            else latest_df
        )
