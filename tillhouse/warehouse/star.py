"""Read the star schema from a warehouse, so that reports and models need not clean the exports again."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import facts
from tillhouse.plans.star import StarSchema
from tillhouse.sources.exports import Exports
from tillhouse.warehouse.staging import DELIVERY_COLUMN
from tillhouse.warehouse.store import Warehouse


class WarehouseStarSchema(StarSchema):
    """A ``StarSchema`` backed by warehouse tables. Sales cover only the days that have been loaded."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(Exports(lambda source: warehouse.raw(source).read()))
        self._warehouse = warehouse

    def checked(self, source: str) -> DataFrame:
        return self._warehouse.staging(source).checked().drop(DELIVERY_COLUMN)

    def clean(self, source: str) -> DataFrame:
        return self._warehouse.clean(source)

    @cached_property
    def valid_returns(self) -> DataFrame:
        return self.clean("returns")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._warehouse.dim_customer_scd.read()

    @cached_property
    def keyed_versions(self) -> DataFrame:
        return self.dim_customer

    @cached_property
    def effective_versions(self) -> DataFrame:
        return self._warehouse.read("dim_customer_scd").filter("valid_from <= valid_to")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._warehouse.read("dim_product")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._warehouse.read("dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        return self._warehouse.fact()

    @cached_property
    def segmented_sales(self) -> DataFrame:
        return facts.with_category(self.fact, self.dim_product)

    @cached_property
    def sales(self) -> DataFrame:
        return self.segmented_sales.drop("customer_sk", "segment_at_order")

    @cached_property
    def first_sales(self) -> DataFrame:
        detail_columns = (
            "category",
            "quantity",
            "unit_price",
            "discount_pct",
            "qty_returned",
        )
        return facts.get_first_order_per_key(
            self.sales, "order_item_id", *detail_columns
        )

    @cached_property
    def sold_lines(self) -> DataFrame:
        return self.sales.drop("qty_returned", *facts.AMOUNT_FORMULAS)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.sold_lines

    @cached_property
    def flagged_sales(self) -> DataFrame:
        """Sales for all days, rebuilt from the staging tables because the fact table lacks the flag columns."""
        order_headers_df = facts.build_order_headers(self.clean("orders"))
        sold_lines_df = facts.sold_lines(
            self.clean("order_items").hint("merge"),
            order_headers_df,
            self.clean("products"),
        )
        return facts.with_amounts(
            facts.with_claimed_qty(sold_lines_df, self._warehouse.returns())
        )


def get_results_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Return the warehouse that persists models and summaries for ``path`` across runs.

    If ``path`` is a warehouse, it is used directly. An export directory is read-only, so its results
    go to a dedicated location under ``spark.sql.warehouse.dir`` that is the same on every run.
    """
    warehouse = Warehouse(spark, path)
    if warehouse.has("dim_product"):
        return warehouse
    path_hash = sha256(warehouse.root.encode()).hexdigest()[:16]
    return Warehouse(
        spark,
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillhouse/{path_hash}",
    )


def open_star_schema(spark: SparkSession, path: str) -> StarSchema:
    """Open the star schema at ``path``, which is either a warehouse root or a directory of Parquet exports."""
    warehouse = Warehouse(spark, path)
    return (
        WarehouseStarSchema(warehouse)
        if warehouse.has("dim_product")
        else StarSchema.from_parquet(spark, path)
    )
