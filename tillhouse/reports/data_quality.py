"""Data quality reports on rows dropped, duplicated or imputed while building the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.dates import year_month
from tillhouse.operators.joins import anti_join, lookup_join
from tillhouse.operators.validation import REJECT_REASON_COLUMN, rejected
from tillhouse.plans.cleaning import (
    ORPHAN_REASONS,
    REJECT_REASONS,
    DUPLICATE_REASONS,
    build_quarantine_records,
)
from tillhouse.plans.facts import COMPLETED_FILTER
from tillhouse.plans.kpis import build_measure_aggregates
from tillhouse.plans.quality import NEGATIVE_AMOUNT, NULL_CUSTOMER_KEY

# Values that pass cleaning, which has no range checks, but are suspicious from a finance perspective.
ANOMALY_RULES = {
    "price_not_positive": "unit_price <= 0",
    "discount_out_of_range": "discount_pct NOT BETWEEN 0 AND 1",
    "fractional_quantity": "quantity <> floor(quantity)",
    "negative_return": "qty_returned < 0",
    "sold_below_cost": "NOT cost_unknown AND montant_net < cout_total",
}


def summarize_rejects(validated_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows per source and validation rule, alongside total and valid row counts."""

    def summarize_source(source: str) -> DataFrame:
        rule_counts_sql = ", ".join(
            f"('{reason}', count_if({REJECT_REASON_COLUMN} = '{reason}'))"
            for reason in REJECT_REASONS[source]
        )
        counts_df = validated_dfs[source].selectExpr(
            f"array({rule_counts_sql}) AS rules",
            "count(*) AS source_rows",
            f"count_if({REJECT_REASON_COLUMN} IS NULL) AS kept_rows",
        )
        return counts_df.selectExpr(
            f"'{source}' AS source",
            "inline(rules) AS (reason, rejected_rows)",
            "source_rows",
            "kept_rows",
        )

    return union_all(map(summarize_source, validated_dfs)).withColumn(
        "rejected_share", F.try_divide("rejected_rows", "source_rows")
    )


def find_silent_drops(
    customers_df: DataFrame,
    changes_df: DataFrame,
    orders_df: DataFrame,
    order_items_df: DataFrame,
) -> DataFrame:
    """Find rows that pass validation but never reach the fact table, or reach it with no matching customer."""

    def build_findings(
        df: DataFrame, source: str, finding: str, key_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{source}' AS source",
            "src_row",
            f"'{finding}' AS finding",
            f"{key_column} AS business_key",
        )

    completed_orders_df = orders_df.filter(COMPLETED_FILTER)
    return union_all(
        [
            build_findings(
                anti_join(changes_df, customers_df, "customer_id"),
                "customer_changes",
                "unknown_customer",
                "customer_id",
            ),
            build_findings(
                anti_join(order_items_df, orders_df, "order_id"),
                "order_items",
                "unknown_order",
                "order_item_id",
            ),
            build_findings(
                anti_join(completed_orders_df, customers_df, "customer_id"),
                "orders",
                "unknown_customer",
                "order_id",
            ),
            build_findings(
                anti_join(completed_orders_df, order_items_df, "order_id"),
                "orders",
                "no_lines",
                "order_id",
            ),
        ]
    )


def trace_reject_root_causes(
    products_df: DataFrame, order_items_df: DataFrame, returns_df: DataFrame
) -> DataFrame:
    """Trace each orphan line and return in the validated inputs to the rejected row that started the cascade."""
    self_root_sql = "named_struct('root_source', source, 'root_src_row', src_row, 'root_reason', reason, 'depth', 0)"

    def with_root_cause(
        rejected_df: DataFrame, source: str, parents_df: DataFrame, parent_key: str
    ) -> DataFrame:
        quarantine_df = lookup_join(
            build_quarantine_records(source, rejected_df, parent_key),
            parents_df,
            parent_key,
        )
        inherited_root = F.col("parent_root").withField(
            "depth", F.col("parent_root.depth") + 1
        )
        is_orphan = F.col("reason") == ORPHAN_REASONS[source]
        root_cause = F.coalesce(
            F.when(is_orphan, inherited_root), F.expr(self_root_sql)
        )
        return quarantine_df.select(
            "source",
            "src_row",
            "business_key",
            is_orphan.alias("is_orphan"),
            root_cause.alias("root"),
        )

    rejects_by_product = build_quarantine_records(
        "products", rejected(products_df)
    ).groupBy(F.col("business_key").alias("product_id"))
    product_roots_df = rejects_by_product.agg(
        F.min_by(F.expr(self_root_sql), "src_row").alias("parent_root")
    )
    # Excluding duplicates leaves one row per line ID, so each return has at most one parent.
    rejected_lines_df = rejected(order_items_df).filter(
        F.col(REJECT_REASON_COLUMN) != DUPLICATE_REASONS["order_items"]
    )
    traced_lines_df = with_root_cause(
        rejected_lines_df, "order_items", product_roots_df, "product_id"
    )
    line_roots_df = traced_lines_df.selectExpr(
        "business_key AS order_item_id", "root AS parent_root"
    )
    traced_df = traced_lines_df.unionByName(
        with_root_cause(rejected(returns_df), "returns", line_roots_df, "order_item_id")
    )
    return traced_df.filter("is_orphan").select(
        "source", "src_row", "business_key", "root.*"
    )


def gate_violations(fact_df: DataFrame, validated_customers_df: DataFrame) -> DataFrame:
    """Find fact rows that fail the quality gate's customer key or amount check, with the cause."""
    customer_status_df = validated_customers_df.groupBy("customer_id").agg(
        F.expr(f"every({REJECT_REASON_COLUMN} IS NOT NULL) AS was_rejected")
    )
    violations_df = lookup_join(
        fact_df.filter("customer_sk IS NULL OR montant_net_de_retours < 0"),
        customer_status_df,
        "customer_id",
    )
    key_cause = """CASE WHEN customer_sk IS NOT NULL THEN NULL
                        WHEN customer_id IS NULL THEN 'no_customer_id'
                        WHEN was_rejected THEN 'customer_rejected'
                        ELSE 'unknown_customer' END"""
    amount_cause = """IF(montant_net_de_retours < 0,
                         IF(montant_net < 0, 'negative_before_returns', 'refund_exceeds_paid'), NULL)"""
    return violations_df.selectExpr(
        f"stack(2, '{NULL_CUSTOMER_KEY}', {key_cause}, '{NEGATIVE_AMOUNT}', {amount_cause}) AS (check_name, cause)",
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date",
        "montant_net_de_retours",
    ).filter("cause IS NOT NULL")


def check_customer_history(dim_customer_df: DataFrame) -> DataFrame:
    """Return one row of size metrics and anomaly counts for a customer dimension with ``version_no``."""
    previous_versions_df = dim_customer_df.selectExpr(
        "customer_id", "version_no + 1 AS version_no", "segment AS previous_segment"
    )
    return dim_customer_df.join(
        previous_versions_df, ["customer_id", "version_no"], "left"
    ).selectExpr(
        "count(*) AS versions",
        "count_if(version_no = 1 AND customer_id IS NOT NULL) AS customers",
        "count_if(version_no = 2) AS changed_customers",
        "bigint(coalesce(max(version_no), 0)) AS max_versions",
        "count_if(valid_to < valid_from) AS empty_versions",
        "count_if(version_no > 1 AND segment <=> previous_segment) AS unchanged_versions",
        "count_if(segment IS NULL) AS null_segment_versions",
        "count_if(version_no > 1 AND valid_from < signup_date) AS before_signup_versions",
    )


def reconcile_order_lines(
    validated_lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Summarize raw order lines by load outcome, including revenue inflated by duplicate orders or products.

    Fact row counts are derived from the join fan-out, without building the fact table.
    """
    order_counts_df = orders_df.groupBy("order_id").agg(
        F.expr(f"count_if({COMPLETED_FILTER}) AS completed_rows")
    )
    product_counts_df = products_df.groupBy("product_id").agg(
        F.expr("count(*) AS product_rows")
    )
    outcomes_df = lookup_join(
        lookup_join(validated_lines_df, order_counts_df, "order_id"),
        product_counts_df,
        "product_id",
    ).selectExpr(
        f"IF({REJECT_REASON_COLUMN} IS NULL, coalesce(completed_rows * product_rows, 0), 0) AS copies",
        f"IF({REJECT_REASON_COLUMN} IS NULL, CAST(quantity * unit_price AS decimal(26,7)), NULL) AS gross",
        f"""CASE WHEN {REJECT_REASON_COLUMN} IS NOT NULL THEN {REJECT_REASON_COLUMN}
                 WHEN completed_rows IS NULL THEN 'unknown_order'
                 WHEN copies = 0 THEN 'not_completed'
                 WHEN copies = 1 THEN 'loaded_once'
                 ELSE 'loaded_repeatedly' END AS fate""",
    )
    return outcomes_df.groupBy("fate").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(gross) AS line_gross"),
        F.expr("sum(copies) AS fact_rows"),
        F.expr("coalesce(sum(gross * CAST(copies AS decimal(11,0))), 0) AS fact_gross"),
    )


def compute_imputation_impact(sales_df: DataFrame) -> DataFrame:
    """Compute monthly revenue from rows with imputed prices and margin from rows with unknown costs.

    ``sales_df`` must have the ``price_filled`` and ``cost_unknown`` flags that ``sold_lines`` provides.
    """
    return sales_df.groupBy(year_month("order_date").alias("year_month")).agg(
        F.expr("count(*) AS fact_rows"),
        *build_measure_aggregates("ca_net", "marge"),
        F.expr("count_if(price_filled) AS filled_price_rows"),
        F.expr(
            "sum(IF(price_filled, montant_net_de_retours, 0)) AS filled_price_ca_net"
        ),
        F.expr("count_if(cost_unknown) AS unknown_cost_rows"),
        F.expr("sum(IF(cost_unknown, marge, 0)) AS unknown_cost_marge"),
    )


def implausible_sales(sales_df: DataFrame) -> DataFrame:
    """Compute monthly row count, revenue and margin per rule in ``ANOMALY_RULES``. A row can match several."""
    findings_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in ANOMALY_RULES.items()
    )
    anomalies_df = sales_df.withColumn(
        "finding", F.expr(f"explode(array({findings_sql}))")
    ).filter("finding IS NOT NULL")
    return anomalies_df.groupBy(
        year_month("order_date").alias("year_month"), "finding"
    ).agg(F.expr("count(*) AS fact_rows"), *build_measure_aggregates("ca_net", "marge"))
