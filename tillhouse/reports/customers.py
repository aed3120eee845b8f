"""Customer reports: RFM scores, cohort retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_day, month_number, year_month
from tillhouse.functions.text import lower_label
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_totals
from tillhouse.plans.kpis import build_measure_aggregates
from tillhouse.storage.scratch import materialize

# An email shared by more accounts than this is treated as a placeholder and not used for matching.
MAX_ACCOUNTS_PER_EMAIL = 10


def summarize_purchases(
    fact_df: DataFrame, customers_df: DataFrame, as_of: date | str
) -> DataFrame:
    """Compute days since last order, order count and net spend for each known buyer as of a date."""
    as_of_sql = f"DATE '{as_day(as_of)}'"
    buyers_df = (
        fact_df.filter(f"order_date <= {as_of_sql}")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff({as_of_sql}, max(order_date)) AS recency_days"),
            F.count_distinct("order_id").alias("nb_commandes"),
            *build_measure_aggregates("ca_net"),
        )
    )
    return buyers_df.join(customers_df, "customer_id", "left_semi")


def compute_rfm_scores(summary_df: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 to the output of ``summarize_purchases``.

    Scores are based on the exact share of customers who rank lower, so ties get the same score.
    Only the minimum value for each score is collected (at most fifteen thresholds), which avoids
    sorting or joining customers on a skewed value.
    """
    summary_df = materialize(summary_df)
    metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "nb_commandes",
        "monetary_score": "ca_net",
    }
    metrics_sql = ", ".join(
        f"CAST({metric} AS decimal(38,11))" for metric in metrics.values()
    )
    unpivoted_df = summary_df.selectExpr(
        f"posexplode(array({metrics_sql})) AS (measure, value)"
    )
    histogram_df = unpivoted_df.groupBy("measure", "value").count()
    scored_df = with_running_totals(
        histogram_df, ["measure", "value"], {"so_far": "count"}
    ).selectExpr(
        "measure",
        "value",
        f"so_far_overall div {len(metrics)} AS customers",
        "int(1 + 5 * (so_far - count - measure * customers) div customers) AS score",
    )
    thresholds = (
        scored_df.groupBy("measure", "score")
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def build_score_column(index: int, metric: str) -> Column:
        candidate_scores = [
            F.when(F.expr(f"{metric} >= {row.value:f}BD"), row.score)
            for row in thresholds
            if row.measure == index
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return summary_df.withColumns(
        {
            name: build_score_column(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def compute_cohort_retention(fact_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute buyer count, retention rate and net revenue by signup cohort and months since signup."""
    cohort_members_df = customers_df.filter("customer_id IS NOT NULL").select(
        "customer_id",
        year_month("signup_date").alias("cohort_month"),
        month_number("signup_date").alias("joined"),
    )
    purchases_df = fact_df.groupBy(
        "customer_id", month_number("order_date").alias("bought")
    ).agg(*build_measure_aggregates("ca_net"))
    active_df = purchases_df.join(cohort_members_df, "customer_id").filter(
        "bought >= joined"
    )
    monthly_activity_df = active_df.groupBy(
        "cohort_month", F.expr("bought - joined AS month_offset")
    ).agg(F.count("*").alias("buyers"), F.sum("ca_net").alias("ca_net"))
    cohort_sizes_df = cohort_members_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return monthly_activity_df.join(cohort_sizes_df, "cohort_month").selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "buyers",
        "buyers / cohort_size AS retention",
        "ca_net",
    )


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by email or by name, country and signup date.

    Accounts that share a match key are each linked to the first such account rather than pairwise.
    """
    accounts_df = materialize(
        customers_df.filter("customer_id IS NOT NULL").select(
            "src_row",
            "customer_id",
            lower_label("email").alias("email"),
            "full_name",
            "country",
            "signup_date",
        )
    )

    def build_edges(match_keys: list[str], size_filter: Column) -> DataFrame:
        non_null_df = accounts_df.dropna(subset=match_keys)
        first_accounts_df = non_null_df.groupBy(*match_keys).agg(
            F.min("src_row").alias("b"), F.count("*").alias("holders")
        )
        return lookup_join(
            non_null_df, first_accounts_df.filter(size_filter), match_keys, "inner"
        ).selectExpr("src_row AS a", "b")

    email_edges_df = build_edges(
        ["email"], F.col("holders").between(2, MAX_ACCOUNTS_PER_EMAIL)
    )
    identity_edges_df = build_edges(
        ["full_name", "country", "signup_date"], F.col("holders") >= 2
    )
    components_df = connected_components(email_edges_df.union(identity_edges_df))
    group_sizes_df = components_df.groupBy("root").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups_df = group_sizes_df.join(
        accounts_df.selectExpr("src_row AS root", "customer_id AS main_customer_id"),
        "root",
    )
    members_df = accounts_df.join(
        components_df.withColumnRenamed("node", "src_row"), "src_row", "left"
    )
    return lookup_join(
        members_df.withColumn("root", F.coalesce("root", "src_row")), groups_df, "root"
    ).selectExpr(
        "customer_id",
        "coalesce(main_customer_id, customer_id) AS main_customer_id",
        "coalesce(group_size, 1) AS group_size",
    )
