"""Exact percentiles of delays in days, without sorting or collecting the rows of a group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_delay_distribution(
    df: DataFrame, group_col: str, delay_days: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute delay statistics per group. ``percentiles`` maps output column names to percentages.

    ``row_count`` counts non-null delays and ``early_rows`` counts negative ones. The mean,
    nearest-rank percentiles and maximum cover only non-negative delays. They are computed from a
    histogram, whose size is bounded by the date range regardless of the group's row count.
    """
    histogram_df = (
        df.select(group_col, delay_days.alias("days"))
        .filter("days IS NOT NULL")
        .groupBy(group_col, "days")
        .count()
    )
    group_window = Window.partitionBy(group_col)
    non_negative_count = F.expr("IF(days >= 0, count, 0)")
    cumulative_df = histogram_df.withColumns(
        {
            "timely": non_negative_count,
            "reached": F.sum(non_negative_count).over(group_window.orderBy("days")),
            "total": F.sum(non_negative_count).over(group_window),
        }
    )
    return cumulative_df.groupBy(group_col).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count - timely) AS early_rows"),
        F.expr("try_divide(sum(days * timely), sum(timely)) AS mean_days"),
        *(
            F.expr(
                f"min(days) FILTER (WHERE days >= 0 AND 100 * reached >= {percent} * total) AS {name}"
            )
            for name, percent in percentiles.items()
        ),
        F.expr("max(days) FILTER (WHERE days >= 0) AS max_days"),
    )
