"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned by the sort order. Each partition is processed independently and then
offset by the totals of the preceding partitions. Range boundaries come from sampling, so the
partitioned data is materialized before it is reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

_RANGE_ID_COLUMN = "_range"


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                _RANGE_ID_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_stats = sorted(
        partitioned_df.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(output_col), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned_df.withColumn(
        output_col, F.expr(f"{output_col} + array({offsets_sql})[{_RANGE_ID_COLUMN}]")
    ).drop(_RANGE_ID_COLUMN)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals that include the current row. ``totals`` maps output names to input columns.

    Also adds the grand total of each as ``<name>_overall``.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(_RANGE_ID_COLUMN).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    preceding_window = Window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    overall_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        _RANGE_ID_COLUMN,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(f"_{name}")
            for name in totals
        ),
        *(F.sum(name).over(overall_window).alias(f"{name}_overall") for name in totals),
    )
    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(column).over(running_window) for name, column in totals.items()}
    )
    # The cast leaves room for the carry digit; otherwise Spark would reduce the scale of wide decimals.
    dtypes = {
        name: dtype.replace("decimal(38", "decimal(37")
        for name, dtype in local_totals_df.dtypes
    }
    global_totals = {
        name: F.col(name).cast(dtypes[name]) + F.col(f"_{name}").cast(dtypes[name])
        for name in totals
    }
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    joined_df = local_totals_df.join(F.broadcast(offsets_df), _RANGE_ID_COLUMN)
    return joined_df.withColumns(global_totals).drop(
        _RANGE_ID_COLUMN, *(f"_{name}" for name in totals)
    )


def count_events_in_window(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    hours: int,
    output_col: str,
) -> DataFrame:
    """Add the number of events with the same key within ``hours`` before or after each row's time.

    ``events_df`` has the key, the time and a ``count``. A sweep line avoids a range join: each event
    opens and closes an interval, and a running total gives the number of open intervals at each row.
    """
    interval_sql = f"INTERVAL {hours} HOURS"
    boundaries_df = events_df.filter(f"{key} IS NOT NULL").selectExpr(
        key,
        f"stack(2, {time_col} - {interval_sql}, 0, count, {time_col} + {interval_sql}, 2, -count) AS (_at, _phase, _step)",
    )
    probes_df = df.selectExpr("*", f"{time_col} AS _at", "1 AS _phase", "0L AS _step")
    # Break ties with a row hash, so that many rows with the same key and time can span partitions.
    timeline_df = probes_df.unionByName(boundaries_df, allowMissingColumns=True)
    order_by = [key, "_at", "_phase", F.xxhash64(*df.columns)]
    counts_df = with_running_totals(timeline_df, order_by, {output_col: "_step"})
    return counts_df.filter("_phase = 1").select(*df.columns, output_col)
