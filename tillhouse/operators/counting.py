"""Exact value counts for columns of any cardinality, from a few labels to one id per row.

A plain aggregate keeps every distinct value of a task's input in memory, and ids compress so well
that a task gets millions of them. Here values are pre-aggregated in fixed-size chunks, which is
enough to collapse the frequent ones, and then summed over a partition count that scales with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICE_BYTES = 16 << 20
_ROWS_PER_TASK = 250_000


def count_values(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``raw_value`` of string columns, including nulls."""
    # Pass columns to Python by position, because a dotted name would be parsed as a nested field.
    column_names = df.columns
    positional_df = df.toDF(*map(str, range(len(column_names))))

    def count_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, column in zip(
            column_names, pa.Table.from_batches(batches).columns, strict=True
        ):
            values, counts = column.value_counts().flatten()
            names = pa.repeat(pa.scalar(name, values.type), len(values))
            yield pa.record_batch(
                {"column_name": names, "raw_value": values, "row_count": counts}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= _SLICE_BYTES:
                yield from count_chunk(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from count_chunk(buffer)

    partial_counts_df = positional_df.mapInArrow(
        count_partition, "column_name string, raw_value string, row_count long"
    )
    repartitioned_df = partial_counts_df.repartition(
        df.count() // _ROWS_PER_TASK + 1, "column_name", "raw_value"
    )
    return repartitioned_df.groupBy("column_name", "raw_value").agg(
        F.sum("row_count").alias("row_count")
    )
