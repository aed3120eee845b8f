"""Shared streaming helpers for reading incoming files and processing micro-batches.

Each micro-batch is named after its job and batch ID. Writes are idempotent: they overwrite the output
of any earlier attempt at the same batch, so restarting from a checkpoint neither loses nor duplicates
rows. No job uses a watermark, because late-arriving data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import replace_missing_with_null
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.table import Table
from tillhouse.warehouse.store import Warehouse

_MIN_STATE_PARTITIONS = 4
_CORES_PER_STATE_PARTITION = 32


@dataclass(frozen=True)
class Inbox:
    """A directory where raw Parquet files arrive, under ``<folder>/<source>/``.

    By default, a job processes all available files and stops. With a ``poll_interval``, such as
    ``"1 minute"``, it keeps running. ``files_per_batch`` limits the size of each micro-batch.
    """

    folder: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read a source as a stream with its declared schema, normalizing missing values to null."""
        reader = spark.readStream.schema(EXPORT_SCHEMAS[source].schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return replace_missing_with_null(reader.parquet(f"{self.folder}/{source}"))


def start_foreach_batch(
    warehouse: Warehouse,
    landing_zone: Inbox,
    job_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, batch_name)`` for each micro-batch.

    The checkpoint is stored under the warehouse root.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, f"{job_name}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    trigger = (
        {"processingTime": landing_zone.poll_interval}
        if landing_zone.poll_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{job_name}")
        .start()
    )


def build_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with few shuffle partitions for a low-cardinality streaming aggregation.

    Every shuffle partition commits a state file in every micro-batch, and the partition count is fixed
    when a stream first starts. With the thousands of partitions used for batch jobs, nearly all would be empty.
    """
    session = spark.newSession()
    num_partitions = max(
        _MIN_STATE_PARTITIONS,
        spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION,
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def start_streaming_aggregate(
    warehouse: Warehouse,
    landing_zone: Inbox,
    job_name: str,
    aggregate_df: DataFrame,
    table: Table,
) -> StreamingQuery:
    """Start a query that overwrites ``table`` with the complete aggregate after each micro-batch.

    Intended for aggregations whose group count grows with the date range, not with the row count.
    """
    return start_foreach_batch(
        warehouse,
        landing_zone,
        job_name,
        aggregate_df,
        lambda batch_df, _: table.replace(batch_df),
        output_mode="complete",
    )
