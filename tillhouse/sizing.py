"""Scale parallelism with a job's row count, so that the rows per task stay bounded as data grows.

Spark uses a fixed number of shuffle partitions, and sizes scan and coalesced partitions by their
compressed bytes. IDs compress so well that a single task would sort or hash many millions of them.
``repartition`` does not help: it adds a shuffle that a scan could avoid, and adaptive query execution
cannot split a skewed key after it. Instead, the session's partition counts are raised while a job runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import union_all

ROWS_PER_TASK = 1_000_000

# Partition counts for scans, shuffles and coalesced shuffles. Unset means one partition per core.
_PARTITION_CONF_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

_lock = Lock()
# The session and required task count of each active scope. A count of None freezes the current settings.
_active_scopes: list[tuple[SparkSession, int | None]] = []
# The original value of each currently overridden setting, keyed by session and config key.
_original_conf: dict[tuple[SparkSession, str], str | None] = {}


def count_total_rows(dfs: Iterable[DataFrame]) -> int:
    """Return the total row count of the DataFrames. Parquet scans read no columns."""
    zero_column_dfs = [df.select() for df in dfs]
    return union_all(zero_column_dfs).count() if zero_column_dfs else 0


def scale_parallelism(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Run scans and shuffles inside the block with one task per ``ROWS_PER_TASK`` rows of ``row_count``.

    Session settings that are already higher are unchanged, and the rest are restored on exit.
    Scopes may overlap and exit in any order.
    """
    return _parallelism_scope(spark, row_count // ROWS_PER_TASK + 1)


def freeze_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Defer ``scale_parallelism`` changes until the block exits, so that its scans are partitioned consistently."""
    return _parallelism_scope(spark, None)


@contextmanager
def _parallelism_scope(spark: SparkSession, num_tasks: int | None) -> Iterator[None]:
    try:
        with _lock:
            _active_scopes.append((spark, num_tasks))
            _update_sessions()
        yield
    finally:
        with _lock:
            _active_scopes.remove((spark, num_tasks))
            _update_sessions()


def _update_sessions() -> None:
    if any(num_tasks is None for _, num_tasks in _active_scopes):
        return
    for spark in {session for session, _ in [*_active_scopes, *_original_conf]}:
        required_tasks = max(
            (num_tasks for session, num_tasks in _active_scopes if session is spark),
            default=0,
        )
        for conf_key in _PARTITION_CONF_KEYS:
            _increase_or_restore_conf(spark, conf_key, required_tasks)


def _increase_or_restore_conf(
    spark: SparkSession, conf_key: str, num_tasks: int
) -> None:
    original_value = _original_conf.get((spark, conf_key), spark.conf.get(conf_key))
    if num_tasks > int(original_value or spark.sparkContext.defaultParallelism):
        _original_conf[spark, conf_key] = original_value
        spark.conf.set(conf_key, num_tasks)
    elif (spark, conf_key) in _original_conf:
        del _original_conf[spark, conf_key]
        if original_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original_value)
