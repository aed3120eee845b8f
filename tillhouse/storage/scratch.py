"""Scratch directories under ``spark.checkpoint.dir`` for intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.filesystem import resolve_hadoop_path

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid.uuid4().hex}"
    )
    filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so that long-running jobs do not leak them."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            filesystem.cancelDeleteOnExit(hadoop_path)
            filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads the stored result.

    Parquet is used instead of ``checkpoint()`` so that downstream steps benefit from column pruning
    and the planner has accurate size statistics. ``options`` are passed to Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
