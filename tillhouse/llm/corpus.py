"""Shared helpers for corpus operators: document preparation, Arrow text UDFs and checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.functions.text import quoted
from tillhouse.storage.scratch import materialize, create_scratch_dir, scratch_scope

# Bytes of text per batch, small enough for vectorised operations to fit in CPU cache and use little memory.
_SLICE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_documents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, with one row per document.

    Null text becomes an empty string, and rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the lexicographically greatest text. Other columns are not read, so their
    names cannot collide with output columns.
    """
    deduped_df = deduplicate_by_doc_id(
        df.select("doc_id", "text", *map(quoted, extra_columns))
    )
    return deduped_df.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.coalesce("text", F.lit(""))}
    )


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Return the rows that ``prepare_documents`` keeps, unmodified. Text is shuffled only if an id is duplicated."""
    non_null_df = df.where(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return non_null_df
    row_struct = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(row_struct, F.struct("text", F.xxhash64(F.to_json(row_struct))))
    return non_null_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def filter_documents(
    flag_fn: Callable[[DataFrame], DataFrame], df: DataFrame
) -> DataFrame:
    """Return the documents in ``df`` that ``flag_fn`` marks as ``kept``, with all their columns.

    Only the rejected ids stay checkpointed. The planner knows their size, so a small set is broadcast
    and the join shuffles no text.
    """
    rejected_ids_df = checkpoint_with_cleanup(
        df.sparkSession, lambda: flag_fn(df).where("NOT kept").select("doc_id")
    )
    return (
        deduplicate_by_doc_id(df)
        .join(rejected_ids_df, "doc_id", "left_anti")
        .select(*map(quoted, df.columns))
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory and clean up the shuffle files used to compute it."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def checkpoint_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_df``. Its intermediate scratch data is deleted, even on failure."""
    path = f"{create_scratch_dir(spark, 'result')}/data"
    with scratch_scope(spark):
        df = build_df()
        with _enable_shuffle_cleanup(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def iter_text_batches(
    *columns: pa.Array, size: int = _SLICE_BYTES
) -> Iterator[tuple[list, ...]]:
    """Yield batches of about ``size`` bytes of text, with one list per column.

    The first column must be text. Strings are returned as UTF-8 bytes, and null strings as empty bytes.
    """
    columns = [_cast_text_to_binary(column) for column in columns]
    end_offsets = np.cumsum(pc.binary_length(columns[0]).to_numpy() + 1)
    batch_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
    for start, stop in pairwise([*batch_starts.tolist(), len(end_offsets)]):
        yield tuple(column[start:stop].to_pylist() for column in columns)


def make_text_udf(
    batch_fn: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``batch_fn``, which maps each ``iter_text_batches`` batch to one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (batch_fn(*batch) for batch in iter_text_batches(*columns))
        chunks = [
            (
                res.cast(arrow_type)
                if isinstance(res, pa.Array)
                else pa.array(res, arrow_type)
            )
            for res in results
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(evaluate, spark_type)


def make_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def _cast_text_to_binary(column: pa.Array) -> pa.Array:
    is_text = column.type in (pa.string(), pa.large_string(), pa.null())
    return column.cast(pa.large_binary()).fill_null(b"") if is_text else column
