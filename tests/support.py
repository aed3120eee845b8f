"""Shared test helpers for sample data, DuckDB reference queries and row comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.definitions import expand_fragments
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.storage.scratch import scratch_scope

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}

# Disable partition coalescing and broadcast joins so that small inputs are planned like large tables.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Lower the AQE skew thresholds so that a hot key with a few thousand rows is split, if the plan allows it.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


class QueryResult(NamedTuple):
    """The column types and rows that a query returned."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]

    def as_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])


def run_query(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], folder: str
) -> QueryResult:
    """Run a query, collect its result and release its scratch space."""
    with scratch_scope(spark):
        df = query(spark, folder)
        return QueryResult(df.dtypes, df.collect())


def get_sample_folder(scale: str) -> str:
    """Return the sample exports folder for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_raw_file(
    path: Path, source: str, rows: Iterable[Mapping[str, object]]
) -> None:
    """Write a source's raw rows to a Parquet file, filling missing columns with null."""
    export_schema = EXPORT_SCHEMAS[source]
    string_fields = [
        (name, pa.string())
        for name in export_schema.required + export_schema.usual_extras
    ]
    schema = pa.schema(
        [("src_row", pa.int64()), *string_fields, ("received_at", pa.timestamp("us"))]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_exports(
    folder: Path, tables: Mapping[str, Iterable[Mapping[str, object]]]
) -> str:
    """Write a Parquet export for every source. Sources missing from ``tables`` are written empty."""
    for source in EXPORT_SCHEMAS:
        write_raw_file(folder / f"{source}_raw.parquet", source, tables.get(source, []))
    return str(folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for source in EXPORT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {source}_raw AS SELECT * FROM '{folder}/{source}_raw.parquet'"
        )
    return connection


def query_star_schema(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the SQL definition of the star schema and return its rows."""
    return (
        connect_duckdb(folder).sql(expand_fragments("WITH {{star}} " + sql)).fetchall()
    )


def _sort_key(row: Sequence[object]) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        float(f"{value:.10e}") for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_same_rows(
    actual: Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: QueryResult, sql: str, folder: str) -> None:
    """Assert that a result's column names, types and rows match a DuckDB query over the raw tables."""
    expected = connect_duckdb(folder).sql(sql)
    assert result.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(result.rows, expected.fetchall())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the Parquet data files under a folder. Spark gives every file it writes a new name."""
    return set(Path(folder).rglob("part-*.parquet"))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def fail_once(monkeypatch, target: object, name: str) -> None:
    """Patch a function to raise on its next call only, simulating a job interrupted at that point."""
    original = getattr(target, name)

    def restore_and_raise(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        raise InterruptedError(f"stopped before {name}")

    monkeypatch.setattr(target, name, restore_and_raise)
