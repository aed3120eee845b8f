"""Parquet tables that replace existing data only after the new data is fully written."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.frames import RowFilter, all_rows, run_concurrently, union_all
from tillhouse.functions.dates import get_distinct_months, build_date_filter, year_month
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.filesystem import glob_paths

# Writer options for the largest tables. Scans are split by bytes and by files, so capping the
# rows per file keeps highly compressed data from being read by too few tasks.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "maxRecordsPerFile": "250000",
}
# Holds a hash of the file name, identifying which rows of a day are stored in the same file.
FILE_PATH_COLUMN = "table_file"

# The constant partition column and value used for otherwise unpartitioned tables.
_EDITION, _CURRENT = "table_edition", "current"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MONTH_COLUMN = "year_month"
# The revision number of an upsert, and the flag on marker rows that only record an upserted key.
_REVISION = "table_revision"
_IS_MARK = "table_mark"


def no_dictionary_options(*columns: str) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for the given columns.

    For high-cardinality columns, a dictionary costs time and saves no space.
    """
    return {f"parquet.enable.dictionary#{name}": "false" for name in columns}


class Table:
    """A Parquet table at ``path``, partitioned by ``partitions`` (column name to SQL type).

    Every write is a dynamic partition overwrite: Spark writes to a staging directory and swaps the
    partitions in on commit. A failed job therefore leaves existing data intact, and a job may read the
    table it overwrites. An unpartitioned table uses one constant partition to get the same guarantee.
    Assumes a single writer at a time.

    Each file is sorted by the ``sorted_by`` columns, so that filters on them can skip most pages.
    ``options`` are passed to Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: Mapping[str, str] | None = None,
        *,
        sorted_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitions = dict(partitions or {})
        self._sorted_by = sorted_by
        self._options = dict(options or {})
        self._levels = self.partitions or {_EDITION: "string"}
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has succeeded, including an empty one."""
        return bool(glob_paths(self.spark, f"{self.path}/{next(iter(self._levels))}=*"))

    def read(self) -> DataFrame:
        """Read the current table contents. A write makes the result stale, so read again afterwards."""
        self._schema = self._schema or self._stored_schema()
        df = self.spark.read.schema(self._schema).parquet(self.path)
        return df if self.partitions else df.drop(_EDITION)

    def replace(self, df: DataFrame, **scope: Collection[object]) -> None:
        """Overwrite the whole table, or only the partitions specified as ``column=values``.

        All rows of ``df`` must fall within the scope. Partitions in scope that receive no rows are truncated.
        """
        if not self.partitions:
            df = df.withColumn(_EDITION, F.lit(_CURRENT))
        if self._sorted_by:
            df = _sort_within_partitions(df, [*self._levels, *self._sorted_by])
        previous_files = self._files(scope)
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **self._options
        )
        writer.partitionBy(*self._levels).parquet(self.path)
        self._schema = df.schema

        # Dynamic overwrite skips partitions with no new rows and does not create an empty table.
        if previous_files:
            self._write_empty_partitions(
                df, _get_parent_dirs(previous_files & self._files(scope))
            )
        elif not self.exists():
            value = _NULL_PARTITION if self.partitions else _CURRENT
            self._write_empty_partitions(
                df,
                {"/".join([self.path, *(f"{name}={value}" for name in self._levels)])},
            )

    def clear(self, **scope: Collection[object]) -> None:
        """Truncate the whole table, or only the partitions specified as ``column=values``."""
        if files := self._files(scope):
            self._write_empty_partitions(self.read(), _get_parent_dirs(files))

    def _stored_schema(self) -> StructType:
        # Use the declared partition types, because inference from directory names would read 007 as 7.
        data_schema = self.spark.read.parquet(self.path).drop(*self._levels).schema
        partition_schema = StructType.fromDDL(
            ", ".join(f"{name} {data_type}" for name, data_type in self._levels.items())
        )
        return StructType([*data_schema, *partition_schema])

    def _files(self, scope: Mapping[str, Collection[object]]) -> set[str]:
        if any(not values for values in scope.values()):
            return set()
        value_globs = {
            name: "{" + ",".join(map(_format_partition_value, values)) + "}"
            for name, values in scope.items()
        }
        partition_glob = "/".join(
            f"{name}={value_globs.get(name, '*')}" for name in self._levels
        )
        return glob_paths(self.spark, f"{self.path}/{partition_glob}/part-*")

    def _write_empty_partitions(self, df: DataFrame, partition_dirs: set[str]) -> None:
        """Overwrite each partition with a zero-row file that preserves the schema of ``df``."""
        empty_df = df.drop(*self._levels).limit(0)
        run_concurrently(
            self.spark,
            *(
                partial(empty_df.write.mode("overwrite").parquet, partition_dir)
                for partition_dir in partition_dirs
            ),
        )


class DailyTable(Table):
    """A table that is read and overwritten by the date column ``day``.

    It is partitioned by month and then by day, so overwriting one day does not affect any other.

    ``derived`` maps derived column names to their SQL expressions. These columns are computed at
    write time, which keeps them out of the shuffle, and the input may omit them.
    ``ids`` lists columns with high cardinality within a day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        *,
        derived: Mapping[str, str] | None = None,
        ids: Collection[str] = (),
    ):
        super().__init__(
            spark,
            path,
            {_MONTH_COLUMN: "string", day: "date"},
            options=COMPACT_WRITE_OPTIONS | no_dictionary_options(*ids),
        )
        self.day = day
        self._derived = dict(derived or {})

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days, pruning all other partitions."""
        return self.read().filter(
            F.col(_MONTH_COLUMN).isin(get_distinct_months(days))
            & build_date_filter(self.day, days)
        )

    def read_with_files(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default), adding ``FILE_PATH_COLUMN`` to identify each row's file."""
        df = self.read() if days is None else self.read_days(days)
        return df.withColumn(FILE_PATH_COLUMN, F.hash("_metadata.file_name"))

    def replace_days(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite the given days (all by default) with their rows from ``df``. Days with no rows are truncated."""
        df = df.drop(*self._derived)
        if days is not None:
            df = df.filter(build_date_filter(self.day, days))
        # Rebalancing writes a small partition as one file and splits a skewed one across multiple tasks.
        self._write_days(
            df.withColumn(_MONTH_COLUMN, year_month(self.day)).hint(
                "rebalance", *self.partitions
            ),
            days,
        )

    def update_days(
        self, updates_df: DataFrame, key: str, days: Collection[date]
    ) -> None:
        """Update a subset of columns for the given days.

        ``updates_df`` must provide the new values for every stored ``FILE_PATH_COLUMN``, day and ``key``.

        A join would shuffle the rows by key and then again by day. Instead, a single shuffle co-locates
        each file's rows with their updates, and no group is larger than one file.
        """
        match_columns = [self.day, FILE_PATH_COLUMN, key]
        update_columns = [
            name for name in updates_df.columns if name not in match_columns
        ]
        existing_df = self.read_with_files(days).drop(*self._derived)
        combined_df = union_all(
            [
                existing_df.drop(_MONTH_COLUMN, *update_columns).withColumn(
                    "_is_stored", F.lit(True)
                ),
                updates_df.filter(build_date_filter(self.day, days)),
            ]
        )
        repartitioned_df = combined_df.repartition(
            self.day, FILE_PATH_COLUMN
        ).withColumn(_MONTH_COLUMN, year_month(self.day))
        key_window = Window.partitionBy(_MONTH_COLUMN, *match_columns)
        merged_df = repartitioned_df.withColumns(
            {
                name: F.first(name, ignorenulls=True).over(key_window)
                for name in update_columns
            }
        )
        self._write_days(
            merged_df.filter("_is_stored")
            .select(*existing_df.columns)
            .drop(FILE_PATH_COLUMN),
            days,
        )

    def _write_days(
        self, partitioned_df: DataFrame, days: Collection[date] | None
    ) -> None:
        scope = (
            {}
            if days is None
            else {_MONTH_COLUMN: get_distinct_months(days), self.day: days}
        )
        derived_exprs = (f"{expr} AS {name}" for name, expr in self._derived.items())
        self.replace(
            partitioned_df.sortWithinPartitions(*self.partitions).selectExpr(
                "*", *derived_exprs
            ),
            **scope,
        )


class UpsertTable(Table):
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    Each upsert is stored as a numbered partition of a revisions table, and reads resolve each key to
    its latest revision. ``replace`` and ``compact`` rewrite the base table and clear the revisions.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, sorted_by=[key])
        self._key = key
        self._revisions = Table(
            spark, f"{path}_revisions", {_REVISION: "int"}, sorted_by=[key]
        )

    def read(self, key_filter: RowFilter = all_rows) -> DataFrame:
        """Read the current table contents. ``key_filter`` selects a subset of keys and is applied before any join."""
        base_df = key_filter(super().read())
        if not self._revisions.exists():
            return base_df
        revisions_df = key_filter(self._revisions.read())
        markers_df = revisions_df.filter(_IS_MARK).select(self._key, _REVISION)
        latest_revisions_df = markers_df.groupBy(self._key).agg(
            F.max(_REVISION).alias(_REVISION)
        )
        upserted_df = lookup_join(
            revisions_df.filter(f"NOT {_IS_MARK}"),
            latest_revisions_df,
            latest_revisions_df.columns,
            "left_semi",
            match_nulls=True,
        )
        unchanged_df = lookup_join(
            base_df,
            markers_df.drop(_REVISION),
            self._key,
            "left_anti",
            match_nulls=True,
        )
        return unchanged_df.unionByName(upserted_df.drop(_REVISION, _IS_MARK))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table and discard all revisions."""
        super().replace(df)
        self._revisions.clear()

    def upsert(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all rows for the keys in ``keys_df`` with ``df``. Keys with no rows in ``df`` are deleted."""
        last_revision = (
            self._revisions.read().agg(F.max(_REVISION)).first()[0]
            if self._revisions.exists()
            else None
        )
        next_revision = (last_revision or 0) + 1
        markers_df = (
            keys_df.select(self._key).distinct().withColumn(_IS_MARK, F.lit(True))
        )
        revision_df = union_all(
            [df.withColumn(_IS_MARK, F.lit(False)), markers_df]
        ).hint("rebalance")
        self._revisions.replace(
            revision_df.withColumn(_REVISION, F.lit(next_revision)),
            **{_REVISION: [next_revision]},
        )

    def compact(self) -> None:
        """Merge the revisions into the base table, so that reads no longer need joins."""
        self.replace(self.read())

    def highest(self, column: str) -> object:
        """Return the maximum value of a column since the last full overwrite, including superseded rows."""
        dfs = [
            super().read(),
            *([self._revisions.read()] if self._revisions.exists() else []),
        ]
        return union_all(dfs).agg(F.max(column)).first()[0]


def _sort_within_partitions(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    # The writer may drop a sort that includes a constant column. A generator hides constants from the optimizer.
    exploded_df = df.withColumn("_order", F.explode(F.array(F.struct(*sort_columns))))
    non_foldable_df = exploded_df.withColumns(
        {name: F.col("_order")[name] for name in sort_columns}
    ).drop("_order")
    return non_foldable_df.sortWithinPartitions(*sort_columns)


def _get_parent_dirs(files: set[str]) -> set[str]:
    return {file.rsplit("/", 1)[0] for file in files}


def _format_partition_value(value: object) -> str:
    """Format a partition value, rejecting any that could need escaping in a directory name or glob pattern."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(value)):
        raise ValueError(
            f"a partition name may hold only letters, digits, '_', '.' and '-', got {value!r}"
        )
    return str(value)
