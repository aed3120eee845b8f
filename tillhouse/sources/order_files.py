"""Validate and parse CSV order files from partner shops, delivered as one row per file.

Each file has its own header, so Spark's CSV reader, which applies one schema per scan, cannot read
them. They are split into records and fields with the expressions in ``csv_syntax`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import replace_missing_with_null
from tillhouse.sources.csv_syntax import PARTNER_FILES
from tillhouse.sources.exports import EXPORT_SCHEMAS

REQUIRED_COLUMNS = EXPORT_SCHEMAS["orders"].required
ORDER_COLUMNS = (*REQUIRED_COLUMNS, "note")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return one validation result per distinct file: empty, missing_columns, malformed or ok.

    Each file is checked within its own row, so deduplication shuffles only the results, not the content.
    """
    # A generator's output column is evaluated once, however many expressions reference it.
    records_df = files_df.select(
        "file_id", "file_name", F.explode(F.array(_split_records())).alias("records")
    )
    file_stats_df = records_df.select(
        "file_id",
        "file_name",
        PARTNER_FILES.fields(F.get("records", 0)).alias("header"),
        F.array_max(
            F.transform("records", lambda record: F.size(PARTNER_FILES.fields(record)))
        ).alias("widest"),
        PARTNER_FILES.ends_inside_quotes(F.try_element_at("records", F.lit(-1))).alias(
            "cut_off"
        ),
        (F.size("records") - 1).cast("bigint").alias("records"),
    )
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    validation_status = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(F.col("cut_off") | (F.col("widest") > F.size("header")), "malformed")
        .otherwise("ok")
    )
    return (
        file_stats_df.distinct()
        .withColumn("verdict", validation_status)
        .select(
            "file_id",
            "file_name",
            "verdict",
            F.when(
                F.col("verdict") == "missing_columns",
                F.array_join(missing_columns, ","),
            ).alias("missing_columns"),
            F.when(F.col("verdict") == "ok", F.col("records")).alias("record_count"),
            "header",
        )
    )


def parse_accepted_orders(files_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Parse the files that passed validation into raw orders, resolving fields by header name.

    Records are rebalanced before their fields are parsed, so a large file does not cause a straggler task.
    """
    column_indexes_df = validation_df.filter("verdict = 'ok'").select(
        "file_id",
        *(
            (F.array_position("header", name).cast("int") - 1).alias(name)
            for name in ORDER_COLUMNS
        ),
    )
    accepted_df = (
        files_df.select("file_id", "content")
        .dropDuplicates(["file_id"])
        .join(column_indexes_df, "file_id")
    )
    records_df = accepted_df.select(
        "file_id",
        *ORDER_COLUMNS,
        F.posexplode(_split_records()).alias("record_no", "record"),
    )
    parsed_df = (
        records_df.filter("record_no > 0")
        .hint("rebalance")
        .withColumn("fields", PARTNER_FILES.fields(F.col("record")))
    )
    field_exprs = [F.get("fields", F.col(name)).alias(name) for name in ORDER_COLUMNS]
    return replace_missing_with_null(
        parsed_df.select("file_id", F.col("record_no").cast("bigint"), *field_exprs)
    )


def _split_records() -> Column:
    return PARTNER_FILES.records(F.regexp_replace("content", "\\A\ufeff", ""))
