"""String cleaning: missing values, whitespace and case normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it as one identifier, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def replace_missing_with_null(
    df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null in every string column."""
    token_literals = ", ".join(
        "'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens
    )
    max_bytes = max((len(token.encode()) for token in tokens), default=0)

    def null_if_missing(col_sql: str) -> Column:
        # Check the length first: it is cheaper than the lookup, and most values are longer than any token.
        return F.expr(
            f"IF(octet_length({col_sql}) <= {max_bytes} AND {col_sql} IN ({token_literals}), NULL, {col_sql})"
        )

    return df.withColumns(
        {name: null_if_missing(quoted(name)) for name in get_string_columns(df)}
    )


def _build_trim_sql(column: str) -> str:
    return f"nullif(btrim({quoted(column)}, '{WHITE_SPACE}'), '')"


def _build_capitalise_sql(word_sql: str) -> str:
    return f"upper(substr({word_sql}, 1, 1)) || lower(substr({word_sql}, 2))"


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace. Blank values become null."""
    return F.expr(_build_trim_sql(column))


def is_blank(column: str) -> Column:
    """Return true for null, empty and whitespace-only values."""
    return F.expr(rf"({quoted(column)} RLIKE r'\P{{IsWhite_Space}}') IS NOT true")


def lower_label(column: str) -> Column:
    """Trim and lowercase a label. Most values are already clean and take a cheaper fast path."""
    col_sql = quoted(column)
    return F.expr(
        rf"IF({col_sql} RLIKE r'\A[a-z_]++\z', {col_sql}, lower({_build_trim_sql(column)}))"
    )


def title_label(column: str) -> Column:
    """Strip a name and capitalise each run of letters: ``éva-LOU d'arn`` is ``Éva-Lou D'Arn``.

    ``initcap`` would restart only after spaces. A name that is tidy already, or a single word, needs no splitting.
    """
    col_sql = quoted(column)
    tokens_sql = rf"regexp_extract_all({_build_trim_sql(column)}, r'\pL++|\PL++', 0)"
    capitalised_sql = rf"transform({tokens_sql}, run -> IF(run RLIKE r'\A\pL', {_build_capitalise_sql('run')}, run))"
    title_case_pattern = r"\p{Lu}\p{Ll}*+"
    return F.expr(
        rf"""CASE WHEN {col_sql} RLIKE r'\A{title_case_pattern}(?:[ -]{title_case_pattern})*+\z' THEN {col_sql}
                  WHEN {col_sql} RLIKE r'\A\pL++\z' THEN {_build_capitalise_sql(col_sql)}
                  ELSE array_join({capitalised_sql}, '') END"""
    )
