"""Decimal parsing and arithmetic.

Monetary values stay decimal from parsing to final aggregation, so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.text import quoted

QUANTITY_TYPE = "decimal(12,3)"
PRICE_TYPE = "decimal(14,4)"
DISCOUNT_TYPE = "decimal(7,4)"
# Holds any quantity * price * (1 - discount) without rounding.
AMOUNT_TYPE = "decimal(36,11)"

_PLAIN_NUMBER_PATTERN = r"\A[0-9.]++\z"
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_number(column: str, decimal_type: str) -> Column:
    """Parse a string as a decimal, rounding half away from zero; null if invalid or on overflow.

    Only ASCII digits with an optional sign, decimal point and exponent are accepted, so ``12,5``,
    ``2d`` and ``inf`` become null.
    """
    col_sql = quoted(column)
    decimal_sql = f"try_cast({col_sql} AS {decimal_type})"
    magnitude_sql = f"abs(try_cast({col_sql} AS double))"
    # Handle extreme exponents by magnitude, because even try_cast fails when rescaling them exactly.
    return F.expr(
        f"""CASE WHEN {col_sql} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {decimal_sql}
                 WHEN {col_sql} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
                 WHEN {magnitude_sql} < 1e-38 THEN CAST(0 AS {decimal_type})
                 WHEN {magnitude_sql} < 1e38 THEN {decimal_sql} END"""
    )


def subtract_amounts(minuend: str, subtrahend: str) -> Column:
    """Subtract two summed amounts. The casts leave a digit for the carry so Spark does not reduce the scale."""
    return F.expr(
        f"CAST({minuend} AS decimal(37,11)) - CAST({subtrahend} AS decimal(37,11))"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null when the denominator is zero."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator``, rounded half away from zero to ``scale`` decimal places.

    High-precision decimal division keeps six decimal places, so double rounding would turn 12.349996 into 12.4.
    Integer division avoids the intermediate rounding. Operands too large for it fall back to doubles.
    """
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    abs_dividend, abs_divisor = (
        F.abs(c.try_cast("decimal(30,11)")) for c in (dividend, divisor)
    )
    approx_ratio = safe_divide(dividend, divisor) * factor
    scaled_ratio = F.call_function(
        "div", abs_dividend * (2 * factor * 10**scale) + abs_divisor, abs_divisor * 2
    )
    exact_ratio = F.when(
        F.abs(approx_ratio) < 1e12,
        F.signum(approx_ratio) * scaled_ratio / 10**scale + 0.0,
    )
    return F.coalesce(exact_ratio, F.round(approx_ratio, scale))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the final step before presenting a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
