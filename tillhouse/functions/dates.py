"""Mixed-format date parsing, calendar labels and date range helpers for load jobs."""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted, strip

# Regex for each date part. Valid years are 1678 to 2261; others are sentinel values such as 9999-12-31.
_DATE_PART_PATTERNS = {
    "Y": r"(167[89]|16[89]\d|1[789]\d\d|2[01]\d\d|22[0-5]\d|226[01])",
    "y": r"(\d\d)",
    "m": r"(0?[1-9]|1[0-2])",
    "d": r"(\d\d?)",
}
_PREFIX_PATTERN = r"(?s)\A\p{IsWhite_Space}*+"
_TIME_SUFFIX_PATTERN = r"(?:[ T]\d\d:.*+)?\p{IsWhite_Space}*+\z"

# Formats with a month name, applied after removing commas, periods and ordinal suffixes.
_NAMED_MONTH_FORMATS = (
    "d MMM yyyy",
    "MMM d yyyy",
    "yyyy MMM d",
    "d MMMM yyyy",
    "MMMM d yyyy",
    "yyyy MMMM d",
)
# POSIX pivot for two-digit years. Later years map to the previous century.
_TWO_DIGIT_YEAR_MAX = 2068


def _build_numeric_date_sql(col_sql: str, field_orders: Sequence[str]) -> str:
    """Build SQL to parse a numeric date with a consistent separator in the first matching order, such as ``dmY``."""

    def build_when_clause(field_order: str) -> str:
        first, second, third = (_DATE_PART_PATTERNS[part] for part in field_order)
        pattern = rf"r'{_PREFIX_PATTERN}{first}([-/.]){second}\2{third}{_TIME_SUFFIX_PATTERN}'"
        group_refs = dict(zip(field_order, ("$1", "$3", "$4"), strict=True))
        iso_replacement = (
            "{Y}-{m}-{d}" if "Y" in field_order else "20{y}-{m}-{d}"
        ).format(**group_refs)
        return f"WHEN {col_sql} RLIKE {pattern} THEN regexp_replace({col_sql}, {pattern}, '{iso_replacement}')"

    return (
        f"try_cast(CASE {' '.join(map(build_when_clause, field_orders))} END AS date)"
    )


def parse_date(column: str, day_first: bool = False) -> Column:
    """Parse a numeric date separated by ``-``, ``/`` or ``.``, ignoring a trailing time; null if invalid.

    A leading year implies year, month, day. When the year is last, ``day_first`` only affects
    ambiguous dates: ``25/12/2024`` parses as 25 December with either setting.
    """
    col_sql = quoted(column)
    fallback_sql = _build_numeric_date_sql(
        col_sql, ("Ymd", "dmY", "mdY") if day_first else ("Ymd", "mdY", "dmY")
    )
    return F.expr(
        rf"IF({col_sql} RLIKE r'\A20\d\d-\d\d-\d\d\z', try_cast({col_sql} AS date), {fallback_sql})"
    )


def parse_free_form_date(column: str, day_first: bool = False) -> Column:
    """Parse free-form date formats that ``parse_date`` does not support.

    Accepts ``20240705``, ``05/07/24`` (years 1969 to 2068) and English month names as in
    ``5 Jul 2024`` or ``July 5th, 2024``, each with an optional time.
    """
    col_sql = quoted(column)
    compact = F.regexp_extract(
        col_sql,
        rf"{_PREFIX_PATTERN}({_DATE_PART_PATTERNS['Y']}\d\d\d\d){_TIME_SUFFIX_PATTERN}",
        1,
    )
    cleaned = F.regexp_replace(
        strip(column), r"(?s)[ T]\d\d:.*|(?<=\d)(?:st|nd|rd|th)\b|(?i)(?<=sep)t\b", ""
    )
    cleaned = F.regexp_replace(cleaned, r"[-/.,\s]+", " ")
    has_month_name = cleaned.rlike(
        rf"\A(?=.*\b{_DATE_PART_PATTERNS['Y']}\b)(?=.*[A-Za-z]{{3}})\w+ \w+ \d+\z"
    )
    short_date = F.expr(
        _build_numeric_date_sql(
            col_sql, ("dmy", "mdy") if day_first else ("mdy", "dmy")
        )
    )
    return F.coalesce(
        F.when(compact != "", F.try_to_date(compact, "yyyyMMdd")),
        F.when(
            F.year(short_date) > _TWO_DIGIT_YEAR_MAX,
            F.add_months(short_date, -100 * 12),
        ).otherwise(short_date),
        F.when(
            has_month_name,
            F.coalesce(*(F.try_to_date(cleaned, fmt) for fmt in _NAMED_MONTH_FORMATS)),
        ),
    )


def year_month(column: str) -> Column:
    """Format a date as a month label, such as ``2024-07``."""
    return F.expr(f"substr(string({quoted(column)}), 1, 7)")


def year_quarter(date_col: Column | str) -> Column:
    """Format a date as a quarter label, such as ``2024-Q3``."""
    return F.concat_ws(
        "-Q", F.year(date_col).cast("string"), F.quarter(date_col).cast("string")
    )


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def as_day(value: date | str | None) -> date:
    """Coerce a date or ``YYYY-MM-DD`` string to a date. Raise ``ValueError`` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"expected a day as YYYY-MM-DD, got {value!r}")


def day_range(start_date: date | str, end_date: date | str) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start_date, end_date = as_day(start_date), as_day(end_date)
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_date} is before the first day {start_date}"
        )
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def get_distinct_months(days: Collection[date]) -> list[str]:
    """Return the sorted distinct ``YYYY-MM`` months of the given dates."""
    return sorted({f"{day:%Y-%m}" for day in days})


def days_in_months(months: Collection[str]) -> list[date]:
    """Return every date in the given ``YYYY-MM`` months."""
    month_starts = [as_day(f"{month}-01") for month in sorted(months)]
    return [
        start + timedelta(days=n)
        for start in month_starts
        for n in range(monthrange(start.year, start.month)[1])
    ]


def build_date_filter(column: str, days: Collection[date]) -> Column:
    """Build a filter on the given dates that supports Parquet predicate pushdown and partition pruning."""
    if not days:
        return F.lit(False)
    min_date, max_date = min(days), max(days)
    condition = f"{column} BETWEEN DATE '{min_date}' AND DATE '{max_date}'"
    if len(set(days)) <= (max_date - min_date).days:
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        condition += f" AND {column} IN ({date_literals})"
    return F.expr(condition)
