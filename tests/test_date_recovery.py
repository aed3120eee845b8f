"""Tests for free-form date recovery, using Python's date parsing as the reference."""

from contextlib import suppress
from datetime import datetime

import pytest

from tests.support import assert_same_rows, connect_duckdb, get_sample_folder
from tillhouse.plans.cleaning import DATE_COLUMNS
from tillhouse.reports.queries import recover_free_form_dates

NAMED_MONTH_FORMATS = ["%d %b %Y", "%b %d, %Y"]


def reference_parse_date(text, day_first):
    short_year_formats = (
        ["%d/%m/%y", "%m/%d/%y"] if day_first else ["%m/%d/%y", "%d/%m/%y"]
    )
    for date_format in ["%Y%m%d", *short_year_formats, *NAMED_MONTH_FORMATS]:
        with suppress(ValueError):
            return datetime.strptime(text.strip(), date_format).date()
    return None


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_recovered_dates_match_reference_parser(spark, folders, data):
    folder = get_sample_folder("sf0.01") if data == "sample" else folders[data]
    expected = [
        (source, src_row, parsed_date)
        for source, column in DATE_COLUMNS.items()
        for src_row, text in connect_duckdb(folder)
        .sql(f"SELECT src_row, {column} FROM {source}_raw")
        .fetchall()
        if text
        and (parsed_date := reference_parse_date(text, day_first=source == "customers"))
    ]
    recovered_df = recover_free_form_dates(spark, folder).select(
        "source", "src_row", "date_value"
    )
    assert expected
    assert_same_rows(recovered_df.collect(), expected)
