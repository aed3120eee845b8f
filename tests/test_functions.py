"""Tests for text, number and date parsing. All malformed values are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pytest

from tillhouse.frames import create_local_df
from tillhouse.functions.dates import (
    as_day,
    day_range,
    days_in_months,
    build_date_filter,
    parse_date,
    parse_free_form_date,
)
from tillhouse.functions.numbers import QUANTITY_TYPE, parse_number, rounded_ratio
from tillhouse.functions.text import (
    is_blank,
    lower_label,
    replace_missing_with_null,
    strip,
    title_label,
)


def evaluate_expression(spark, expression, values):
    """Evaluate an expression over the ``raw.text`` column on executors and map each input value to its result."""
    df = create_local_df(
        spark, [(value,) for value in values], "`raw.text` string"
    ).repartition(2)
    return dict(df.select("`raw.text`", expression).collect())


def test_only_exact_missing_tokens_become_null(spark):
    df = create_local_df(
        spark,
        [(1, "N/A", ""), (2, " N/A", "NONE"), (3, "null", "007")],
        "id int, a string, b string",
    )
    assert replace_missing_with_null(df).collect() == [
        (1, None, None),
        (2, " N/A", "NONE"),
        (3, None, "007"),
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            strip,
            {
                "\xa0\t a  b\u3000\n": "a  b",
                " \u2003": None,
                "\u200bx": "\u200bx",
                None: None,
            },
        ),
        (is_blank, {None: True, " \xa0": True, " x": False}),
        (
            lower_label,
            {
                " COMPLETED\t": "completed",
                "web": "web",
                "web\n": "web",
                "MARCHÉ": "marché",
                " ": None,
            },
        ),
        (
            title_label,
            {
                "éva-LOU d'arn": "Éva-Lou D'Arn",
                "FRANCE": "France",
                "\tb2b  pro ": "B2B  Pro",
                "é": "É",
                "e\u0301mile": "E\u0301Mile",
                "ⓐ-ⅳ": "ⓐ-ⅳ",
                "ИВАН": "Иван",
                "\xa0": None,
                None: None,
            },
        ),
    ],
)
def test_text_normalization(spark, function, expected):
    assert evaluate_expression(spark, function("raw.text"), expected) == expected


def test_parse_number_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {
        "2": "2",
        " +2.5\t": "2.5",
        ".5": "0.5",
        "5.": "5",
        "1e2": "100",
        "25E-1": "2.5",
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "0.00049999999999999999": "0",
        "999999999.9994": "999999999.999",
        "0" * 60 + "7": "7",
        "1." + "0" * 60 + "1": "1",
        "0e999": "0",
        "1e-999999999": "0",
    }
    expected = {text: Decimal(number) for text, number in cases.items()}
    assert (
        evaluate_expression(spark, parse_number("raw.text", QUANTITY_TYPE), cases)
        == expected
    )


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        ".",
        "+",
        "1.2.3",
        "12,5",
        "10%",
        "2d",
        "2f",
        "inf",
        "NaN",
        "0x10",
        "1 000",
        "٣",
        "\xa01",
        "1e",
        "e5",
        "999999999.9995",
        "1e9",
        "9" * 60,
        "1e400",
        "1e2147483647",
        "12e2147483646",
        "1e99999999999",
    ]
    assert evaluate_expression(
        spark, parse_number("raw.text", QUANTITY_TYPE), invalid_values
    ) == dict.fromkeys(invalid_values)


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = Random(3)
    pairs = [
        ("12.349996", "100"),
        ("12.35", "100"),
        ("-12.35", "100"),
        ("1", "-16"),
        ("0", "5"),
        ("1", "0"),
    ]
    pairs += [
        (f"{rng.randint(-9999, 9999)}e-2", f"{rng.choice([8, 40, -200, 7])}")
        for _ in range(300)
    ]
    df = create_local_df(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(38,11), b decimal(38,11)",
    )
    for a, b, percent in df.select(
        "a", "b", rounded_ratio("a", "b", 1, factor=100)
    ).collect():
        if b == 0:
            assert percent is None
        else:
            tenths = 1000 * Fraction(a) / Fraction(b)
            assert (
                percent
                == math.copysign(math.floor(abs(tenths) + Fraction(1, 2)), tenths) / 10
            )


def make_date_or_none(year, month, day):
    try:
        return (
            date(int(year), int(month), int(day)) if 1678 <= int(year) <= 2261 else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("day_first", [False, True])
def test_parse_date_uses_preferred_day_month_order_with_fallback(spark, day_first):
    day_month_values = ["0", "1", "02", "4", "12", "13", "29", "30", "31", "32"]
    expected = {}
    for year, a, b, separator in product(
        ["1677", "1678", "1900", "2023", "2024", "2261", "2262"],
        day_month_values,
        day_month_values,
        "-/.",
    ):
        month_first_date = make_date_or_none(year, a, b)
        day_first_date = make_date_or_none(year, b, a)
        expected[separator.join([year, a, b])] = month_first_date
        expected[separator.join([a, b, year])] = (
            day_first_date or month_first_date
            if day_first
            else month_first_date or day_first_date
        )
    assert (
        evaluate_expression(spark, parse_date("raw.text", day_first), expected)
        == expected
    )


def test_parse_date_ignores_only_padding_and_time_suffix(spark):
    valid_values = [
        "\xa02024-07-05 ",
        "2024-07-05T23:59:59-08:00",
        "2024/7/5 25:61",
        "07.05.2024 10:\nlater",
    ]
    invalid_values = [
        "2024-07/05",
        "2024-07-05 9:30",
        "2024-07-05  10:30",
        "2024-07",
        "2024-07-05x",
        "٢٠٢٤-07-05",
        "",
        None,
    ]
    expected = dict.fromkeys(valid_values, date(2024, 7, 5)) | dict.fromkeys(
        invalid_values
    )
    assert evaluate_expression(spark, parse_date("raw.text"), expected) == expected


def test_parse_free_form_date(spark):
    valid_values = [
        "5 Jul 2024",
        "July 5th, 2024",
        "05-JUL-2024 10:30",
        "2024 jul 5",
        " 20240705",
        "07/05/24",
        "7.5.24",
    ]
    invalid_values = [
        "31 Feb 2024",
        "20241305",
        "5 Jul",
        "5 Foo 2024",
        "5 Jul 2024 or so",
        "5 Jul 9999",
        "soon",
        "",
        None,
    ]
    expected = dict.fromkeys(valid_values, date(2024, 7, 5)) | dict.fromkeys(
        invalid_values
    )
    assert (
        evaluate_expression(spark, parse_free_form_date("raw.text"), expected)
        == expected
    )
    assert evaluate_expression(
        spark, parse_free_form_date("raw.text", True), ["07/05/24"]
    ) == {"07/05/24": date(2024, 5, 7)}


def test_two_digit_years_pivot_at_1969_and_september_variants_parse(spark):
    expected = {
        "12/31/68": date(2068, 12, 31),
        "1/1/69": date(1969, 1, 1),
        "2/29/96": date(1996, 2, 29),
    }
    expected |= dict.fromkeys(
        ["5 Sep 2024", "Sept. 5, 2024", "2024 September 5"], date(2024, 9, 5)
    )
    assert (
        evaluate_expression(spark, parse_free_form_date("raw.text"), expected)
        == expected
    )


@pytest.mark.parametrize(
    "value", [None, "", "20240705", "2024-7-5", "2024-02-30", datetime(2024, 7, 5)]
)
def test_as_day_rejects_malformed_input(value):
    with pytest.raises(ValueError):
        as_day(value)


def test_day_range_is_inclusive():
    assert day_range("2024-02-01", "2024-02-29") == days_in_months(["2024-02"])
    with pytest.raises(ValueError, match="before the first day"):
        day_range("2024-02-02", "2024-02-01")


@pytest.mark.parametrize("chosen", [[], [3], [3, 4, 5], [3, 5], [3, 3, 5]])
def test_date_filter_selects_exactly_the_given_days(spark, chosen):
    days = [date(2024, 7, day) for day in chosen]
    july_df = create_local_df(
        spark, [(day,) for day in days_in_months(["2024-07"])], "day date"
    )
    assert {
        row.day for row in july_df.filter(build_date_filter("day", days)).collect()
    } == set(days)
