"""Tests for column expressions, using Python's string and calendar functions as the reference."""

import calendar
from datetime import date, timedelta
from decimal import Decimal

import pytest

from spendcast.functions import amounts, dates, series_ids, text
from spendcast.functions.sql import literal
from tests.awkward_tables import INVALID_DATES
from tests.support import create_df

DAYS = [
    date(1968, 12, 1) + timedelta(offset)
    for offset in (*range(500), *range(18_900, 20_600))
]


def evaluate_expr(spark, expression, values):
    return (
        create_df(spark, x=values)
        .selectExpr(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def month_end(day):
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def closing_sunday(day):
    return day + timedelta(6 - day.weekday())


def week_of_month(day):
    return next(
        number
        for number, week in enumerate(calendar.monthcalendar(day.year, day.month), 1)
        if day.day in week
    )


def test_strip_and_normalize_name_match_python(spark):
    edge_chars = [
        *text.WHITESPACE,
        "",
        "\N{ZERO WIDTH SPACE}",
        "\N{BYTE ORDER MARK}",
        "\0",
        "~",
        "à",
        "Å",
        "\N{HOTEL}",
    ]
    values = [
        prefix + body + suffix
        for prefix in edge_chars
        for suffix in edge_chars
        for body in ("", "Ab  c")
    ]
    assert evaluate_expr(spark, text.strip("x"), values) == [
        value.strip() for value in values
    ]
    assert evaluate_expr(spark, text.normalize_name("x"), values) == [
        value.strip().lower() for value in values
    ]


def test_id_as_string_strips_one_trailing_point_zero(spark):
    values = ["0", " 0.0\n", "1.0.0", "10", "1.00", ".0", None]
    assert evaluate_expr(spark, text.id_as_string("x"), values) == [
        "0",
        "0",
        "1.0",
        "10",
        "1.00",
        "",
        None,
    ]
    assert evaluate_expr(spark, text.id_as_string("x"), [13070.0]) == ["13070"]


def test_parse_number_accepts_only_plain_decimals(spark):
    values = [
        "1.005",
        "-1.005",
        " +2. ",
        ".5",
        "1e3",
        "1,000",
        "9999999999999999.995",
        "-",
        "",
        "٣",
    ]
    expected = [Decimal("1.01"), Decimal("-1.01"), Decimal(2), Decimal("0.5")] + [
        None
    ] * 6
    assert (
        evaluate_expr(spark, text.parse_number("x", "DECIMAL(18,2)"), values)
        == expected
    )


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b\\",
        "${spark.master}",
        "\\%",
        "line\nbreak",
        "\U0001f3e8é",
        1e-300,
        -7,
        date(2024, 2, 29),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_date_with_default_formats(spark):
    valid_dates = ["2024-02-29", "2024-02-29 23:59:59", "2/29/2024", "02/29/2024"]
    expected = [date(2024, 2, 29)] * len(valid_dates) + [None] * len(INVALID_DATES)
    assert (
        evaluate_expr(spark, dates.parse_date("x"), valid_dates + INVALID_DATES)
        == expected
    )


def test_custom_date_formats_override_defaults(spark):
    day_first_expr = dates.parse_date("x", ["d/M/yyyy", "dd.MM.yyyy"])
    parsed = evaluate_expr(
        spark, day_first_expr, ["1/2/2024", "01.02.2024", "2024-02-01"]
    )
    assert parsed == [date(2024, 2, 1), date(2024, 2, 1), None]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (dates.month_end("x"), month_end),
        (dates.month_end_of_number(dates.month_number("x")), month_end),
        (dates.week_ending_sunday("x"), closing_sunday),
        (dates.sunday_of_week("x", dates.week_of_month("x")), closing_sunday),
        (
            dates.last_sunday_of_month("x"),
            lambda day: closing_sunday(month_end(day) - timedelta(6)),
        ),
        (dates.week_of_month("x"), week_of_month),
        (dates.iso_week_key("x"), lambda day: "{}-{}".format(*day.isocalendar())),
        (dates.month_ends_on_sunday("x"), lambda day: month_end(day).isoweekday() == 7),
    ],
)
def test_calendar_expressions_match_python(spark, expression, expected):
    assert evaluate_expr(spark, expression, DAYS) == list(map(expected, DAYS))


def test_month_difference_ignores_day_of_month(spark):
    days = [date(2023, 10, 31), date(2023, 11, 1), date(2024, 2, 29)]
    assert evaluate_expr(
        spark, dates.month_difference("DATE'2024-02-01'", "x"), days
    ) == [4, 3, 0]


def test_clip_at_zero_replaces_negatives_and_nan(spark):
    assert evaluate_expr(
        spark, amounts.clip_at_zero("x"), [-1.0, float("nan"), 2.5]
    ) == [0, 0, 2.5]


def test_builds_and_splits_series_keys(spark):
    assert evaluate_expr(spark, series_ids.series_key(["x", "x"]), ["a", "", None]) == [
        "a__a",
        "__",
        "nan__nan",
    ]
    keys = ["a___b", "____", "", "a"]
    assert evaluate_expr(spark, series_ids.split_series_key("x"), keys) == [
        key.split("__") for key in keys
    ]
