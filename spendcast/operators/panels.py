"""Zero-filled panels covering every period from a series' first purchase to the cutoff.

All functions take packed series. Each grain indexes its periods consecutively, so a single array expression
aggregates the purchases and fills the gaps. No calendar table, join or shuffle is needed, and coarser
panels are built without an intermediate daily panel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendcast.functions.amounts import array_sum, total
from spendcast.functions.arrays import sum_by_period
from spendcast.functions.dates import (
    iso_week_key,
    month_end,
    month_end_of_number,
    month_ends_on_sunday,
    month_number,
    sunday_of_week,
    week_of_month,
)
from spendcast.functions.sql import named_columns, over_clause, with_columns
from spendcast.schema import SERIES_KEYS, TOTAL_AMOUNT_TYPE

# Sundays are the dates whose proleptic Gregorian ordinal is divisible by seven.
_UNIX_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()
_MAX_WEEKS_PER_MONTH = 6


def _week_number(day: str) -> str:
    """Build SQL that indexes month-bounded weeks by the first Sunday on or after ``day``, capped at the month's last Sunday."""
    return f"int((least(unix_date({day}) + 6, unix_date(last_day({day}))) + {_UNIX_EPOCH_ORDINAL}) DIV 7)"


def _sunday_of_week(week_number: str) -> str:
    return f"date_from_unix_date(7 * {week_number} - {_UNIX_EPOCH_ORDINAL})"


def _week_end(week_number: str, first_day: str) -> str:
    return _sunday_of_week(
        f"({week_number} + int({_sunday_of_week(week_number)} < {first_day}))"
    )


class Grain(NamedTuple):
    """SQL builders that map a date to its period index (``number``) and that index to the period's date (``label``)."""

    number: Callable[[str], str]
    label: Callable[[str], str]


GRAINS = {
    "daily": Grain("unix_date({})".format, "date_from_unix_date({})".format),
    "weekly": Grain(
        _week_number, lambda week_number: _week_end(week_number, "dates[0]")
    ),
    "monthly": Grain(month_number, month_end_of_number),
}


def resample(series: DataFrame, grain: str) -> DataFrame:
    """Resample ``dates`` and ``amounts`` to a packed ``daily``, ``weekly`` or ``monthly`` panel."""
    to_period, to_label = GRAINS[grain]
    dates = f"transform(sequence({to_period('dates[0]')}, {to_period('cutoff')}), period -> {to_label('period')})"
    return with_columns(series, dates=dates, amounts=period_totals(to_period))


def period_totals(to_period: Callable[[str], str]) -> str:
    """Build SQL for the zero-filled totals of a packed series, grouped by the period index from ``to_period``."""
    return sum_by_period(
        f"transform(dates, day -> {to_period('day')})",
        "amounts",
        TOTAL_AMOUNT_TYPE,
        to_period("cutoff"),
    )


def panel_length(grain: str, first_day: str) -> str:
    """Build SQL for the number of periods from a series' first purchase to its ``cutoff``, inclusive."""
    to_period = GRAINS[grain].number
    return f"({to_period('cutoff')} - {to_period(first_day)} + 1)"


def summarise_panel(
    series: DataFrame, grain: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each series' date range, row count, zero-amount row count and total without exploding the panel."""
    to_period, to_label = GRAINS[grain]
    totals = "amounts" if grain == "daily" else period_totals(to_period)
    row_count = f"bigint({panel_length(grain, 'dates[0]')})"
    summary_cols = named_columns(
        grain=f"'{grain}'",
        cutoff="cutoff",
        first_date=to_label(to_period("dates[0]")),
        last_date=to_label(to_period("cutoff")),
        row_count=row_count,
        zero_rows=f"{row_count} - size(filter({totals}, amount -> amount <> 0))",
        gross_amount=array_sum("amounts"),
    )
    return series.select(*keys, *summary_cols)


def fill_missing_dates(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series and calendar day, zero-filling the gap after each purchase date."""
    gap_days = (
        "coalesce(datediff(get(dates, place + 1), day) - 1, datediff(cutoff, day))"
    )
    purchases = (
        f"transform(dates, (day, place) -> struct(day, amounts[place], {gap_days}))"
    )
    return (
        series.selectExpr(*keys, f"inline({purchases}) AS (day, amount, quiet_days)")
        .selectExpr("*", "explode(sequence(0, quiet_days)) AS later")
        .selectExpr(
            *keys,
            "date_add(day, later) AS booking_date",
            "IF(later = 0, amount, 0) AS gross_amount",
        )
    )


def resample_monthly(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one row per series and calendar month. In a packed weekly panel, a week belongs to the month of its Sunday."""
    monthly_df = _explode_periods(series, keys, month_number)
    return monthly_df.selectExpr(
        *keys, f"{month_end_of_number('period')} AS month_end", "gross_amount"
    )


def resample_weekly(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one row per series and week, where weeks end on Sunday and never cross a month boundary.

    A partial first week of a month stays separate, and the days after the month's last Sunday are merged into
    that Sunday's week. If a series starts within those days, they are labelled with the next Sunday instead.
    Such a series has two rows with its first ``week_end``, distinguished by ``month_end``.
    """
    return _explode_weeks(series, keys).selectExpr(
        *keys, "month_end", "week_end", "day_count", "gross_amount"
    )


def get_first_weeks(
    series: DataFrame, num_weeks: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the first ``num_weeks`` rows of ``resample_weekly`` for each series, numbered from 1 in ``row_no``."""
    first_weeks_df = _explode_weeks(series, keys).filter(f"place < {int(num_weeks)}")
    return first_weeks_df.selectExpr(
        *keys, "place + 1 AS row_no", "month_end", "week_end", "gross_amount"
    )


def merge_duplicate_weeks(weekly_df: DataFrame) -> DataFrame:
    """Sum the first two weeks of a packed weekly panel if they share a Sunday, so that each date is unique."""
    has_duplicate = "get(dates, 1) <=> dates[0]"
    merged_amounts = (
        "concat(array(amounts[0] + amounts[1]), slice(amounts, 3, size(amounts)))"
    )
    return with_columns(
        weekly_df,
        dates=f"IF({has_duplicate}, slice(dates, 2, size(dates)), dates)",
        amounts=f"IF({has_duplicate}, {merged_amounts}, amounts)",
    )


def week_of_month_totals(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series, month and week of month, without merging partial weeks."""

    def to_period(day: str) -> str:
        return (
            f"({month_number(day)} * {_MAX_WEEKS_PER_MONTH} + {week_of_month(day)} - 1)"
        )

    month_end_expr = month_end_of_number(f"int(floor(period / {_MAX_WEEKS_PER_MONTH}))")
    start_date = "greatest(date_sub(week_end, 6), trunc(month_end, 'MM'), first_day)"
    return (
        _explode_periods(series, keys, to_period)
        .selectExpr(
            "*",
            f"{month_end_expr} AS month_end",
            f"pmod(period, {_MAX_WEEKS_PER_MONTH}) + 1 AS week_number",
        )
        .filter(f"week_number < 5 OR week_number <= {week_of_month('month_end')}")
        .selectExpr("*", f"{sunday_of_week('month_end', 'week_number')} AS week_end")
        .selectExpr(
            *keys,
            "month_end",
            "week_number",
            "week_end",
            f"{iso_week_key('week_end')} AS iso_week",
            f"{month_ends_on_sunday('month_end')} AS month_ends_on_sunday",
            f"datediff(least(week_end, month_end), {start_date}) + 1 AS day_count",
            "gross_amount",
        )
    )


def merge_trailing_week(
    week_of_month_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Convert the output of ``week_of_month_totals`` to that of ``resample_weekly``.

    A week that extends into the next month is merged into the previous week, if the series has one in the same month.
    """
    prev_week_end = f"lag(week_end) {over_clause([*keys, 'month_end'], 'week_number')}"
    merged_week_end = (
        f"IF(week_end > month_end, coalesce({prev_week_end}, week_end), week_end)"
    )
    grouped_weeks = with_columns(week_of_month_df, week_end=merged_week_end).groupBy(
        *keys, "month_end", "week_end"
    )
    return grouped_weeks.agg(
        *named_columns(
            day_count="int(sum(day_count))", gross_amount=total("gross_amount")
        )
    )


def _explode_periods(
    series: DataFrame, keys: Sequence[str], to_period: Callable[[str], str]
) -> DataFrame:
    """Explode to one row per series and ``period``, with its zero-based position (``place``) and the series' ``first_day``."""
    totals_df = series.selectExpr(
        *keys, "dates[0] AS first_day", f"{period_totals(to_period)} AS totals"
    )
    # Without "outer", Spark infers a non-empty filter that evaluates the totals a second time.
    exploded_df = totals_df.selectExpr(
        *keys, "first_day", "posexplode_outer(totals) AS (place, gross_amount)"
    )
    return with_columns(exploded_df, period=f"{to_period('first_day')} + place")


def _explode_weeks(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    sunday = _sunday_of_week("period")
    start_date = f"greatest(date_sub({sunday}, 6), trunc({sunday}, 'MM'), first_day)"
    end_date = f"IF(date_add({sunday}, 7) > {month_end(sunday)}, {month_end(sunday)}, {sunday})"
    return with_columns(
        _explode_periods(series, keys, _week_number),
        month_end=month_end(sunday),
        week_end=_week_end("period", "first_day"),
        day_count=f"datediff({end_date}, {start_date}) + 1",
    )
