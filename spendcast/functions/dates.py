"""Booking date parsing and calendar expressions for months and Monday-to-Sunday weeks."""

from __future__ import annotations

from collections.abc import Sequence

from spendcast.functions.sql import literal

# Alias for the default booking date formats: yyyy-MM-dd with an optional HH:mm:ss, and M/d/yyyy.
DEFAULT_FORMATS = "usual"
_YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_MONTH_FIRST_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"


def parse_date(text: str, formats: Sequence[str] = ()) -> str:
    """Parse a booking date, dropping the time; null if the text is not a valid date.

    The format is never inferred. ``formats`` are Spark date patterns or the alias ``usual``, tried in order.
    """
    if formats:
        attempts = (
            (
                parse_date(text)
                if fmt == DEFAULT_FORMATS
                else _parse_with_pattern(text, fmt)
            )
            for fmt in formats
        )
        return f"coalesce({', '.join(attempts)})"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN substring({text}, 1, 10)
        WHEN {text} RLIKE r'{_MONTH_FIRST_PATTERN}' THEN regexp_replace({text}, r'{_MONTH_FIRST_PATTERN}', '$3-$1-$2')
    END AS DATE)"""


def month_end(day: str, month_offset: int | str = 0) -> str:
    """Return the last day of the month containing ``day``, shifted by ``month_offset`` months."""
    return (
        f"last_day({day})"
        if month_offset == 0
        else f"last_day(add_months({day}, {month_offset}))"
    )


def month_number(day: str) -> str:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return f"((year({day}) - 1970) * 12 + month({day}) - 1)"


def month_end_of_number(number: str) -> str:
    """Convert a ``month_number`` value to the last day of that month."""
    return month_end("DATE'1970-01-01'", number)


def month_difference(end_date: str, start_date: str) -> str:
    """Count calendar months between two dates, ignoring the day of month: October 31 to February 1 is 4."""
    return f"({month_number(end_date)} - {month_number(start_date)})"


def iso_week_key(day: str) -> str:
    """Return the ISO year and week without zero padding, such as ``2020-53`` for 2021-01-03."""
    return f"concat(extract(YEAROFWEEK FROM {day}), '-', weekofyear({day}))"


def week_ending_sunday(day: str) -> str:
    """Return the first Sunday on or after ``day``."""
    return f"next_day(date_sub({day}, 1), 'SUN')"


def last_sunday_of_month(day: str) -> str:
    """Return the last Sunday of the month containing ``day``."""
    return f"next_day(date_sub(last_day({day}), 7), 'SUN')"


def week_of_month(day: str) -> str:
    """Return the week of the month (1 to 6), where week 1 contains the 1st."""
    return f"CAST((day({day}) + weekday(trunc({day}, 'MM')) + 6) DIV 7 AS INT)"


def sunday_of_week(day_in_month: str, week: str) -> str:
    """Return the Sunday that ends the given week of the month, which may fall in the next month."""
    first_sunday = week_ending_sunday(f"trunc({day_in_month}, 'MM')")
    return f"date_add({first_sunday}, 7 * ({week} - 1))"


def month_ends_on_sunday(day: str) -> str:
    """Check whether the month containing ``day`` ends on a Sunday."""
    return f"(weekday(last_day({day})) = 6)"


def _parse_with_pattern(text: str, pattern: str) -> str:
    """Parse with a Spark date pattern, rejecting year 0 and five-digit years, which only Spark's parser accepts."""
    parsed_date = f"try_to_date({text}, {literal(pattern)})"
    return f"IF(year({parsed_date}) BETWEEN 1 AND 9999, {parsed_date}, NULL)"
