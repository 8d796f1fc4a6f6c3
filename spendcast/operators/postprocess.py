"""Post-process raw predictions into monthly figures for planners.

A *packed forecast* is a packed series with two additional date-ordered arrays, ``forecast_dates`` and
``predicted``. Every transformation in this module operates within that single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from spendcast.functions.amounts import clip_at_zero, cast_money
from spendcast.functions.arrays import (
    count_dates_up_to,
    let,
    cumulative_counts,
    sum_by_period,
)
from spendcast.functions.dates import month_end, month_end_of_number, month_number
from spendcast.functions.sql import identifier, quote_identifiers, with_columns
from spendcast.operators.panels import merge_duplicate_weeks, period_totals
from spendcast.schema import SERIES_KEYS

WEEKS_PER_YEAR = 52
REPORTED_DECIMALS = 6


def year_ago_forecast(weekly_df: DataFrame) -> DataFrame:
    """Build a seasonal naive forecast for every Sunday of a packed weekly panel, plus 52 future weeks.

    Each prediction is the amount from 364 days earlier, or 0 if there is none.
    """
    merged_df = merge_duplicate_weeks(
        with_columns(weekly_df, _dates="dates", _amounts="amounts")
    )
    horizon_end = f"date_add(element_at(dates, -1), {7 * WEEKS_PER_YEAR})"
    return with_columns(
        merged_df,
        forecast_dates=f"sequence(dates[0], {horizon_end}, INTERVAL 7 DAY)",
        predicted=f"concat(array_repeat({cast_money('0')}, {WEEKS_PER_YEAR}), amounts)",
        dates="_dates",
        amounts="_amounts",
    ).drop("_dates", "_amounts")


def repair_negatives(
    forecasts: DataFrame, donors: Literal["symmetric", "nearest"] = "symmetric"
) -> DataFrame:
    """Replace each negative prediction with the weighted mean of one non-negative donor on each side.

    Donors are weighted by ``1 / (distance + 1)`` and taken from the original values, so repairs do not cascade.

    ``nearest`` uses the nearest donor on each side, at any distance. ``symmetric`` finds the smallest
    window centred on the value that contains a donor on both sides, and uses the outermost donor on
    each side; if that window extends beyond the series, the value stays negative.

    Adds ``original``, the predictions before repair, and ``donor_gaps``, which holds the ``back`` and
    ``ahead`` donor distances at the index of each negative value. A value was repaired if both are non-null.
    """
    weighted_mean = """(double(original[i - gap.back]) * (gap.ahead + 1) + double(original[i + gap.ahead]) * (gap.back + 1))
        / (gap.back + gap.ahead + 2)"""
    repaired = f"transform(donor_gaps, (gap, i) -> coalesce({weighted_mean}, double(original[i])))"
    with_donors_df = with_columns(
        forecasts,
        original="predicted",
        donor_gaps=f"IF(array_min(predicted) < 0, {_donor_distances_sql(donors)}, array())",
    )
    return with_columns(
        with_donors_df,
        predicted=f"IF(size(donor_gaps) > 0, {repaired}, CAST(original AS ARRAY<DOUBLE>))",
    )


def explode_forecasts(
    forecasts: DataFrame,
    date_column: str,
    array_columns: Sequence[str] = ("predicted",),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Explode to one row per series and forecast date, with the matching element of each of ``array_columns``."""
    quoted_columns = quote_identifiers(array_columns)
    exploded_df = forecasts.selectExpr(
        *keys,
        "cutoff",
        f"inline(arrays_zip(forecast_dates, {quoted_columns})) AS ({date_column}, {quoted_columns})",
    )
    return exploded_df.selectExpr(
        *keys, date_column, f"{date_column} > cutoff AS is_future", *array_columns
    )


def align_actuals_forecast(
    weekly_forecasts: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Align weekly predictions with actuals by week-ending Sunday; future weeks have a null actual.

    The forecast must have one value for every Sunday from the first week onwards. If the first Sunday labels
    two weeks, its prediction is repeated for the earlier one, whose days fall in the previous month.
    """
    with_repeats_df = with_columns(
        weekly_forecasts, repeats="int(get(dates, 1) <=> dates[0])"
    )
    week_ends, predicted = (
        f"concat(slice({name}, 1, repeats), {name})"
        for name in ("forecast_dates", "predicted")
    )
    weeks_df = with_repeats_df.selectExpr(
        *keys,
        f"""inline(arrays_zip({week_ends}, amounts, {predicted}, array_repeat(-1, repeats)))
            AS (week_end, gross_amount, predicted, month_shift)""",
    )
    month_end_sql = month_end("week_end", "coalesce(month_shift, 0)")
    return weeks_df.selectExpr(
        *keys, f"{month_end_sql} AS month_end", "week_end", "gross_amount", "predicted"
    )


def filter_after_cutoff(forecasts: DataFrame) -> DataFrame:
    """Drop the fitted history from ``forecast_dates`` and ``predicted``."""
    start = f"{count_dates_up_to('forecast_dates', 'cutoff')} + 1"
    future_slices = {
        name: f"slice({name}, {start}, size({name}))"
        for name in ("forecast_dates", "predicted")
    }
    return with_columns(forecasts, **future_slices)


def sum_by_month(
    forecasts: DataFrame, array_columns: Sequence[str] = ("predicted",)
) -> DataFrame:
    """Resample a packed forecast to monthly frequency by summing each of ``array_columns`` per month."""
    with_months_df = with_columns(
        forecasts, _months=f"transform(forecast_dates, day -> {month_number('day')})"
    )
    month_range = "sequence(array_min(_months), array_max(_months))"
    month_ends = f"coalesce(transform({month_range}, number -> {month_end_of_number('number')}), array())"
    sums = {
        name: sum_by_period("_months", identifier(name), "DOUBLE")
        for name in array_columns
    }
    return with_columns(with_months_df, forecast_dates=month_ends, **sums).drop(
        "_months"
    )


def monthly_predictions(
    future_df: DataFrame, keys: Sequence[str] = SERIES_KEYS, keep_empty: bool = False
) -> DataFrame:
    """Aggregate the output of ``filter_after_cutoff`` to one row per series and month.

    ``periods`` is the number of predictions summed. Totals are clipped at 0 only after summing, so an
    unrepaired negative week lowers its month's total. With ``keep_empty``, a series without predictions
    yields one row of nulls.
    """
    with_periods_df = with_columns(
        future_df, periods="array_repeat(1D, size(predicted))"
    )
    explode_function = "inline_outer" if keep_empty else "inline"
    monthly_df = sum_by_month(with_periods_df, ["periods", "predicted"]).selectExpr(
        *keys,
        f"{explode_function}(arrays_zip(forecast_dates, periods, predicted)) AS (month_end, periods, predicted)",
    )
    return with_columns(
        monthly_df, periods="int(periods)", predicted=_clip_and_round("predicted")
    )


def rollup_forecast_monthly(
    forecasts: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series and month, with ``kind`` ``actual`` up to the cutoff and ``forecast`` after it.

    The forecast must also cover the history. It is summed and clipped as in ``monthly_predictions``.
    """
    monthly_df = with_columns(
        sum_by_month(forecasts), amounts=period_totals(month_number)
    )
    return explode_forecasts(
        monthly_df, "month_end", ["amounts", "predicted"], keys
    ).selectExpr(
        *keys,
        "month_end",
        "IF(is_future, 'forecast', 'actual') AS kind",
        "amounts AS gross_amount",
        f"IF(is_future, {_clip_and_round('predicted')}, NULL) AS predicted",
    )


def _clip_and_round(month_sum: str) -> str:
    return f"IF({month_sum} IS NULL, NULL, round({clip_at_zero(month_sum)}, {REPORTED_DECIMALS}))"


def _donor_distances_sql(strategy: str) -> str:
    """Build SQL that finds the donor distances of all negative values in time linear in the series length.

    ``donors`` lists the indices of the non-negative values, with a sentinel beyond each end, and
    ``passed[i]`` counts the entries before index ``i``. Finding a donor is then a constant-time lookup.
    """

    def donor_at_or_after(index: str) -> str:
        return f"donors[passed[{index}]]"

    def donor_at_or_before(index: str) -> str:
        return f"donors[passed[{index} + 1] - 1]"

    prev_gap = f"(i - {donor_at_or_before('i')})"
    next_gap = f"({donor_at_or_after('i')} - i)"
    distance_to_end = "size(predicted) - 1 - i"
    radius = f"greatest({prev_gap}, {next_gap})"
    gaps_by_strategy = {
        "nearest": f"""struct(
            IF({prev_gap} <= i, {prev_gap}, NULL) AS back, IF({next_gap} <= {distance_to_end}, {next_gap}, NULL) AS ahead)""",
        "symmetric": f"""IF({radius} > least(i, {distance_to_end}), NULL, struct(
            i - {donor_at_or_after(f"i - {radius}")} AS back, {donor_at_or_before(f"i + {radius}")} - i AS ahead))""",
    }
    if strategy not in gaps_by_strategy:
        raise ValueError(
            f"donors must be one of {sorted(gaps_by_strategy)}, not {strategy!r}"
        )
    return let(
        f"transform(predicted, (value, i) -> IF(value < 0, {gaps_by_strategy[strategy]}, NULL))",
        donors="filter(sequence(-1, size(predicted)), i -> coalesce(get(predicted, i) >= 0, true))",
        passed=cumulative_counts("donors", "size(predicted)"),
    )
