"""Backtesting: forecast from a past origin and evaluate on the months that follow."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from spendcast.functions.amounts import cast_money, safe_ratio, array_sum
from spendcast.functions.arrays import let
from spendcast.functions.dates import month_number
from spendcast.functions.sql import with_columns
from spendcast.operators.panels import period_totals
from spendcast.operators.series import SpendHistory, select_forecastable
from spendcast.schema import SERIES_KEYS

TEST_MONTHS = 6
_LOOKBACK_MONTHS = 12


def build_backtest_series(
    history: SpendHistory, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Return the forecastable packed series as of the origin just before the last ``test_months`` complete months.

    ``known`` holds the spend for the twelve months up to the origin and ``actuals`` the spend for the
    test months after it. Months before the start of a series are filled with 0.
    """
    if not 1 <= test_months <= _LOOKBACK_MONTHS:
        raise ValueError(
            f"forecasts can be tested on 1 to {_LOOKBACK_MONTHS} months, not {test_months}"
        )

    def monthly_spend_sql(start_lag: int, end_lag: int) -> str:
        """Build SQL for the monthly spend from ``start_lag`` to ``end_lag`` months before the latest month."""
        return f"transform(sequence({start_lag}, {end_lag}), back -> coalesce(try_element_at(monthly, -1 - back), 0))"

    monthly_df = with_columns(history.series, monthly=period_totals(month_number))
    train_test_df = with_columns(
        monthly_df,
        known=monthly_spend_sql(test_months + _LOOKBACK_MONTHS, test_months + 1),
        actuals=monthly_spend_sql(test_months, 1),
    )
    origin = history.cutoff(test_months + 1)
    return select_forecastable(
        replace(history, series=train_test_df.drop("monthly")).as_of(origin)
    )


def score_baselines(series: DataFrame) -> DataFrame:
    """Score the baseline models on the output of ``build_backtest_series``.

    ``scores`` holds each baseline's ``abs_error``, ``model_name``, ``actual`` and ``predicted``, lowest error first.
    """

    def trailing_mean_sql(months: int) -> str:
        mean = cast_money(
            f"round({array_sum(f'slice(known, -{months}, {months})')} / {months}, 2)"
        )
        return f"array_repeat({mean}, size(actuals))"

    forecast_exprs = {
        "year_ago": "slice(known, 1, size(actuals))",
        "last_month": trailing_mean_sql(1),
        "mean_3": trailing_mean_sql(3),
        "mean_12": trailing_mean_sql(12),
    }
    baselines = ", ".join(
        f"struct('{name}' AS name, {expr} AS guesses)"
        for name, expr in forecast_exprs.items()
    )
    abs_errors = "zip_with(actuals, clipped, (actual, guess) -> abs(actual - guess))"
    score = let(
        f"""struct({array_sum(abs_errors)} AS abs_error, baseline.name AS model_name,
            {array_sum("actuals")} AS actual, {array_sum("clipped")} AS predicted)""",
        clipped="transform(baseline.guesses, guess -> greatest(guess, 0))",
    )
    return series.selectExpr(
        *SERIES_KEYS,
        f"sort_array(transform(array({baselines}), baseline -> {score})) AS scores",
    )


def select_best_baselines(scored_df: DataFrame) -> DataFrame:
    """Select the best and second-best baseline for each series."""
    return with_columns(
        scored_df,
        model_name="scores[0].model_name",
        abs_error="scores[0].abs_error",
        runner_up="scores[1].model_name",
        runner_up_error="scores[1].abs_error",
        relative_error=safe_ratio("scores[0].abs_error", "scores[0].actual"),
    ).drop("scores")
