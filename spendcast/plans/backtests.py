"""Backtests that measure per-series forecast accuracy on the most recent complete months.

The latest booked month may be incomplete, so the test period ends just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.dates import month_difference
from spendcast.functions.series_ids import UNIQUE_ID
from spendcast.functions.sql import literal, named_columns, with_columns
from spendcast.models.additive import weekly_additive
from spendcast.models.base import Model
from spendcast.operators.evaluation import (
    TEST_MONTHS,
    select_best_baselines,
    score_baselines,
    build_backtest_series,
)
from spendcast.operators.joins import union_results
from spendcast.operators.postprocess import monthly_predictions
from spendcast.operators.series import SpendHistory, filter_series, select_forecastable
from spendcast.plans.forecasting import predict_future
from spendcast.plans.inputs import Purchases
from spendcast.plans.model_runs import get_routable_models
from spendcast.schema import SERIES_KEYS
from spendcast.sources.sinks import write_csv, write_table
from spendcast.sources.staging import resolve_output_dir, materialize


def _load_backtest_series(
    spark: SparkSession, data_dir: str, test_months: int
) -> DataFrame:
    return build_backtest_series(
        Purchases.in_folder(spark, data_dir).stored_history(), test_months
    )


def backtest_baselines(
    spark: SparkSession, data_dir: str, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Score four baseline forecasts on each series, as a benchmark for trained models."""
    scores = score_baselines(
        _load_backtest_series(spark, data_dir, test_months)
    ).selectExpr(*SERIES_KEYS, "inline_outer(scores)")
    return scores.selectExpr(
        *SERIES_KEYS, "model_name", "actual", "predicted", "abs_error"
    )


def choose_model_per_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_months: int = TEST_MONTHS,
) -> DataFrame:
    """Select the baseline with the lowest backtest error for each series and write one CSV id list per model."""
    best = select_best_baselines(
        score_baselines(_load_backtest_series(spark, data_dir, test_months)).selectExpr(
            "*", UNIQUE_ID
        )
    )
    output_path = resolve_output_dir(spark, output_dir, "choose_model_per_series")
    choices = write_table(best, f"{output_path}/choices")
    write_csv(
        choices.select("unique_id", "model_name"),
        f"{output_path}/id_lists",
        partition_by="model_name",
    )
    return choices


def run_backtest(backtest_series: DataFrame, model: Model) -> DataFrame:
    """Forecast the output of ``build_backtest_series`` and compare predicted with actual spend for each test month."""
    forecasts = predict_future(backtest_series, model, keep=["actuals"])
    monthly_forecasts = monthly_predictions(
        forecasts, [*SERIES_KEYS, "model_name", "cutoff", "actuals"]
    )
    return (
        with_columns(monthly_forecasts, horizon=month_difference("month_end", "cutoff"))
        .selectExpr(
            *SERIES_KEYS,
            "model_name",
            "month_end",
            "horizon",
            "get(actuals, horizon - 1) AS actual",
            "predicted",
        )
        .filter("actual IS NOT NULL")
        .selectExpr("*", "abs(double(actual) - predicted) AS abs_error")
    )


def backtest_additive(
    spark: SparkSession, data_dir: str, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Backtest the main model by month, training only on lines from before the test period."""
    return run_backtest(
        _load_backtest_series(spark, data_dir, test_months), weekly_additive()
    ).drop("model_name")


def recommend_model_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_months: int = TEST_MONTHS,
) -> DataFrame:
    """Route each selected series to the routable model with the lowest backtest error.

    A series with too little history has ``backtested`` set to false and falls back to the main model. For
    the rest, the main model's error is included for comparison.
    Writes ``model_routes.parquet``, which can replace the manually maintained lists in ``forecast_by_route``.
    """
    routes = select_best_routes(
        Purchases.in_folder(spark, data_dir).stored_history(), test_months
    )
    return write_table(
        routes,
        f"{resolve_output_dir(spark, output_dir, 'recommend_model_routes')}/model_routes.parquet",
    )


def select_best_routes(
    history: SpendHistory, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Return the best model route for each forecastable series in ``history``; see ``recommend_model_routes``."""
    main_model = literal(weekly_additive().name)
    selected_keys = select_forecastable(history.series).select(*SERIES_KEYS)
    backtest_series = materialize(
        filter_series(build_backtest_series(history, test_months), selected_keys)
    )
    monthly_errors = union_results(
        run_backtest(backtest_series, model) for model in get_routable_models()
    )
    model_errors = monthly_errors.groupBy(*SERIES_KEYS, "model_name").agg(
        *named_columns(error="round(sum(abs_error), 6)")
    )
    best_models = model_errors.groupBy(*SERIES_KEYS).agg(
        *named_columns(
            best="min(struct(error, model_name))",
            main_model_error=f"max(error) FILTER (WHERE model_name = {main_model})",
        )
    )
    return selected_keys.join(best_models, list(SERIES_KEYS), "left").selectExpr(
        *SERIES_KEYS,
        UNIQUE_ID,
        f"coalesce(best.model_name, {main_model}) AS model_name",
        "best IS NOT NULL AS backtested",
        "best.error AS abs_error",
        "main_model_error",
    )
