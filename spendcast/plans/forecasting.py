"""Forecasting jobs that fit one model per selected series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendcast.concurrency import run_concurrently
from spendcast.functions.amounts import clip_at_zero
from spendcast.functions.series_ids import UNIQUE_ID
from spendcast.functions.sql import literal
from spendcast.models.additive import (
    monthly_additive,
    weekly_additive,
    weekly_intervals,
)
from spendcast.models.base import HORIZON_MONTHS, HORIZON_WEEKS, Model
from spendcast.models.boosted import daily_boosted
from spendcast.models.zero_inflated import zero_inflated
from spendcast.operators.panels import panel_length, resample, resample_monthly
from spendcast.operators.per_series import (
    get_failed_series,
    run_per_series,
    filter_successful_fits,
)
from spendcast.operators.postprocess import (
    filter_after_cutoff,
    explode_forecasts,
    monthly_predictions,
    repair_negatives,
    sum_by_month,
)
from spendcast.operators.series import (
    MIN_DAYS,
    SPARSE_THRESHOLD_DAYS,
    STALE_MONTHS,
    SelectionCriteria,
    SpendHistory,
    rollup_series,
    shift_month_end,
)
from spendcast.plans.inputs import Purchases
from spendcast.plans.preparation import write_id_lists, write_undated_lines
from spendcast.schema import SERIES_KEYS
from spendcast.sources.sinks import append_failures, write_report, write_table
from spendcast.sources.staging import (
    resolve_output_dir,
    materialize,
    materialize_with_metrics,
)

SERIES_MODEL_KEYS = (*SERIES_KEYS, "model_name")
PANEL_COLUMNS = ("dates", "amounts")
BUDGET_LEVEL = ("property_name", "category_standard")


@dataclass(frozen=True)
class Forecast:
    """The outputs of a forecast run: monthly ``predictions`` and ``actuals`` per model, and ``failures``."""

    predictions: DataFrame
    actuals: DataFrame
    failures: DataFrame


def predict_future(
    series_df: DataFrame, model: Model, keep: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Fit the model to each materialized series and return the predictions after the cutoff.

    Negative predictions are repaired if ``model.repair`` is set. The output schema is the same for every
    model, so results can be unioned. By default the input panel is retained, as the actuals are derived from it.
    """
    fits_df = run_per_series(series_df, model._replace(outputs=("predicted",)), keep)
    return filter_after_cutoff(
        repair_negatives(fits_df).drop("original", "donor_gaps")
        if model.repair
        else fits_df
    )


def record_fits(
    fits_df: DataFrame,
    model_names: Sequence[str],
    output_dir: str,
    log_dir: str | None = None,
) -> DataFrame:
    """Materialize the fits, report success and failure counts per model, and append failed series to ``failure_log``.

    The log is written to ``output_dir`` by default. Pass ``log_dir`` to share one log across runs.
    """
    count_exprs = {
        name: f"""struct(count_if(model_name = {literal(name)} AND error IS NULL) AS forecast,
            count_if(model_name = {literal(name)} AND error IS NOT NULL) AS failed)"""
        for name in model_names
    }
    fits_df, metrics = materialize_with_metrics(fits_df, **count_exprs)
    if any(counts.failed for counts in metrics.values()):
        append_failures(
            get_failed_series(fits_df), f"{log_dir or output_dir}/failure_log"
        )
    counts_by_model = {name: counts.asDict() for name, counts in metrics.items()}
    write_report(fits_df.sparkSession, output_dir, {"series": counts_by_model})
    return fits_df


def write_forecast_outputs(
    fits_df: DataFrame,
    model_names: Sequence[str],
    output_dir: str,
    log_dir: str | None = None,
) -> Forecast:
    """Record the fits from ``predict_future`` and write their monthly ``predictions`` and ``actuals``.

    Failed series are excluded from both tables.
    """
    fits_df = record_fits(fits_df, model_names, output_dir, log_dir)
    predictions_df = monthly_predictions(
        fits_df, [*SERIES_MODEL_KEYS, "cutoff"]
    ).selectExpr("*", UNIQUE_ID)
    actuals_df = resample_monthly(
        filter_successful_fits(fits_df), SERIES_MODEL_KEYS
    ).selectExpr("*", UNIQUE_ID)
    written_dfs = run_concurrently(
        fits_df.sparkSession,
        lambda: write_table(predictions_df, f"{output_dir}/predictions"),
        lambda: write_table(actuals_df, f"{output_dir}/actuals"),
    )
    return Forecast(*written_dfs, failures=get_failed_series(fits_df))


def run_model(
    series_df: DataFrame, model: Model, output_dir: str, log_dir: str | None = None
) -> Forecast:
    """Run one model on materialized packed series and write its outputs."""
    return write_forecast_outputs(
        predict_future(series_df, model), [model.name], output_dir, log_dir
    )


def run_forecast(
    history: SpendHistory,
    model: Model,
    output_dir: str,
    cutoff: date | None = None,
    selection: SelectionCriteria = SelectionCriteria(),
) -> Forecast:
    """Run the main forecast job: call ``run_model`` and concurrently write the ID lists and undated lines."""
    series_df = history.as_of(cutoff)
    forecast, *_ = run_concurrently(
        series_df.sparkSession,
        lambda: run_model(selection.selected(series_df), model, output_dir),
        lambda: write_id_lists(series_df, output_dir, selection),
        lambda: write_undated_lines(history, output_dir),
    )
    return forecast


def forecast_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = None,
    weeks: int = HORIZON_WEEKS,
    fix_names: bool = False,
    date_formats: Sequence[str] = (),
    min_days: int = MIN_DAYS,
    stale_months: int = STALE_MONTHS,
    sparse_below_days: int = SPARSE_THRESHOLD_DAYS,
) -> DataFrame:
    """Forecast twelve months of spend for every series with regular purchases. This is the main job.

    Fits the weekly additive model per series, repairs negative weekly predictions, aggregates weeks by the
    month of their Sunday, and clips monthly totals at 0. Writes ``predictions``, ``actuals``, both ID
    lists, ``undated_lines``, the ``failure_log`` and a report.

    ``fix_names`` first corrects the misspellings listed in ``name_fixes``. ``date_formats`` are tried in order;
    each is a Spark pattern such as d/M/yyyy, or "usual" for the default formats. A series is forecast if it has
    at least ``min_days`` purchase days, unless its last purchase was ``stale_months`` or more months ago. A series
    with fewer than ``sparse_below_days`` purchase days is listed as unselected.
    """
    history = Purchases.in_folder(
        spark, data_dir, fix_names, date_formats
    ).stored_history()
    resolved_dir = resolve_output_dir(spark, output_dir, "forecast_spend")
    selection = SelectionCriteria(min_days, stale_months, sparse_below_days)
    predictions_df = run_forecast(
        history, weekly_additive(weeks), resolved_dir, cutoff, selection
    ).predictions
    return predictions_df.selectExpr(
        *SERIES_KEYS, "unique_id", "month_end", "periods AS sundays", "predicted"
    )


def forecast_by_level(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: Sequence[str] = BUDGET_LEVEL,
) -> DataFrame:
    """Run the main job on rolled-up series, so that budgets also cover items too sparse to forecast individually.

    ``level`` lists the series keys to group by. The other keys are set to ``all`` in IDs and written outputs.
    """
    history = rollup_series(
        Purchases.in_folder(spark, data_dir).stored_history(), level
    )
    forecast = run_forecast(
        history,
        weekly_additive(),
        resolve_output_dir(spark, output_dir, "forecast_by_level"),
    )
    return forecast.predictions.selectExpr(
        *level, "month_end", "periods AS sundays", "predicted"
    )


def forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly actual spend reported alongside the forecasts, without fitting a model.

    As with predictions, each week is assigned to the month of its Sunday. Single-week series have no
    forecast and are excluded.
    """
    selected_df = Purchases.in_folder(spark, data_dir).selected()
    weekly_df = resample(
        selected_df.filter(f"{panel_length('weekly', 'dates[0]')} >= 2"), "weekly"
    )
    return resample_monthly(weekly_df).selectExpr(
        *SERIES_KEYS, UNIQUE_ID, "month_end", "gross_amount"
    )


def forecast_complete_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = None,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast from complete months only, so that a partial last month does not bias the trend downward.

    The cutoff defaults to the last month end covered by the data, and the horizon includes every Sunday
    in the following ``months`` months. Writes the same outputs as ``forecast_spend``.
    """
    history = Purchases.in_folder(spark, data_dir).stored_history()
    cutoff = cutoff or history.cutoff(
        months_earlier=int(history.latest_date != history.cutoff())
    )
    weeks = (
        _count_sundays_between(cutoff, shift_month_end(cutoff, months))
        if cutoff
        else HORIZON_WEEKS
    )
    resolved_dir = resolve_output_dir(spark, output_dir, "forecast_complete_months")
    predictions_df = run_forecast(
        history, weekly_additive(weeks), resolved_dir, cutoff
    ).predictions
    return predictions_df.selectExpr(
        *SERIES_KEYS, "month_end", "cutoff", "periods AS sundays", "predicted"
    )


def forecast_weekly_additive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each selected series into trend and yearly seasonality, over its history and a 52-week horizon."""
    model = weekly_additive()
    return explode_forecasts(
        _fit_selected_series(spark, data_dir, output_dir, model),
        "week_end",
        model.outputs,
    )


def forecast_weekly_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.8,
) -> DataFrame:
    """Return weekly forecasts with prediction intervals, so that planners can assess their uncertainty."""
    model = weekly_intervals(coverage)
    return explode_forecasts(
        _fit_selected_series(spark, data_dir, output_dir, model),
        "week_end",
        model.outputs,
    )


def forecast_monthly_additive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast twelve months directly from the monthly panel, for series that are too noisy at weekly granularity."""
    fits_df = _fit_selected_series(
        spark, data_dir, output_dir, monthly_additive(), keep=["amounts"]
    )
    return explode_forecasts(fits_df, "month_end", ["amounts", "predicted"]).selectExpr(
        *SERIES_KEYS,
        "month_end",
        "amounts AS gross_amount",
        "predicted AS fitted",
        f"{clip_at_zero('predicted')} AS predicted",
    )


def forecast_zero_inflated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with a zero-inflated model of weekly purchase probability and amount, aggregated by month.

    ``expected_weeks`` is the expected number of weeks with a purchase in each month.
    """
    model = zero_inflated()
    monthly_df = _fit_selected_series(spark, data_dir, output_dir, model, monthly=True)
    return explode_forecasts(monthly_df, "month_end", model.outputs).withColumnRenamed(
        "chance", "expected_weeks"
    )


def forecast_daily_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily spend for each selected series with boosted trees, and return twelve monthly totals."""
    fits_df = _fit_selected_series(spark, data_dir, output_dir, daily_boosted())
    return monthly_predictions(fits_df).withColumnRenamed("periods", "days")


def _fit_selected_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: Model,
    keep: Sequence[str] = (),
    monthly: bool = False,
) -> DataFrame:
    """Return the packed forecast for each selected series. Failed fits are excluded and written to the failure log.

    If ``monthly`` is set, the outputs are summed by month before they are materialized.
    """
    fits_df = run_per_series(
        materialize(Purchases.in_folder(spark, data_dir).selected()), model, keep
    )
    if monthly:
        fits_df = sum_by_month(fits_df, model.outputs)
    return filter_successful_fits(
        record_fits(
            fits_df, [model.name], resolve_output_dir(spark, output_dir, model.name)
        )
    )


def _count_sundays_between(start_date: date, end_date: date) -> int:
    """Count the Sundays in ``(start_date, end_date]``, using the fact that their ordinals are multiples of seven."""
    return end_date.toordinal() // 7 - start_date.toordinal() // 7
