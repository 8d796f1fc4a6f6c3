"""Production model runs: custom models, failure logging, model routing and resumable runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.series_ids import UNIQUE_ID
from spendcast.functions.sql import quote_identifiers, literal, literals, named_columns
from spendcast.models.additive import monthly_additive, weekly_additive
from spendcast.models.base import Model
from spendcast.models.boosted import daily_boosted
from spendcast.models.line import linear_trend
from spendcast.models.zero_inflated import zero_inflated
from spendcast.operators.cleaning import strip_strings
from spendcast.operators.joins import union_results
from spendcast.operators.per_series import get_failed_series, compute_num_fit_tasks
from spendcast.operators.postprocess import monthly_predictions
from spendcast.operators.series import filter_series, is_forecastable, series_profile
from spendcast.plans.forecasting import (
    Forecast,
    write_forecast_outputs,
    predict_future,
    run_model,
)
from spendcast.plans.inputs import Purchases
from spendcast.schema import MODEL_ROUTES, SERIES_KEYS, SERIES_KEYS_DDL
from spendcast.sources.sinks import overwrite_failures
from spendcast.sources.staging import (
    resolve_output_dir,
    materialize,
    materialize_with_metrics,
)
from spendcast.sources.stored_table import StoredTable
from spendcast.sources.tables import load_table

_MIN_BATCHES = 3


def get_routable_models() -> list[Model]:
    """Return the models that planners can reference in a route."""
    return [weekly_additive(), monthly_additive(), zero_inflated(), daily_boosted()]


def run_custom_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run a custom model, by default a linear trend, on every selected series.

    Writes ``predictions``, ``actuals`` and the ``failure_log``. A failure in one series does not affect the others.
    """
    selected_df = materialize(Purchases.in_folder(spark, data_dir).selected())
    forecast = run_model(
        selected_df,
        model or linear_trend(),
        resolve_output_dir(spark, output_dir, "run_custom_model"),
    )
    return forecast.predictions.selectExpr(
        *SERIES_KEYS, "month_end", "model_name", "predicted"
    )


def failed_series_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Model] = (),
) -> DataFrame:
    """Run models sequentially on every selected series and return the failed series for each model.

    Each model writes to a subdirectory named after it, and all append to a shared ``failure_log``. The default
    models are linear trends that require one and two years of history.
    """
    models = models or [linear_trend(), linear_trend("long_line", min_weeks=104)]
    selected_df = materialize(Purchases.in_folder(spark, data_dir).selected())
    base_dir = resolve_output_dir(spark, output_dir, "failed_series_log")
    forecasts = [
        run_model(selected_df, model, f"{base_dir}/{model.name}", log_dir=base_dir)
        for model in models
    ]
    return union_results(forecast.failures for forecast in forecasts)


def clean_routes(routes_df: DataFrame) -> DataFrame:
    """Trim whitespace in the manually maintained routes and drop rows with a null series ID or model name."""
    return strip_strings(routes_df).filter(
        "unique_id IS NOT NULL AND model_name IS NOT NULL"
    )


def check_model_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each route references a known model and an existing, selected series."""
    routes_df = clean_routes(load_table(spark, data_dir, MODEL_ROUTES))
    route_counts_df = routes_df.groupBy("unique_id", "model_name").agg(
        *named_columns(listed_count="count(*)")
    )
    series_counts_df = (
        series_profile(Purchases.in_folder(spark, data_dir).daily())
        .selectExpr(UNIQUE_ID, f"{is_forecastable()} AS selected")
        .groupBy("unique_id")
        .agg(
            *named_columns(series_count="count(*)", selected_count="count_if(selected)")
        )
    )
    known_models = literals(model.name for model in get_routable_models())
    status_expr = f"""CASE WHEN model_name NOT IN ({known_models}) THEN 'unknown_model'
        WHEN series_count = 0 THEN 'no_series' WHEN selected_count = 0 THEN 'not_selected' ELSE 'ok' END"""
    return (
        route_counts_df.join(series_counts_df, "unique_id", "left")
        .fillna(0)
        .selectExpr("*", f"{status_expr} AS status")
    )


def run_routed_models(
    selected_df: DataFrame,
    routes_df: DataFrame,
    models: Sequence[Model],
    output_dir: str,
) -> Forecast:
    """Run each model on its own panel of the selected series routed to it, and write the union of the results."""
    model_names = [model.name for model in models]
    valid_routes_df = (
        clean_routes(routes_df)
        .filter(f"model_name IN ({literals(model_names)})")
        .distinct()
    )
    routed_df = materialize(
        selected_df.selectExpr("*", UNIQUE_ID)
        .join(valid_routes_df, "unique_id")
        .drop("unique_id")
    )
    prediction_dfs = (
        predict_future(routed_df.filter(f"model_name = {literal(model.name)}"), model)
        for model in models
    )
    return write_forecast_outputs(
        union_results(prediction_dfs), model_names, output_dir
    )


def forecast_by_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each selected series with the models that planners routed it to, and union the results.

    A series gets one forecast per routed model, and none if it has no route. ``check_model_routes`` reports
    why a route is skipped. Writes the same outputs as ``run_custom_model``.
    """
    forecast = run_routed_models(
        Purchases.in_folder(spark, data_dir).selected(),
        load_table(spark, data_dir, MODEL_ROUTES),
        get_routable_models(),
        resolve_output_dir(spark, output_dir, "forecast_by_route"),
    )
    return forecast.predictions.selectExpr(
        *SERIES_KEYS, "model_name", "month_end", "predicted"
    )


class ResumableRun:
    """A long model run that checkpoints its results in batches and can resume after an interruption.

    A batch's predictions and failures are committed atomically, so a series is never partially written. Each
    directory holds a single run: use a new one for a different model or cutoff.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self._folder = run_dir
        schema = f"{SERIES_KEYS_DDL}, model_name STRING, error STRING, month_end DATE, predicted DOUBLE"
        self.results = StoredTable(spark, f"{run_dir}/results", schema)

    def start(
        self,
        series_df: DataFrame,
        model: Model,
        portions: int,
        stop_after: int | None = None,
    ) -> int:
        """Fit up to ``stop_after`` batches of unprocessed series and return the number of batches remaining."""
        unprocessed_df = filter_series(series_df, self.results.read(), keep=False)
        bucket_expr = (
            f"pmod(xxhash64({quote_identifiers(SERIES_KEYS)}), {portions}) AS portion"
        )
        pending_df, metrics = materialize_with_metrics(
            unprocessed_df.selectExpr("*", bucket_expr).sortWithinPartitions("portion"),
            portions="collect_set(portion)",
        )
        buckets_to_run = sorted(metrics["portions"])[:stop_after]
        for bucket in buckets_to_run:
            predictions_df = predict_future(
                pending_df.filter(f"portion = {bucket}"), model, keep=()
            )
            monthly_df = monthly_predictions(
                predictions_df, [*SERIES_KEYS, "model_name", "error"], keep_empty=True
            )
            self.results.add_batch(monthly_df, self.results.last_batch + 1)
        # Rebuild the log from the stored results so that restarts cannot create duplicate entries.
        overwrite_failures(
            get_failed_series(self.results.read()), f"{self._folder}/failure_log"
        )
        return len(metrics["portions"]) - len(buckets_to_run)

    def status(self) -> DataFrame:
        """Return the status (``done`` or ``failed``), prediction count and predicted total per processed series."""
        agg_exprs = named_columns(
            status="IF(count(error) > 0, 'failed', 'done')",
            prediction_rows="count(month_end)",
            predicted_total="sum(predicted)",
        )
        return self.results.read().groupBy(*SERIES_KEYS).agg(*agg_exprs)


def resume_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    portions: int | None = None,
    pause_after: int | None = 1,
) -> DataFrame:
    """Run a model in checkpointed batches so that a restart fits only the unprocessed series.

    The run stops after ``pause_after`` batches and resumes from its persisted state alone, exactly as it would
    after a crash. Reruns with the same ``output_dir`` are idempotent. By default a batch is one task per core,
    which bounds the work lost to an interruption regardless of the number of series.
    """
    model = model or linear_trend()
    series_df = materialize(Purchases.in_folder(spark, data_dir).selected())
    portions = portions or max(
        compute_num_fit_tasks(series_df, model)
        // spark.sparkContext.defaultParallelism,
        _MIN_BATCHES,
    )
    run_dir = resolve_output_dir(spark, output_dir, "resume_forecast_run")
    if ResumableRun(spark, run_dir).start(
        series_df, model, portions, stop_after=pause_after
    ):
        ResumableRun(spark, run_dir).start(series_df, model, portions)
    return ResumableRun(spark, run_dir).status()
