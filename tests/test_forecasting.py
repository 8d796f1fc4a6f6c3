"""Tests for the forecasting jobs: invariants, cross-job consistency, and persisted outputs."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from spendcast import schema
from spendcast.models.additive import weekly_additive
from spendcast.models.base import History, Model, yearly_fourier_features
from spendcast.models.boosted import daily_boosted
from spendcast.models.line import linear_trend
from spendcast.models.zero_inflated import zero_inflated
from spendcast.operators.evaluation import build_backtest_series
from spendcast.plans import (
    backtests,
    baseline,
    forecasting,
    model_runs,
    planning,
    preparation,
)
from spendcast.plans.inputs import Purchases
from spendcast.sources.filesystem import HadoopPath
from tests.support import (
    as_pandas,
    assert_same_table,
    to_csv_bytes,
    create_df,
    make_purchase_line,
    make_mapping_row,
    read_report,
    collect_rows,
    read_text_lines,
    write_purchases,
)
from tests.test_postprocess import reference_repair
from tests.workbook_files import build_inline_rows_xml, build_workbook

KEYS = list(schema.SERIES_KEYS)
COMPARED_JOBS = [
    backtests.backtest_additive,
    backtests.backtest_baselines,
    backtests.recommend_model_routes,
    forecasting.forecast_by_level,
    forecasting.forecast_daily_boosted,
    forecasting.forecast_monthly_additive,
    forecasting.forecast_spend,
    forecasting.forecast_weekly_additive,
    forecasting.forecast_weekly_intervals,
    forecasting.forecast_zero_inflated,
    model_runs.check_model_routes,
    model_runs.forecast_by_route,
    planning.allocate_budget,
    preparation.daily_spend,
    preparation.monthly_panel,
    preparation.weekly_panel,
]


@pytest.fixture(scope="module")
def table_of(result_of, data_dir):
    """Run COMPARED_JOBS concurrently and return a function mapping a job to its result as a pandas DataFrame."""
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                COMPARED_JOBS,
                pool.map(lambda job: result_of(job, data_dir), COMPARED_JOBS),
            )
        )
    return lambda job: as_pandas(results[job])


def make_sunday_lines(last_sunday, num_weeks, amount=100, **overrides):
    return [
        make_purchase_line(last_sunday - timedelta(weeks=offset), amount, **overrides)
        for offset in range(num_weeks)
    ]


def to_month_end(dates):
    return dates + pd.offsets.MonthEnd(0)


def test_weekly_forecast_matches_local_fit_per_series(table_of):
    panel = table_of(preparation.weekly_panel).sort_values(["week_end", "month_end"])
    fits = dict(
        list(
            table_of(forecasting.forecast_weekly_additive)
            .sort_values("week_end")
            .groupby(KEYS)
        )
    )
    for key, series in panel.groupby(KEYS):
        if len(series) < 2:
            assert key not in fits
            continue
        fit = fits.pop(key)
        dates = series.week_end.to_numpy("datetime64[D]")
        amounts = series.gross_amount.to_numpy()
        local_fit = weekly_additive().predict(History("", dates, amounts, None))
        np.testing.assert_allclose(fit.predicted, local_fit["predicted"], atol=1e-6)
        np.testing.assert_allclose(fit.predicted, fit.trend + fit.seasonal)
        assert list(fit.is_future) == [False] * series.week_end.nunique() + [True] * 52
        assert np.abs(np.diff(fit.trend[fit.is_future], 2)).max() < 1e-6

        days = (dates - dates[0]).astype(float)
        design_matrix = np.column_stack(
            [
                np.ones(len(days)),
                days,
                yearly_fourier_features(dates, 10 if days[-1] >= 730 else 0),
            ]
        )
        ols_rmse = np.std(
            design_matrix @ np.linalg.lstsq(design_matrix, amounts)[0] - amounts
        )
        residuals = series.merge(fit, on="week_end").eval("predicted - gross_amount")
        assert np.sqrt(np.mean(residuals**2)) <= ols_rmse + 0.01 * np.abs(amounts).max()
    assert not fits


def test_forecast_spend_repairs_aggregates_and_clips_weekly_predictions(table_of):
    weekly = table_of(forecasting.forecast_weekly_additive).sort_values("week_end")
    weekly["repaired"] = weekly.groupby(KEYS).predicted.transform(
        lambda x: reference_repair(list(x), "symmetric")
    )
    future = weekly[weekly.is_future].assign(
        month_end=lambda df: to_month_end(df.week_end)
    )
    expected = future.groupby([*KEYS, "month_end"]).repaired.agg(["size", "sum"])
    monthly = (
        table_of(forecasting.forecast_spend)
        .set_index([*KEYS, "month_end"])
        .sort_index()
    )
    assert monthly.index.equals(expected.index)
    assert list(monthly.sundays) == list(expected["size"])
    np.testing.assert_allclose(
        monthly.predicted, expected["sum"].clip(lower=0), atol=1e-5
    )


def test_forecast_spend_writes_expected_outputs(
    spark, awkward_dir, result_of, tmp_path
):
    for _ in range(2):
        prediction_count = forecasting.forecast_spend(
            spark, awkward_dir, tmp_path
        ).count()
    assert (
        read_text_lines(tmp_path / "failure_log")
        == ["One week__Kitchen__Food__rice long grain, weekly_additive"] * 2
    )
    assert read_report(tmp_path)["series"] == {
        "weekly_additive": {"forecast": prediction_count // 12, "failed": 1}
    }
    assert len(read_text_lines(tmp_path / "selected_ids")) == prediction_count // 12 + 1
    assert read_text_lines(tmp_path / "unselected_ids")
    assert pq.read_table(tmp_path / "undated_lines").num_rows > 0
    actuals = result_of(forecasting.forecast_actuals, awkward_dir)
    assert_same_table(
        pq.read_table(tmp_path / "actuals", columns=actuals.column_names), actuals
    )


def test_constant_series_yields_constant_weekly_forecast(spark, tmp_path):
    data_dir = write_purchases(tmp_path, make_sunday_lines(date(2023, 6, 25), 120))
    by_month = {
        row["month_end"]: row["predicted"]
        for row in collect_rows(forecasting.forecast_spend(spark, data_dir))
    }
    assert (
        by_month[date(2023, 7, 31)],
        by_month[date(2024, 6, 30)],
        sum(by_month.values()),
    ) == (500, 400, 5200)


def test_forecast_from_csv_and_workbook_with_name_fixes_and_day_first_dates(
    spark, tmp_path
):
    lines = [
        make_purchase_line(
            f"{date(2023, 6, 25) - timedelta(weeks=offset):%d/%m/%Y}",
            100,
            "Riçe",
            "Zoë",
        )
        for offset in range(30)
    ]
    files = {
        tmp_path / "lines.csv": to_csv_bytes(schema.PURCHASE_LINES, lines),
        tmp_path
        / "mapping.csv": to_csv_bytes(schema.ITEM_MAPPING, [make_mapping_row("rice")]),
        tmp_path
        / "list.xlsx": build_workbook(
            {
                "category": build_inline_rows_xml(
                    ["Category", "CategoryID"], ["Food", "1"]
                )
            }
        ),
    }
    for path, content in files.items():
        path.write_bytes(content)
    fixes_df = create_df(spark, wrong_name=["riçe"], right_name=["rice"])
    purchases = Purchases.read(spark, *files, fixes=fixes_df, date_formats=["d/M/yyyy"])
    forecast = forecasting.run_forecast(
        purchases.stored_history(), weekly_additive(), str(tmp_path)
    )
    assert forecast.predictions.groupBy("property_name").sum("predicted").collect() == [
        ("Zoë", 5200)
    ]
    assert (
        forecast.actuals.groupBy().sum("gross_amount").first()[0],
        forecast.failures.count(),
    ) == (3000, 0)


@pytest.mark.parametrize(
    "last_line",
    [make_purchase_line("2023-07-12", 9999), make_purchase_line("2023-06-30", 0)],
)
def test_complete_months_forecast_excludes_partial_month_and_covers_last_sunday(
    spark, tmp_path, last_line
):
    data_dir = write_purchases(
        tmp_path, [*make_sunday_lines(date(2023, 6, 25), 120), last_line]
    )
    rows = collect_rows(forecasting.forecast_complete_months(spark, data_dir))
    assert {row["cutoff"] for row in rows} == {date(2023, 6, 30)}
    assert (len(rows), sum(row["sundays"] for row in rows)) == (12, 53)
    assert all(row["predicted"] == 100 * row["sundays"] for row in rows)


def test_prediction_interval_coverage_and_width(table_of):
    intervals = table_of(forecasting.forecast_weekly_intervals)
    merged = intervals.merge(
        table_of(forecasting.forecast_weekly_additive),
        "outer",
        [*KEYS, "week_end", "is_future"],
    )
    np.testing.assert_allclose(merged.predicted_x, merged.predicted_y, equal_nan=False)
    assert intervals.predicted.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()

    history = intervals.merge(
        table_of(preparation.weekly_panel), on=[*KEYS, "week_end"]
    )
    has_variance = history.groupby(KEYS).gross_amount.transform("nunique") > 1
    assert (
        0.75
        < history.gross_amount.between(history.lower_bound, history.upper_bound)[
            has_variance
        ].mean()
        < 0.85
    )
    assert (history.lower_bound == history.upper_bound)[~has_variance].all()
    widths = intervals.eval("width = upper_bound - lower_bound").pivot_table(
        "width", KEYS, "is_future"
    )
    assert (widths[True] >= widths[False]).all()


def test_monthly_additive_fits_history_and_forecasts_twelve_months(table_of):
    forecast = table_of(forecasting.forecast_monthly_additive)
    panel = table_of(preparation.monthly_panel)
    panel = panel[panel.groupby(KEYS).month_end.transform("size") >= 2]
    history = forecast.merge(panel, on=[*KEYS, "month_end", "gross_amount"])
    assert len(history) == len(panel) == forecast.gross_amount.count()
    assert (forecast[forecast.gross_amount.isna()].groupby(KEYS).size() == 12).all()
    assert forecast.predicted.equals(forecast.fitted.clip(lower=0))
    for _, series in history.groupby(KEYS):
        days = (series.month_end - series.month_end.min()).dt.days
        linear_rmse = np.std(
            np.polyval(np.polyfit(days, series.gross_amount, 1), days)
            - series.gross_amount
        )
        rmse = np.sqrt(np.mean((series.fitted - series.gross_amount) ** 2))
        assert rmse <= linear_rmse + 0.01 * series.gross_amount.abs().max()


def test_zero_inflated_model_is_calibrated_and_beats_constant_probability(table_of):
    panel = table_of(preparation.weekly_panel)
    panel = panel.assign(
        month_end=to_month_end(panel.week_end),
        bought=panel.gross_amount > 0,
        spend=panel.gross_amount.clip(lower=0),
    )
    panel["constant"] = panel.groupby(KEYS).bought.transform("mean")
    actuals = panel.groupby([*KEYS, "month_end"], as_index=False)[
        ["bought", "spend", "constant"]
    ].sum()
    forecast = table_of(forecasting.forecast_zero_inflated)
    history = forecast[~forecast.is_future].merge(actuals)
    assert (
        len(history) == len(actuals) == len(forecast) - 12 * panel.groupby(KEYS).ngroups
    )
    assert (forecast[["expected_weeks", "predicted"]] >= 0).all(axis=None)
    assert history.expected_weeks.sum() == pytest.approx(history.bought.sum(), rel=0.01)
    assert history.predicted.sum() == pytest.approx(history.spend.sum(), rel=0.03)
    assert ((history.expected_weeks - history.bought) ** 2).sum() < (
        (history.constant - history.bought) ** 2
    ).sum()


def test_routed_forecasts_match_single_model_jobs(table_of):
    monthly_df = table_of(forecasting.forecast_monthly_additive)
    zero_inflated_df = table_of(forecasting.forecast_zero_inflated)
    by_model = {
        "weekly_additive": table_of(forecasting.forecast_spend),
        "monthly_additive": monthly_df[monthly_df.gross_amount.isna()],
        "zero_inflated": zero_inflated_df[zero_inflated_df.is_future],
        "daily_boosted": table_of(forecasting.forecast_daily_boosted),
    }
    index_cols = [*KEYS, "model_name", "month_end"]
    all_forecasts = pd.concat(
        df.assign(model_name=name)[[*index_cols, "predicted"]]
        for name, df in by_model.items()
    )
    all_forecasts["unique_id"] = all_forecasts[KEYS[0]].str.cat(
        all_forecasts[KEYS[1:]].to_numpy(), sep="__"
    )
    routes = table_of(model_runs.check_model_routes).query("status == 'ok'")
    expected = all_forecasts.merge(routes).set_index(index_cols).predicted.sort_index()
    routed = (
        table_of(model_runs.forecast_by_route)
        .set_index(index_cols)
        .predicted.sort_index()
    )
    assert set(routed.index.get_level_values("model_name")) == set(by_model)
    pd.testing.assert_series_equal(routed, expected, atol=1e-5)


def test_additive_backtest_has_same_series_and_actuals_as_baselines(table_of):
    backtest = table_of(backtests.backtest_additive)
    assert (
        backtest.sort_values("month_end").groupby(KEYS).horizon.agg(tuple)
        == (1, 2, 3, 4, 5, 6)
    ).all()
    np.testing.assert_allclose(
        backtest.abs_error, (backtest.actual - backtest.predicted).abs(), atol=1e-9
    )
    expected = table_of(backtests.backtest_baselines).groupby(KEYS).actual.first()
    pd.testing.assert_series_equal(backtest.groupby(KEYS).actual.sum(), expected)


@pytest.mark.parametrize(
    "model", [daily_boosted(), zero_inflated()], ids=lambda model: model.name
)
def test_model_beats_every_baseline_on_held_out_months(
    spark, sample_dir, result_of, model
):
    backtest_series = build_backtest_series(
        Purchases.in_folder(spark, sample_dir).stored_history()
    )
    total_error = (
        backtests.run_backtest(backtest_series, model)
        .groupBy()
        .sum("abs_error")
        .first()[0]
    )
    baselines = as_pandas(result_of(backtests.backtest_baselines, sample_dir))
    assert total_error < baselines.groupby("model_name").abs_error.sum().min()


def test_recommends_one_route_per_selected_series(table_of):
    routes = table_of(backtests.recommend_model_routes).set_index(KEYS).sort_index()
    assert list(routes.index) == sorted(
        set(table_of(preparation.monthly_panel).set_index(KEYS).index)
    )
    main_errors = (
        table_of(backtests.backtest_additive)
        .groupby(KEYS)
        .abs_error.sum()
        .reindex(routes.index)
    )
    pd.testing.assert_series_equal(
        routes.main_model_error, main_errors, check_names=False, atol=1e-5
    )
    assert (routes.backtested == main_errors.notna()).all()
    assert set(routes[~routes.backtested].model_name) == {"weekly_additive"}


def test_selected_routes_beat_main_model_out_of_sample(spark, sample_dir):
    history = Purchases.in_folder(spark, sample_dir).stored_history()
    cutoff = history.cutoff(months_earlier=7)
    routes_df = backtests.select_best_routes(
        replace(history, series=history.as_of(cutoff), latest_date=cutoff)
    )
    backtest_dfs = (
        backtests.run_backtest(build_backtest_series(history), model)
        for model in model_runs.get_routable_models()
    )
    errors = pd.concat(as_pandas(df.toArrow()) for df in backtest_dfs)
    selected_routes = as_pandas(
        routes_df.where("backtested").select(*KEYS, "model_name").toArrow()
    )
    main_model_routes = selected_routes.assign(model_name="weekly_additive")
    assert (
        errors.merge(selected_routes).abs_error.sum()
        < errors.merge(main_model_routes).abs_error.sum()
    )


def test_budget_allocates_group_forecast_across_all_series(table_of):
    budget = table_of(planning.allocate_budget)
    daily = table_of(preparation.daily_spend)
    group_cols = ["property_name", "category_standard", "month_end"]
    month_index = daily.booking_date.dt.year * 12 + daily.booking_date.dt.month
    recent_spend = (
        daily.assign(recent=daily.gross_amount * (month_index > month_index.max() - 12))
        .groupby(KEYS)
        .recent.sum()
    )
    expected = (
        recent_spend.reset_index()
        .merge(
            table_of(forecasting.forecast_by_level)[[*group_cols, "predicted"]].rename(
                columns={"predicted": "whole"}
            )
        )
        .merge(table_of(forecasting.forecast_spend), "left")
    )
    expected["base"] = expected.predicted.fillna(
        (expected.recent.round(2) / 12).clip(lower=0)
    )
    merged = budget.merge(expected, "outer", validate="1:1")
    base_by_group = merged.groupby(group_cols).base
    expected_budget = merged.whole * (
        merged.base / base_by_group.transform("sum")
    ).fillna(1 / base_by_group.transform("size"))
    assert (
        merged.basis == np.where(merged.predicted.isna(), "history", "forecast")
    ).all()
    for column, expected_values in {
        "recent_amount": merged.recent,
        "base_amount": merged.base,
        "budget": expected_budget,
    }.items():
        np.testing.assert_allclose(
            merged[column], expected_values, rtol=1e-6, atol=1e-4, equal_nan=False
        )


def test_jobs_accept_name_fix_date_format_and_threshold_options(spark, tmp_path):
    lines = [
        make_purchase_line(f"{day}/1/2024", item="ryce") for day in (13, 20, 27)
    ] + [make_purchase_line("2024-05-01", hotel="Other")]
    data_dir = write_purchases(
        tmp_path, lines, name_fixes=[{"wrong_name": "ryce", "right_name": "rice"}]
    )
    options = {
        "fix_names": True,
        "date_formats": ["usual", "d/M/yyyy"],
        "min_days": 3,
        "stale_months": 5,
    }
    assert (
        forecasting.forecast_spend(
            spark, data_dir, tmp_path, sparse_below_days=2, **options
        ).count()
        == 12
    )
    assert read_text_lines(tmp_path / "unselected_ids") == [
        "Other__Kitchen__Food__rice"
    ]
    summary_df = preparation.prepare_series(spark, data_dir, tmp_path, **options)
    assert dict(summary_df.select("grain", "row_count").collect()) == {
        "daily": 140,
        "weekly": 20,
        "monthly": 5,
    }
    assert pq.read_table(tmp_path / "daily_panel").num_rows == 140


def test_routed_forecast_writes_actuals_failure_log_and_report(spark, tmp_path):
    short_history_lines = [
        make_purchase_line(date(2024, 3, day), hotel="A\\B") for day in range(1, 13)
    ]
    hotel_models = {
        "Inn": ["weekly_additive", "monthly_additive"],
        "A\\B": ["monthly_additive"],
    }
    routes = [
        {"unique_id": f"{hotel}__Kitchen__Food__rice", "model_name": name}
        for hotel in hotel_models
        for name in hotel_models[hotel]
    ]
    data_dir = write_purchases(
        tmp_path,
        make_sunday_lines(date(2024, 3, 31), 12) + short_history_lines,
        model_routes=routes,
    )
    assert model_runs.forecast_by_route(spark, data_dir, tmp_path).count() == 24
    actuals = (
        as_pandas(pq.read_table(tmp_path / "actuals"))
        .groupby(["property_name", "model_name"])
        .gross_amount.sum()
    )
    assert actuals.to_dict() == {("Inn", name): 1200 for name in hotel_models["Inn"]}
    assert read_text_lines(tmp_path / "failure_log") == [
        "A\\B__Kitchen__Food__rice, monthly_additive"
    ]
    assert read_report(tmp_path)["series"]["monthly_additive"] == {
        "forecast": 1,
        "failed": 1,
    }


def test_fit_task_count_scales_with_series_count(spark, tmp_path):
    def predict_partition_id(history):
        return {
            "period_end": [history.cutoff + 1],
            "predicted": [TaskContext.get().partitionId()],
        }

    for num_hotels, num_tasks in ((40, 2), (240, 12)):
        lines = [
            row
            for hotel in range(num_hotels)
            for row in make_sunday_lines(date(2024, 3, 31), 12, hotel=str(hotel))
        ]
        model = Model("task_number", predict_partition_id, series_per_task=20)
        result_df = model_runs.run_custom_model(
            spark, write_purchases(tmp_path / str(num_hotels), lines), model=model
        )
        assert {row["predicted"] for row in collect_rows(result_df)} == set(
            range(num_tasks)
        )


def test_sparse_series_are_forecast_at_coarser_level(spark, tmp_path):
    lines = [
        {**row, "cost_center_name": f"Bar {week}"}
        for week, row in enumerate(make_sunday_lines(date(2023, 6, 25), 60))
    ]
    data_dir = write_purchases(tmp_path, lines)
    assert forecasting.forecast_spend(spark, data_dir).count() == 0
    rows = collect_rows(forecasting.forecast_by_level(spark, data_dir))
    assert {(row["property_name"], row["category_standard"]) for row in rows} == {
        ("Inn", "Food")
    }
    assert sum(row["predicted"] for row in rows) == 5200


def test_backtest_does_not_leak_holdout_data(spark, tmp_path):
    lines = [
        *make_sunday_lines(date(2024, 1, 28), 60),
        make_purchase_line("2024-03-15", 7777),
        make_purchase_line("2024-08-01"),
    ]
    rows = collect_rows(
        backtests.backtest_additive(spark, write_purchases(tmp_path, lines)).orderBy(
            "horizon"
        )
    )
    assert [row["predicted"] for row in rows] == [400, 500, 400, 400, 500, 400]
    assert [row["actual"] for row in rows] == [0, 7777, 0, 0, 0, 0]


def test_custom_pandas_model_logs_exceptions_and_invalid_predictions(spark, tmp_path):
    def predict_monthly_mean(history):
        monthly = history.to_pandas()
        assert monthly.period_end.is_monotonic_increasing
        hotel = history.unique_id.split("__")[0]
        if hotel == "raises":
            raise KeyError("no luck")
        prediction = {
            "fine": monthly.gross_amount.mean(),
            "infinite": np.inf,
            "text": "many",
        }[hotel]
        return pd.DataFrame(
            {"period_end": [pd.Timestamp(history.cutoff + 1)], "predicted": prediction}
        )

    hotels = ("fine", "raises", "infinite", "text")
    lines = [
        row
        for hotel in hotels
        for row in make_sunday_lines(date(2024, 3, 31), 12, hotel=hotel)
    ]
    data_dir = write_purchases(tmp_path, lines)
    result_df = model_runs.run_custom_model(
        spark, data_dir, tmp_path, Model("mean", predict_monthly_mean, grain="monthly")
    )
    assert [
        (row["property_name"], row["month_end"], row["predicted"])
        for row in collect_rows(result_df)
    ] == [("fine", date(2024, 4, 30), 400)]
    assert set(pq.read_table(tmp_path / "actuals")["property_name"].to_pylist()) == {
        "fine"
    }
    expected_failures = [f"{hotel}__Kitchen__Food__rice, mean" for hotel in hotels[1:]]
    assert read_text_lines(tmp_path / "failure_log") == sorted(expected_failures)


def test_failure_log_is_written_only_on_failure(spark, small_dir, tmp_path):
    assert (
        model_runs.failed_series_log(
            spark, small_dir, tmp_path, [linear_trend(min_weeks=2)]
        ).count()
        == 0
    )
    assert not (tmp_path / "failure_log").exists()
    failures = collect_rows(model_runs.failed_series_log(spark, small_dir, tmp_path))
    assert {row["model_name"] for row in failures} == {"line", "long_line"}
    assert read_text_lines(tmp_path / "failure_log") == sorted(
        row["log_line"] for row in failures
    )


def test_resumed_run_fits_only_unfinished_series(
    spark, small_dir, result_of, tmp_path, monkeypatch
):
    fit_counter = spark.sparkContext.accumulator(0)
    linear_model = linear_trend()

    def predict_and_count(history):
        fit_counter.add(1)
        return linear_model.predict(history)

    selected_series = Purchases.in_folder(spark, small_dir).selected()
    run = model_runs.ResumableRun(spark, str(tmp_path))
    model = Model("line", predict_and_count)
    expected = result_of(model_runs.resume_forecast_run, small_dir)
    assert run.start(selected_series, model, portions=4, stop_after=1) == 3
    finished_count = run.status().count()
    assert 0 < finished_count == fit_counter.value < expected.num_rows

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopPath, "publish_text", lambda *_: 1 / 0)
        run.start(selected_series, linear_model, portions=1)
    assert run.status().count() == finished_count
    assert len(run.results.unused_folders()) == 1

    for _ in range(2):
        assert run.start(selected_series, model, portions=2) == 0
        assert fit_counter.value == expected.num_rows
        assert_same_table(run.status().toArrow(), expected)
        assert len(read_text_lines(tmp_path / "failure_log")) == expected[
            "status"
        ].to_pylist().count("failed")


def test_publishing_vintage_overwrites_only_matching_cutoff(spark, tmp_path):
    def make_history(amount):
        data_dir = write_purchases(
            tmp_path / f"in{amount}", make_sunday_lines(date(2024, 3, 31), 80, amount)
        )
        return Purchases.in_folder(spark, data_dir).stored_history()

    vintages = baseline.ForecastVintages(spark, str(tmp_path / "vintages"))
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    for amount, cutoff in ((1, february), (2, march), (3, february)):
        vintages.publish(make_history(amount), cutoff)
    assert dict(vintages.revisions().groupBy("cutoff").sum("predicted").collect()) == {
        february: 156,
        march: 104,
    }
