"""Tests for the per-series models on synthetic series with known ground truth."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.models import additive
from spendcast.models.base import History, yearly_fourier_features
from spendcast.models.boosted import daily_boosted
from spendcast.models.zero_inflated import zero_inflated

CUTOFF = np.datetime64("2024-08-31")
LAST_SUNDAY = np.datetime64("2024-08-25")


def make_weekly_history(amounts, duplicate_first_date=False):
    dates = LAST_SUNDAY - 7 * np.arange(len(amounts))[::-1]
    if duplicate_first_date:
        dates[0] = dates[1]
    return History("id", dates, np.asarray(amounts, float), CUTOFF)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_recovers_trend_changepoint_and_seasonality_on_held_out_weeks():
    week = np.arange(190 + 52)
    expected = (
        200
        + 0.2 * week
        + 1.5 * np.maximum(week - 90, 0)
        + 40 * np.sin(2 * np.pi * week * 7 / 365.25)
    )
    observed = expected[:190] + np.random.default_rng(1).normal(0, 5, 190)
    forecast = additive.weekly_additive().predict(make_weekly_history(observed))
    assert rmse(forecast["predicted"][190:] - expected[190:]) < 5
    assert np.ptp(forecast["seasonal"]) == pytest.approx(80, rel=0.1)
    assert np.diff(forecast["trend"][190:]) == pytest.approx(1.7, abs=0.1)


def test_seasonality_requires_two_years_of_history():
    noise = np.random.default_rng(2).normal(100, 10, 106)
    assert (
        additive.weekly_additive().predict(make_weekly_history(noise))["seasonal"].any()
    )
    assert (
        not additive.weekly_additive()
        .predict(make_weekly_history(noise[:105]))["seasonal"]
        .any()
    )


@pytest.mark.parametrize("noise", [0.001, 0.02, 0.3])
def test_posterior_mode_is_local_optimum(noise):
    rng = np.random.default_rng(3)
    time = np.linspace(0, 1, 150)
    hinges = np.maximum(time[:, None] - np.linspace(0.03, 0.8, 25), 0)
    design = np.column_stack(
        [np.ones(150), time, hinges, yearly_fourier_features(np.arange(150) * 7, 10)]
    )
    precision = np.repeat([1 / 25, 0, 1 / 100], [2, 25, 20])
    target = np.abs(time - 0.4) + rng.normal(0, noise, 150)
    sigma_grid = np.geomspace(1e-5, 1, 20_000)

    def neg_log_posterior(weights):
        rss = np.sum((target - design @ weights) ** 2)
        loss_by_sigma = (
            150 * np.log(sigma_grid) + rss / (2 * sigma_grid**2) + 2 * sigma_grid**2
        )
        return (
            loss_by_sigma.min()
            + precision @ weights**2 / 2
            + np.abs(weights[2:27]).sum() / 0.05
        )

    mode = additive.find_posterior_mode(design, target, precision)
    steps = np.vstack([np.eye(47), -np.eye(47), rng.normal(size=(100, 47))])
    assert (
        min(
            neg_log_posterior(mode + size * step)
            for step in steps
            for size in (1e-4, 1e-2)
        )
        > neg_log_posterior(mode) - 1e-4
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.just(0), st.integers(-(10**4), 10**7)), min_size=2, max_size=200
    ),
    st.booleans(),
)
def test_invariants_hold_for_any_series(cents, duplicate_first_date):
    history = make_weekly_history(np.array(cents) / 100, duplicate_first_date)
    forecast = additive.weekly_intervals().predict(history)
    fitted = forecast["predicted"][
        np.searchsorted(forecast["period_end"], history.dates)
    ]
    days = (history.dates - history.dates[0]).astype(float)
    ols_design = np.column_stack(
        [
            np.ones(len(days)),
            days,
            yearly_fourier_features(history.dates, 10 if days[-1] >= 730 else 0),
        ]
    )
    ols_rmse = rmse(
        ols_design @ np.linalg.lstsq(ols_design, history.amounts)[0] - history.amounts
    )
    assert (
        rmse(fitted - history.amounts)
        <= ols_rmse + 0.01 * np.abs(history.amounts).max()
    )
    assert (forecast["lower_bound"] <= forecast["predicted"]).all()
    assert (forecast["upper_bound"] >= forecast["predicted"]).all()

    doubled_forecast = additive.weekly_additive().predict(
        history._replace(amounts=2 * history.amounts)
    )
    np.testing.assert_allclose(doubled_forecast["predicted"], 2 * forecast["predicted"])

    zero_inflated_forecast = zero_inflated().predict(history)
    probabilities = zero_inflated_forecast["chance"][
        np.searchsorted(zero_inflated_forecast["period_end"], history.dates)
    ]
    assert probabilities.sum() == pytest.approx((history.amounts > 0).sum(), abs=1e-4)
    assert (
        np.isfinite(zero_inflated_forecast["predicted"]).all()
        and (zero_inflated_forecast["predicted"] >= 0).all()
    )


def test_prediction_interval_coverage_on_held_out_weeks():
    covered = []
    for seed in range(30):
        amounts = np.random.default_rng(seed).gamma(3, 30, 190 + 52)
        forecast = additive.weekly_intervals().predict(
            make_weekly_history(amounts[:190])
        )
        covered.append(
            (
                (forecast["lower_bound"] <= amounts)
                & (amounts <= forecast["upper_bound"])
            )[190:]
        )
    assert 0.74 < np.mean(covered) < 0.86


def test_zero_inflated_model_learns_seasonal_purchase_probability():
    rng = np.random.default_rng(4)
    true_probability = 0.45 + 0.4 * np.sin(2 * np.pi * np.arange(190 + 52) * 7 / 365.25)
    amounts = (rng.random(190) < true_probability[:190]) * rng.normal(100, 10, 190)
    forecast = zero_inflated().predict(make_weekly_history(amounts))
    assert (
        rmse(forecast["chance"][190:] - true_probability[190:])
        < rmse(0.45 - true_probability[190:]) / 2
    )
    assert forecast["predicted"][190:].sum() == pytest.approx(
        100 * true_probability[190:].sum(), rel=0.2
    )


def test_boosted_trees_learn_weekday_seasonality_and_level_shift_on_held_out_days():
    days = np.arange(np.datetime64("2021-01-01"), np.datetime64("2025-09-01"))
    is_tuesday = np.is_busday(days, weekmask="Tue")
    is_summer = np.isin(days.astype("datetime64[M]").astype(int) % 12, [5, 6, 7])
    expected = is_tuesday * (
        100.0 + 60 * is_summer + 50 * (days >= np.datetime64("2023-03-01"))
    )
    train_mask = days <= CUTOFF
    amounts = expected[train_mask] * np.random.default_rng(5).normal(
        1, 0.1, train_mask.sum()
    )

    start_idx = is_tuesday.argmax()
    forecast = daily_boosted().predict(
        History("id", days[train_mask][start_idx:], amounts[start_idx:], CUTOFF)
    )
    assert (forecast["period_end"] == days[~train_mask]).all()
    assert (
        rmse(forecast["predicted"] - expected[~train_mask])
        < rmse(amounts.mean() - expected[~train_mask]) / 6
    )

    sparse_forecast = daily_boosted().predict(
        History("id", days[train_mask][amounts != 0], amounts[amounts != 0], CUTOFF)
    )
    np.testing.assert_allclose(sparse_forecast["predicted"], forecast["predicted"])


@pytest.mark.parametrize(
    "model", [additive.weekly_additive(), zero_inflated()], ids=lambda model: model.name
)
def test_raises_when_fit_does_not_converge(monkeypatch, model):
    # The patch target must match the model module's iteration limit, _MAX_ITERATIONS.
    monkeypatch.setattr(f"{model.predict.__module__}._MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        model.predict(make_weekly_history(np.arange(150) % 7))


def test_zero_inflated_model_fits_early_level_shifts_in_long_history():
    fitted = zero_inflated().predict(
        make_weekly_history(np.repeat([300, 50, 100], [260, 260, 1040]))
    )["predicted"]
    assert fitted[130] > 250 and fitted[390] < 70
