"""Additive model with a piecewise-linear trend and yearly seasonality, fitted by MAP estimation.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Amounts are divided by their
maximum absolute value and the history's time axis is scaled to [0, 1] before the priors apply.
"""

from __future__ import annotations

from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from spendcast.models.base import (
    HORIZON_MONTHS,
    HORIZON_WEEKS,
    History,
    Model,
    future_calendar,
    future_month_ends,
    require_min_rows,
    yearly_fourier_features,
)

# Scales of the zero-centred priors.
TREND_PRIOR_SCALE = 5.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
NOISE_PRIOR_SCALE = 0.5

# Changepoints are placed in this leading fraction of the rows; seasonality requires this many days of history.
CHANGEPOINT_RANGE = 0.8
MIN_SEASONALITY_DAYS = 730

_MIN_VARIANCE = 1e-10
_TOLERANCE = 1e-7
_MOST_STEPS = 500


class AdditiveFit(NamedTuple):
    """The fitted components of a series, evaluated on a calendar and in the original units."""

    trend: np.ndarray
    seasonal: np.ndarray
    trend_deviation: np.ndarray
    weight_count: int

    @property
    def predicted(self) -> np.ndarray:
        return self.trend + self.seasonal


def fit_additive(
    history: History, calendar: np.ndarray, changepoints: int, fourier_pairs: int
) -> AdditiveFit:
    """Fit the history and evaluate trend and seasonality on the dates in ``calendar``."""
    require_min_rows(history, 2)
    amounts = history.amounts
    zeros = np.zeros(len(calendar))
    if amounts.min() == amounts.max():
        return AdditiveFit(zeros + amounts[0], zeros, zeros, 1)

    span_days = max((history.dates[-1] - history.dates[0]).astype(float), 1.0)
    time = (calendar - history.dates[0]).astype(float) / span_days
    observed_idx = np.searchsorted(calendar, history.dates)
    knots = _select_changepoints(time[observed_idx], changepoints)
    trend_features = np.column_stack(
        [np.ones_like(time), time, np.maximum(time[:, None] - knots, 0.0)]
    )
    seasonal_features = yearly_fourier_features(
        calendar, fourier_pairs if span_days >= MIN_SEASONALITY_DAYS else 0
    )
    precision = np.repeat(
        [TREND_PRIOR_SCALE**-2, 0.0, SEASONALITY_PRIOR_SCALE**-2],
        [2, len(knots), seasonal_features.shape[1]],
    )

    scale = np.abs(amounts).max()
    weights = scale * find_posterior_mode(
        np.hstack([trend_features, seasonal_features])[observed_idx],
        amounts / scale,
        precision,
    )
    trend_weights = weights[: trend_features.shape[1]]
    seasonal_weights = weights[trend_features.shape[1] :]

    # Assuming future slope changes have the same frequency and magnitude as the fitted ones, the trend
    # variance grows with the cube of the forecast horizon.
    mean_slope_change = np.abs(trend_weights[2:]).sum() / max(len(knots), 1)
    trend_std = mean_slope_change * np.sqrt(
        2 / 3 * len(knots) * np.maximum(time - 1, 0.0) ** 3
    )
    return AdditiveFit(
        trend_features @ trend_weights,
        seasonal_features @ seasonal_weights,
        trend_std,
        np.count_nonzero(weights),
    )


def find_posterior_mode(
    design: np.ndarray, target: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Return the MAP weights. Weights with ``precision`` 0 have a Laplace prior, the others a normal prior.

    For a fixed noise variance this is a lasso problem, solved exactly with an active-set method. The
    variance has a closed form and is updated whenever the active set is sign-consistent. It is initialised
    high to avoid the degenerate zero-noise mode that very short series can have.
    """
    gram, xty = design.T @ design, design.T @ target
    weights = np.zeros(len(precision))
    signs = np.zeros(len(precision))
    variance = NOISE_PRIOR_SCALE**2
    for _ in range(_MOST_STEPS):
        active = np.flatnonzero((precision > 0) | (signs != 0))
        regularised_gram = gram[active[:, None], active] + np.diag(
            variance * precision[active]
        )
        proposal = np.zeros_like(weights)
        proposal[active] = np.linalg.solve(
            regularised_gram,
            xty[active] - variance / CHANGEPOINT_PRIOR_SCALE * signs[active],
        )

        sign_flips = np.flatnonzero(proposal * signs < 0)
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - proposal[sign_flips]
            )
            weights += step_sizes.min() * (proposal - weights)
            leaving_idx = sign_flips[step_sizes.argmin()]
            weights[leaving_idx] = signs[leaving_idx] = 0.0
            continue

        weights = proposal
        residuals = target - design @ weights
        previous_variance = variance
        variance = _estimate_noise_variance(residuals @ residuals, len(target))
        correlations = residuals @ design
        correlations[active] = 0.0
        entering_idx = np.abs(correlations).argmax()
        if (
            abs(correlations[entering_idx])
            > (1 + _TOLERANCE) * variance / CHANGEPOINT_PRIOR_SCALE
        ):
            signs[entering_idx] = np.sign(correlations[entering_idx])
        elif abs(previous_variance - variance) <= _TOLERANCE * variance:
            return weights
    raise ArithmeticError(f"the fit has not converged after {_MOST_STEPS} steps")


def weekly_additive(
    weeks: int = HORIZON_WEEKS, changepoints: int = 25, fourier_pairs: int = 10
) -> Model:
    """Build the main model: trend, seasonality and their sum for each historical week and ``weeks`` future weeks."""

    def predict(history: History) -> dict:
        calendar = future_calendar(history, weeks)
        fit = fit_additive(history, calendar, changepoints, fourier_pairs)
        return {
            "period_end": calendar,
            "trend": fit.trend,
            "seasonal": fit.seasonal,
            "predicted": fit.predicted,
        }

    return Model(
        "weekly_additive",
        predict,
        outputs=("trend", "seasonal", "predicted"),
        repair=True,
    )


def weekly_intervals(
    coverage: float = 0.8,
    weeks: int = HORIZON_WEEKS,
    changepoints: int = 25,
    fourier_pairs: int = 10,
) -> Model:
    """Build the main model with a central prediction interval, computed without sampling.

    Weekly spend is far from normally distributed, so the noise term uses the series' empirical residual quantiles.
    For future weeks, the interval is widened to account for parameter uncertainty and trend changes.
    """
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    z_score = NormalDist().inv_cdf(quantile_levels[1])

    def predict(history: History) -> dict:
        calendar = future_calendar(history, weeks)
        fit = fit_additive(history, calendar, changepoints, fourier_pairs)
        residuals = (
            history.amounts - fit.predicted[np.searchsorted(calendar, history.dates)]
        )
        low, high = np.quantile(residuals, quantile_levels, method="weibull")
        out_of_sample_scale = np.sqrt(
            (len(residuals) + fit.weight_count)
            / max(len(residuals) - fit.weight_count, 1)
        )
        noise_scale = np.where(calendar > history.dates[-1], out_of_sample_scale, 1.0)
        trend_margin = z_score * fit.trend_deviation
        return {
            "period_end": calendar,
            "predicted": fit.predicted,
            "lower_bound": fit.predicted
            - np.hypot(noise_scale * min(low, 0.0), trend_margin),
            "upper_bound": fit.predicted
            + np.hypot(noise_scale * max(high, 0.0), trend_margin),
        }

    return Model(
        "weekly_intervals", predict, outputs=("predicted", "lower_bound", "upper_bound")
    )


def monthly_additive(
    months: int = HORIZON_MONTHS, changepoints: int = 6, fourier_pairs: int = 3
) -> Model:
    """Build the additive model at monthly grain, with few enough parameters to fit 24 to 36 observations."""

    def predict(history: History) -> dict:
        calendar = np.concatenate([history.dates, future_month_ends(history, months)])
        fit = fit_additive(history, calendar, changepoints, fourier_pairs)
        return {"period_end": calendar, "predicted": fit.predicted}

    return Model("monthly_additive", predict, grain="monthly")


def _select_changepoints(time: np.ndarray, max_changepoints: int) -> np.ndarray:
    last_idx = max(int(len(time) * CHANGEPOINT_RANGE) - 1, 0)
    knots = time[
        np.linspace(0, last_idx, min(max_changepoints, last_idx) + 1)
        .round()
        .astype(int)
    ]
    return knots[knots > 0]


def _estimate_noise_variance(squared_error: float, count: int) -> float:
    """Return the MAP estimate of the noise variance under the half-normal prior."""
    root = np.sqrt(count**2 + 4 * squared_error / NOISE_PRIOR_SCALE**2)
    return max(2 * squared_error / (count + root), _MIN_VARIANCE)
