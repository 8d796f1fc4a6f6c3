"""A two-part (hurdle) model for series with many zero-spend weeks: purchase probability and purchase amount."""

from __future__ import annotations

import numpy as np

from spendcast.models.base import (
    DAYS_PER_YEAR,
    HORIZON_WEEKS,
    History,
    Model,
    future_calendar,
    yearly_fourier_features,
)

_LEVEL_INTERVAL_DAYS = 182
_FOURIER_PAIRS = 2
_RIDGE_PENALTY = 2.0
_MOST_STEPS = 50
_TOLERANCE = 1e-6


def zero_inflated(weeks: int = HORIZON_WEEKS) -> Model:
    """Build a weekly model of the probability of positive spend (``chance``) and expected spend (``predicted``).

    Expected spend is the probability times the expected amount given a purchase. The probability comes from a
    logistic regression and the amount from a log-linear regression. Both use only calendar features.
    """

    def predict(history: History) -> dict:
        calendar = future_calendar(history, weeks)
        has_purchase = history.amounts > 0
        features = _build_calendar_features(
            calendar, history.dates[-1], history.dates[has_purchase]
        )
        train_features = features[np.searchsorted(calendar, history.dates)]
        probability = np.full(len(calendar), has_purchase.mean())
        if not has_purchase.any():
            return {
                "period_end": calendar,
                "chance": probability,
                "predicted": probability,
            }
        if not has_purchase.all():
            probability = _logistic(
                features
                @ _fit_ridge_glm(
                    train_features, has_purchase.astype(float), binary=True
                )
            )
        mean_amount = history.amounts[has_purchase].mean()
        relative_amount = np.exp(
            features
            @ _fit_ridge_glm(
                train_features[has_purchase],
                history.amounts[has_purchase] / mean_amount,
                binary=False,
            )
        )
        return {
            "period_end": calendar,
            "chance": probability,
            "predicted": probability * mean_amount * relative_amount,
        }

    return Model("zero_inflated", predict, outputs=("chance", "predicted"))


def _build_calendar_features(
    sundays: np.ndarray, history_end: np.datetime64, purchase_dates: np.ndarray
) -> np.ndarray:
    """Build the design matrix: intercept, log week length, a level with half-yearly knots, and seasonality.

    Future weeks keep the last level, because a slope under a log link would grow exponentially. The level is
    interpolated linearly across half-years without purchases, so a very old outlier date adds only two weights.
    """
    age_days = np.maximum((history_end - sundays).astype(float), 0.0)
    active_intervals = (
        np.append((history_end - purchase_dates).astype(float), [0.0, age_days[0]])
        // _LEVEL_INTERVAL_DAYS
    )
    knots = np.union1d(active_intervals, active_intervals + 1) * _LEVEL_INTERVAL_DAYS
    level_features = np.column_stack(
        [np.interp(age_days, knots, one_hot) for one_hot in np.eye(len(knots))]
    )
    seasonal_features = yearly_fourier_features(
        sundays, _FOURIER_PAIRS if age_days[0] >= DAYS_PER_YEAR else 0
    )

    months = sundays.astype("datetime64[M]")
    days_since_month_start = (sundays - months.astype("datetime64[D]")).astype(int)
    days_to_month_end = ((months + 1).astype("datetime64[D]") - 1 - sundays).astype(int)
    week_length = np.minimum(days_since_month_start + 1, 7) + np.where(
        days_to_month_end < 7, days_to_month_end, 0
    )
    return np.column_stack(
        [
            np.ones(len(sundays)),
            np.log(week_length / 7),
            level_features,
            seasonal_features,
        ]
    )


def _fit_ridge_glm(
    features: np.ndarray, target: np.ndarray, binary: bool
) -> np.ndarray:
    """Fit a ridge-penalised GLM with a logit or log link, using damped Newton steps.

    The intercept is not penalised, so the fitted values have the same sum as the target.
    """
    penalties = np.full(features.shape[1], _RIDGE_PENALTY)
    penalties[0] = 0.0
    weights = np.zeros(features.shape[1])
    for _ in range(_MOST_STEPS):
        mean = _logistic(features @ weights) if binary else np.exp(features @ weights)
        variance = mean * (1 - mean) if binary else mean
        hessian = (features.T * variance) @ features + np.diag(penalties)
        step = np.linalg.solve(
            hessian, (target - mean) @ features - penalties * weights
        )
        step_norm = np.abs(step).max()
        weights += step / max(step_norm, 1.0)
        if step_norm < _TOLERANCE:
            return weights
    raise ArithmeticError(f"the fit has not converged after {_MOST_STEPS} steps")


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
