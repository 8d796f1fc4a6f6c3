"""Linear trend model: a minimal example of a user-supplied model."""

from __future__ import annotations

from spendcast.models.base import (
    HORIZON_WEEKS,
    History,
    Model,
    future_sundays,
    require_min_rows,
)


def linear_trend(
    name: str = "line", min_weeks: int = 52, weeks: int = HORIZON_WEEKS
) -> Model:
    """Build a model that extrapolates a least-squares trend. Series with fewer than ``min_weeks`` rows fail."""

    def predict(history: History) -> dict:
        require_min_rows(history, min_weeks)
        days = history.dates.astype(float)
        centred_days = days - days.mean()
        mean_amount = history.amounts.mean()
        slope = (
            centred_days
            @ (history.amounts - mean_amount)
            / (centred_days @ centred_days)
        )
        future_dates = future_sundays(history, weeks)
        return {
            "period_end": future_dates,
            "predicted": mean_amount
            + slope * (future_dates.astype(float) - days.mean()),
        }

    return Model(name, predict)
