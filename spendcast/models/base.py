"""The per-series model interface and shared helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

HORIZON_WEEKS = 52
HORIZON_MONTHS = 12
DAYS_PER_YEAR = 365.25


class History(NamedTuple):
    """A single time series sorted by date. In a weekly series, the first date may appear twice."""

    unique_id: str
    dates: np.ndarray
    amounts: np.ndarray
    cutoff: np.datetime64

    def to_pandas(self) -> pd.DataFrame:
        """Return the series as a DataFrame, for pandas-based models."""
        return pd.DataFrame(
            {
                "unique_id": self.unique_id,
                "period_end": self.dates,
                "gross_amount": self.amounts,
            }
        )


class Model(NamedTuple):
    """A named per-series model.

    ``predict`` takes a ``History`` and returns a dict or pandas DataFrame with ``period_end`` and each
    of ``outputs``. It may raise for a series it cannot handle. ``grain`` selects the zero-filled input
    panel, or is None to read only days with purchases. ``repair`` enables correction of negative
    predictions before monthly aggregation. Slow models should lower ``series_per_task``, which bounds
    the work per task and therefore the cost of a retry.
    """

    name: str
    predict: Callable[[History], Mapping]
    grain: str | None = "weekly"
    outputs: tuple[str, ...] = ("predicted",)
    repair: bool = False
    series_per_task: int = 5000


def require_min_rows(history: History, min_rows: int) -> None:
    """Raise ``ValueError`` if the series is too short to fit."""
    if len(history.dates) < min_rows:
        raise ValueError(
            f"the model needs {min_rows} rows, and the series has {len(history.dates)}"
        )


def future_sundays(history: History, weeks: int) -> np.ndarray:
    """Return the next ``weeks`` Sundays after the end of a weekly series."""
    return history.dates[-1] + 7 * np.arange(1, weeks + 1)


def future_month_ends(history: History, months: int) -> np.ndarray:
    """Return the next ``months`` month-end dates after the cutoff month."""
    return (history.cutoff.astype("datetime64[M]") + np.arange(2, months + 2)).astype(
        "datetime64[D]"
    ) - 1


def future_calendar(history: History, weeks: int = HORIZON_WEEKS) -> np.ndarray:
    """Return the distinct dates of a weekly series, followed by the next ``weeks`` Sundays."""
    return np.concatenate([np.unique(history.dates), future_sundays(history, weeks)])


def yearly_fourier_features(dates: np.ndarray, fourier_pairs: int) -> np.ndarray:
    """Return sine and cosine features for the first ``fourier_pairs`` yearly harmonics."""
    angles = np.outer(
        dates.astype(float) * (2 * np.pi / DAYS_PER_YEAR),
        np.arange(1, fourier_pairs + 1),
    )
    return np.hstack([np.sin(angles), np.cos(angles)])
