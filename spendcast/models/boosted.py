"""Gradient-boosted trees for a single daily series."""

from __future__ import annotations

import numpy as np

from spendcast.models.base import HORIZON_MONTHS, History, Model, future_month_ends

# L2 regularisation: each leaf value is shrunk as if the leaf had this many extra days with zero residual.
_LEAF_PRIOR_DAYS = 30.0
_LEVEL_INTERVAL_MONTHS = 3


def daily_boosted(
    months: int = HORIZON_MONTHS,
    trees: int = 24,
    depth: int = 2,
    learning_rate: float = 0.2,
) -> Model:
    """Build a model that forecasts daily spend from weekday, month and recency features.

    Days missing from the history count as zero spend, so a sparse series gives the same forecast
    as its zero-filled panel. Trees cannot extrapolate, so the forecast stays at the latest level.
    """

    def predict(history: History) -> dict:
        days = np.arange(history.dates[0], future_month_ends(history, months)[-1] + 1)
        is_past = days <= history.cutoff
        # Days with the same month and weekday have identical features, so train on them as one weighted group.
        groups, group_idx = np.unique(
            days.astype("datetime64[M]").astype(int) * 7 + (days.astype(int) + 3) % 7,
            return_inverse=True,
        )
        day_counts = np.bincount(group_idx[is_past], minlength=len(groups)).astype(
            float
        )
        spend = np.bincount(
            group_idx[np.searchsorted(days, history.dates)],
            history.amounts,
            len(groups),
        )
        splits = _build_candidate_splits(
            groups // 7,
            groups % 7,
            spend != 0,
            history.cutoff.astype("datetime64[M]").astype(int),
        )

        predicted = np.full(len(groups), spend.sum() / day_counts.sum())
        for _ in range(trees):
            predicted += learning_rate * _grow_tree(
                splits, spend - day_counts * predicted, day_counts, depth
            )
        return {
            "period_end": days[~is_past],
            "predicted": predicted[group_idx[~is_past]],
        }

    return Model("daily_boosted", predict, grain=None)


def _build_candidate_splits(
    month: np.ndarray, weekday: np.ndarray, has_purchase: np.ndarray, last_month: int
) -> np.ndarray:
    """Return one indicator column per candidate split. Seasonal splits require over a year of history.

    Level shifts are allowed at either boundary of any quarter with a purchase, counting back from the cutoff.
    """
    active_quarters = (last_month - month[has_purchase]) // _LEVEL_INTERVAL_MONTHS
    changepoints = (
        np.union1d(active_quarters, active_quarters + 1) * _LEVEL_INTERVAL_MONTHS
    )
    splits = [
        weekday[:, None] == np.arange(7),
        weekday[:, None] >= np.arange(4, 6),
        last_month - month[:, None]
        < changepoints[(changepoints > 0) & (changepoints < last_month - month[0])],
    ]
    if last_month - month[0] > 12:
        months_since = (month[:, None] - np.arange(12)) % 12
        splits += [months_since < 3, months_since[:, :6] < 6]
    return np.hstack(splits).astype(float)


def _grow_tree(
    splits: np.ndarray, residuals: np.ndarray, day_counts: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a least-squares oblivious tree (one split per level) and return each group's leaf value."""
    totals = np.stack([residuals, day_counts])[:, None, :]
    leaf_ids = np.zeros(len(residuals), int)
    for level in range(depth):
        leaf_totals = totals * (leaf_ids == np.arange(2**level)[:, None])
        right_totals = leaf_totals @ splits
        sums, counts = np.concatenate(
            [right_totals, leaf_totals.sum(axis=2, keepdims=True) - right_totals],
            axis=1,
        )
        gain = (sums**2 / (counts + _LEAF_PRIOR_DAYS)).sum(axis=0)
        leaf_ids = 2 * leaf_ids + (splits[:, gain.argmax()] > 0)
    return (
        np.bincount(leaf_ids, residuals)
        / (np.bincount(leaf_ids, day_counts) + _LEAF_PRIOR_DAYS)
    )[leaf_ids]
