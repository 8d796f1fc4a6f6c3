"""Exact medians for columns of any cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from spendcast.functions.sql import identifier, literal, literals

# Spark's exact median collects one counter per distinct value in a single task. This is a safe upper limit.
MAX_DISTINCT_VALUES = 1_000_000
_GRID_STEPS = 1000


def exact_medians(
    df: DataFrame,
    distinct_counts: Mapping[str, int],
    max_distinct: int = MAX_DISTINCT_VALUES,
) -> dict[str, float | None]:
    """Compute the exact median of each finite-valued column, given its approximate distinct count.

    Clamping a column to a range that contains its middle values leaves the median unchanged. A column with
    more than ``max_distinct`` distinct values is first narrowed to such a range, by about 200x per pass.
    """
    median_exprs = []
    for name, distinct_count in distinct_counts.items():
        column = identifier(name)
        low, high = (
            _find_median_bounds(df, column, max_distinct)
            if distinct_count > max_distinct
            else (-math.inf, math.inf)
        )
        clamped = f"IF({column} IS NULL, NULL, least(greatest({column}, {literal(low)}), {literal(high)}))"
        median_exprs.append(f"median({clamped}) AS {column}")
    return df.selectExpr(*median_exprs).first().asDict() if median_exprs else {}


def _find_median_bounds(
    df: DataFrame, column: str, max_distinct: int
) -> tuple[float, float]:
    probabilities = literals(step / _GRID_STEPS for step in range(_GRID_STEPS + 1))
    low, high = -math.inf, math.inf
    while True:
        in_range_value = f"IF({column} > {literal(low)} AND {column} < {literal(high)}, {column}, NULL)"
        total_count, below_count, in_range_count, distinct_count, quantiles = (
            df.selectExpr(
                f"count({column})",
                f"count_if({column} <= {literal(low)})",
                f"count({in_range_value})",
                f"approx_count_distinct({in_range_value})",
                f"percentile_approx({in_range_value}, array({probabilities}), {10 * _GRID_STEPS})",
            ).first()
        )
        if distinct_count <= max_distinct or in_range_count <= _GRID_STEPS:
            return low, high
        # A two-step margin covers the quantile sketch's error and the second middle value when the count is even.
        median_position = (total_count / 2 - below_count) / in_range_count * _GRID_STEPS
        low_index = math.floor(median_position) - 2
        high_index = math.ceil(median_position) + 2
        low = quantiles[min(low_index, _GRID_STEPS)] if low_index >= 0 else low
        high = quantiles[max(high_index, 0)] if high_index <= _GRID_STEPS else high
