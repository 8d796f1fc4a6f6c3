"""Tests for repairing negative predictions and for the monthly roll-up."""

import itertools
from datetime import date, timedelta

import pytest

from spendcast.operators import postprocess
from tests.support import create_df, collect_rows


def create_forecasts_df(spark, vectors):
    """Create one series per vector, with weekly predictions starting on the first Sunday of April 2024."""
    return create_df(
        spark,
        series=range(len(vectors)),
        forecast_dates=[
            [date(2024, 4, 7) + timedelta(weeks=week) for week in range(len(vector))]
            for vector in vectors
        ],
        predicted=[list(map(float, vector)) for vector in vectors],
    )


def repair(spark, vectors, donors):
    repaired_df = postprocess.repair_negatives(
        create_forecasts_df(spark, vectors), donors
    )
    return [
        row["predicted"]
        for row in collect_rows(repaired_df.orderBy("series").select("predicted"))
    ]


def reference_repair(values, donors):
    def repair_at(i):
        left_gaps = [i - j for j in range(i) if values[j] >= 0]
        right_gaps = [j - i for j in range(i + 1, len(values)) if values[j] >= 0]
        if values[i] >= 0 or not left_gaps or not right_gaps:
            return values[i]
        left_gap = min(left_gaps)
        right_gap = min(right_gaps)
        if donors == "symmetric":
            radius = max(left_gap, right_gap)
            if radius > min(i, len(values) - 1 - i):
                return values[i]
            left_gap, right_gap = (
                max(gap for gap in gaps if gap <= radius)
                for gaps in (left_gaps, right_gaps)
            )
        weights = {i - left_gap: 1 / (left_gap + 1), i + right_gap: 1 / (right_gap + 1)}
        return sum(values[j] * weight for j, weight in weights.items()) / sum(
            weights.values()
        )

    return list(map(repair_at, range(len(values))))


@pytest.mark.parametrize(
    ("donors", "values", "expected"),
    [
        ("symmetric", [10, -1, 20], [10, 15, 20]),
        ("symmetric", [-1, 5, 5, -2], [-1, 5, 5, -2]),
        ("symmetric", [0, -5, 0], [0, 0, 0]),
        ("symmetric", [4, -1, -1, 8], [4, -1, -1, 8]),
        ("symmetric", [1, 2, -1, -1, 9, 7], [1, 2, 5, 4.5, 9, 7]),
        ("symmetric", [6, -1, 3, -1, -1, 9, 12], [6, 4.5, 3, 5.4, 7.5, 9, 12]),
        ("nearest", [4, -1, -1, 8], [4, 5.6, 6.4, 8]),
        ("nearest", [1, 2, -1, -1, 9, 7], [1, 2, 4.8, 6.2, 9, 7]),
    ],
)
def test_repair_matches_hand_computed_values(spark, donors, values, expected):
    assert repair(spark, [values], donors) == [pytest.approx(expected)]


@pytest.mark.parametrize("donors", ["symmetric", "nearest"])
def test_repair_matches_reference_for_all_sign_patterns_up_to_ten_weeks(spark, donors):
    patterns = itertools.chain.from_iterable(
        itertools.product([1, -1], repeat=length) for length in range(11)
    )
    vectors = [[sign * 2**i for i, sign in enumerate(signs)] for signs in patterns]
    assert repair(spark, vectors, donors) == [
        pytest.approx(reference_repair(vector, donors)) for vector in vectors
    ]


def test_monthly_totals_are_clipped_after_aggregation(spark):
    repaired_df = postprocess.repair_negatives(
        create_forecasts_df(spark, [[10, 10, 10, -5], [1, 1, 1, -5]])
    )
    monthly_rows = collect_rows(
        postprocess.monthly_predictions(repaired_df, ["series"]).orderBy("series")
    )
    assert [(row["periods"], row["predicted"]) for row in monthly_rows] == [
        (4, 25),
        (4, 0),
    ]
