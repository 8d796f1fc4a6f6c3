"""Tests for the approximate reports and clustering, compared against exact results."""

import itertools
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from spendcast.operators.clustering import cluster_points
from spendcast.plans import insights
from spendcast.plans.inputs_sql import SERIES_CTES
from spendcast.plans.preparation_sql import MONTHLY_PANEL_SQL
from spendcast.schema import SERIES_KEYS
from tests.support import (
    as_pandas,
    assert_same_table,
    create_df,
    make_purchase_line,
    read_rows,
    run_sql,
    write_purchases,
)

DATED_LINES_SQL = f"{SERIES_CTES} SELECT * FROM dated"


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(DATED_LINES_SQL, data_dir).to_pylist():
        for period in (
            f"{row['booking_date']:%Y-%m}",
            f"{row['booking_date']:%Y}",
            "all",
        ):
            groups[row["category_standard"], period].append(row)
    for estimate in insights.approx_series_counts(spark, data_dir).collect():
        lines = groups.pop((estimate.category_standard, estimate.period))
        distinct_series = {tuple(row[key] for key in SERIES_KEYS) for row in lines}
        assert estimate.line_count == len(lines)
        assert estimate.series_estimate == pytest.approx(len(distinct_series), rel=0.03)
        assert estimate.name_estimate == pytest.approx(
            len({row["item_name"] for row in lines} - {None}), rel=0.03
        )
    assert not groups


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(
        f"{DATED_LINES_SQL} WHERE gross_amount IS NOT NULL", data_dir
    ).to_pylist():
        groups[row["category_standard"], row["booking_date"].year].append(
            row["gross_amount"]
        )
    for estimate in insights.approx_amount_quantiles(spark, data_dir).collect():
        amounts = groups.pop((estimate.category_standard, estimate.booking_year))
        assert estimate.line_count == len(amounts)
        assert (estimate.min_amount, estimate.max_amount) == (
            min(amounts),
            max(amounts),
        )
        for value, quantile in (
            (estimate.p50, 0.5),
            (estimate.p90, 0.9),
            (estimate.p99, 0.99),
        ):
            assert value in amounts
            assert np.mean([amount < value for amount in amounts]) <= quantile + 0.002
            assert np.mean([amount <= value for amount in amounts]) >= quantile - 0.002
    assert not groups


def test_approx_quantiles_handle_max_decimal_amount(spark, tmp_path):
    max_amount_line = make_purchase_line("2024-01-01", "9999999999999999.99")
    (estimate,) = insights.approx_amount_quantiles(
        spark, write_purchases(tmp_path, [max_amount_line])
    ).collect()
    assert estimate.p50 == estimate.p99 == max_amount_line["gross_amount"]


def test_seasonal_clustering_converges_and_is_independent_of_partitioning(
    spark, data_dir, result_of
):
    panel = as_pandas(run_sql(MONTHLY_PANEL_SQL, data_dir))
    window = panel[panel.month_end.isin(np.sort(panel.month_end.unique())[-25:-1])]
    window = window[window.groupby(list(SERIES_KEYS)).month_end.transform("size") == 24]
    window = window.assign(
        month=window.month_end.dt.month, cents=(100 * window.gross_amount).round()
    )
    monthly_totals = window.pivot_table(
        "cents", list(SERIES_KEYS), "month", aggfunc="sum"
    ).clip(lower=0)
    profiles = monthly_totals.div(monthly_totals.sum(axis=1), axis=0).dropna()

    result = result_of(insights.cluster_seasonal_shapes, data_dir)
    assignments = as_pandas(result).set_index(list(SERIES_KEYS)).sort_index()
    assert assignments.index.equals(profiles.index)
    assert list(assignments.peak_month) == list(profiles.idxmax(axis=1))
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(profiles)), assignments.cluster_id],
        atol=1e-12,
    )
    assert np.mean(assignments.distance <= distances.min(axis=1) + 1e-12) >= 0.99

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_same_table(
        insights.cluster_seasonal_shapes(session, data_dir).toArrow(), result
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([0.3] * 5, 1),
        ([1 / 3] * 50 + [0.7, 0.9], 3),
        ([0.0] * 300 + [1.0] * 300 + [1e-9, 2e-9, 3e-9], 4),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values, clusters):
    points_df = create_df(spark, point=[[value, 1 - value] for value in values])
    rows = cluster_points(points_df, dimensions=2, clusters=4).collect()
    assert {row.cluster_id for row in rows} == set(range(clusters))


@pytest.mark.parametrize("shapes", [1, 4, 6, 7])
def test_seasonal_cluster_count_is_capped_by_distinct_shapes(spark, tmp_path, shapes):
    lines = [
        make_purchase_line(
            date(year, month, 1),
            scale * (5 if month == peak else 1),
            hotel=f"{peak} {scale}",
        )
        for peak, scale, year, month in itertools.product(
            range(1, shapes + 1), (1, 3), range(2021, 2024), range(1, 13)
        )
    ]
    rows = insights.cluster_seasonal_shapes(
        spark, write_purchases(tmp_path, lines)
    ).collect()
    assert len(rows) == 2 * shapes
    assert {row.cluster_id for row in rows} == set(range(min(shapes, 6)))


def test_late_spend_estimate_beats_zero_baseline(spark, sample_dir, tmp_path):
    tables = {
        name: read_rows(sample_dir, name)
        for name in ("item_mapping", "approved_categories")
    }
    lines = [
        row for row in read_rows(sample_dir, "purchase_lines") if row["exported_at"]
    ]
    cutoff = datetime(2024, 3, 1)
    known_dir = write_purchases(
        tmp_path / "known",
        [row for row in lines if row["exported_at"] < cutoff],
        **tables,
    )
    holdout_dir = write_purchases(
        tmp_path / "later",
        [row for row in lines if row["exported_at"] >= cutoff],
        **tables,
    )
    late_arrivals_sql = f"""{SERIES_CTES} SELECT property_name, last_day(booking_date) AS month_end, sum(gross_amount) AS arrived
        FROM daily WHERE booking_date <= DATE '2024-02-29' GROUP BY ALL"""
    estimates = as_pandas(insights.estimate_late_spend(spark, known_dir).toArrow())
    merged = estimates.merge(
        as_pandas(run_sql(late_arrivals_sql, holdout_dir)), "outer"
    ).fillna(0)
    assert (
        merged.expected_late_amount - merged.arrived
    ).abs().sum() < 0.8 * merged.arrived.abs().sum()


def test_delay_distribution_excludes_lines_with_null_export_time(spark, tmp_path):
    settled_lines = [
        make_purchase_line("2023-01-01", exported_at=ts)
        for ts in (datetime(2023, 1, 1), datetime(2023, 1, 9), None, None)
    ]
    data_dir = write_purchases(
        tmp_path,
        [
            *settled_lines,
            make_purchase_line("2024-01-01", 70, exported_at=datetime(2024, 1, 2)),
        ],
    )
    assert insights.estimate_late_spend(spark, data_dir).collect() == [
        ("Inn", date(2024, 1, 31), 70, 70.0)
    ]
