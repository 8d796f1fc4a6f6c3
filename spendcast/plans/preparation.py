"""Preparation jobs: build spend series, select those to forecast, and produce zero-filled training panels."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from spendcast.concurrency import run_concurrently
from spendcast.functions.series_ids import UNIQUE_ID, series_key
from spendcast.functions.sql import literal, named_columns, with_columns
from spendcast.operators import panels, series
from spendcast.operators.joins import union_results
from spendcast.operators.ordering import sort_series, explode_in_order
from spendcast.operators.series import (
    MIN_DAYS,
    SPARSE_THRESHOLD_DAYS,
    STALE_MONTHS,
    SelectionCriteria,
)
from spendcast.plans.inputs import Purchases
from spendcast.schema import SERIES_KEYS
from spendcast.sources.sinks import (
    write_counted,
    write_csv,
    write_rejected,
    write_report,
    write_series_ids,
    write_table,
)
from spendcast.sources.staging import resolve_output_dir, materialize

PANEL_BUILDERS = {
    "daily": panels.fill_missing_dates,
    "weekly": panels.resample_weekly,
    "monthly": panels.resample_monthly,
}


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the curated lines by series and day, excluding lines without a parseable date."""
    daily = Purchases.in_folder(spark, data_dir).daily()
    return daily.selectExpr(
        *SERIES_KEYS, "booking_date", UNIQUE_ID, "line_count", "gross_amount"
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days, weeks and months with purchases per series, and the months since the last purchase.

    Recency is measured against the latest date in the data, not the current date.
    """
    return series.series_profile(Purchases.in_folder(spark, data_dir).daily())


def write_id_lists(
    series_df: DataFrame,
    output_dir: str,
    selection: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Overwrite the ``selected_ids`` and ``unselected_ids`` text outputs and return their entries."""
    id_lists = {
        name: select(series_df).selectExpr(
            *SERIES_KEYS, f"'{name}' AS list_name", UNIQUE_ID
        )
        for name, select in (
            ("selected", selection.selected),
            ("unselected", selection.unselected),
        )
    }
    writes = (
        functools.partial(write_series_ids, id_lists[name], f"{output_dir}/{name}_ids")
        for name in id_lists
    )
    run_concurrently(series_df.sparkSession, *writes)
    return union_results(id_lists.values())


def write_undated_lines(history: series.SpendHistory, output_dir: str) -> int:
    """Quarantine the curated lines without a parseable date in ``undated_lines``."""
    return write_rejected(
        history.undated_lines, f"{output_dir}/undated_lines", "distinct undated lines"
    )


def series_id_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the series selected for forecasting and those that are sparse or stale.

    The rules overlap on purpose: a recent series with 11 to 20 purchase days is in both lists.
    """
    profile = materialize(
        series_profile(spark, data_dir).selectExpr(
            *SERIES_KEYS, "no_of_days", "months_difference"
        )
    )
    return write_id_lists(
        profile, resolve_output_dir(spark, output_dir, "series_id_lists")
    )


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected series and day, from its first purchase to the cutoff."""
    return panels.fill_missing_dates(Purchases.in_folder(spark, data_dir).selected())


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each selected series into weeks that end on Sunday and never cross a month boundary."""
    return panels.resample_weekly(Purchases.in_folder(spark, data_dir).selected())


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled monthly spend of each selected series."""
    return panels.resample_monthly(Purchases.in_folder(spark, data_dir).selected())


def week_of_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each selected series by week of month, without merging trailing days into the previous week."""
    return panels.week_of_month_totals(Purchases.in_folder(spark, data_dir).selected())


def unselected_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled monthly spend of the sparse and stale series, which planners budget manually."""
    unselected = series.select_sparse_or_stale(
        Purchases.in_folder(spark, data_dir).packed()
    )
    flagged = with_columns(unselected, also_selected=series.is_forecastable())
    monthly = panels.resample_monthly(flagged, [*SERIES_KEYS, "also_selected"])
    return monthly.selectExpr(
        *SERIES_KEYS, "month_end", "gross_amount", "also_selected"
    )


def preview_series(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first weekly rows of each selected series, in model input order."""
    return panels.get_first_weeks(Purchases.in_folder(spark, data_dir).selected(), rows)


def export_weekly_sorted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekly panel as CSV sorted by series id and date, with one row per Sunday.

    Reading the ``weekly_sorted`` files in name order yields the rows in ``sort_position`` order.
    """
    sorted_series = sort_series(Purchases.in_folder(spark, data_dir).selected())
    sorted_weeks = explode_in_order(
        panels.merge_duplicate_weeks(panels.resample(sorted_series, "weekly")),
        "week_end",
    )
    export = sorted_weeks.selectExpr(
        *SERIES_KEYS, "week_end", "unique_id", "gross_amount", "sort_position"
    )
    write_csv(
        export,
        f"{resolve_output_dir(spark, output_dir, 'export_weekly_sorted')}/weekly_sorted",
    )
    return export


def lookup_series_weeks(
    spark: SparkSession,
    data_dir: str,
    unique_id: str = "Grand Orvanelle__Central Kitchen__Waters & Juices__table water",
) -> DataFrame:
    """Return the weekly history of the selected series that match ``unique_id``."""
    # The other series are only needed for the latest date. Nulling their keys collapses them into one
    # series before the shuffle, which then moves only a few rows per day.
    key_exprs = (
        f"IF({series_key()} = {literal(unique_id)}, {name}, NULL) AS {name}"
        for name in SERIES_KEYS
    )
    dated_lines = series.parse_counted_line_dates(
        Purchases.in_folder(spark, data_dir)
        .bearing_on(unique_id)
        .counted(details=False)
    )
    masked_lines = dated_lines.selectExpr(*key_exprs, "booking_date", "gross_amount")
    selected = series.select_forecastable(
        series.pack_series(materialize(series.daily_totals(masked_lines)))
    )
    return panels.resample_weekly(selected.filter("property_name IS NOT NULL")).drop(
        "day_count"
    )


def run_preparation(
    purchases: Purchases,
    output_dir: str,
    cutoff: date | None = None,
    selection: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Write the three panels, id lists, undated lines, cutoff report and ``summary``, and return the summary.

    The summary is computed from the packed series and reconciled against the row count of each panel write.
    """
    spark = purchases.lines.sparkSession
    history = purchases.stored_history()
    cutoff = cutoff or history.cutoff()
    snapshot = history.as_of(cutoff)
    selected = selection.selected(snapshot)
    panel_writes = (
        functools.partial(
            write_counted,
            build_panel(selected, [*SERIES_KEYS, "cutoff"]),
            f"{output_dir}/{grain}_panel",
        )
        for grain, build_panel in PANEL_BUILDERS.items()
    )
    expected_counts = Observation()
    summary = union_results(
        panels.summarise_panel(selected, grain) for grain in PANEL_BUILDERS
    ).observe(
        expected_counts,
        *named_columns(
            **{
                grain: f"coalesce(sum(IF(grain = '{grain}', row_count, 0)), 0)"
                for grain in PANEL_BUILDERS
            }
        ),
    )
    *write_results, summary, _, _ = run_concurrently(
        spark,
        *panel_writes,
        functools.partial(write_table, summary, f"{output_dir}/summary"),
        lambda: write_id_lists(snapshot, output_dir, selection),
        lambda: write_undated_lines(history, output_dir),
    )
    written_counts = {
        grain: count for grain, (_, count) in zip(PANEL_BUILDERS, write_results)
    }
    if written_counts != expected_counts.get:
        raise RuntimeError(
            f"the panels were stored with {written_counts} rows, not the expected {expected_counts.get}"
        )
    write_report(
        spark,
        output_dir,
        {"cutoff": cutoff, "latest_date": history.latest_date, "rows": written_counts},
    )
    return summary


def prepare_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = None,
    fix_names: bool = False,
    date_formats: Sequence[str] = (),
    min_days: int = MIN_DAYS,
    stale_months: int = STALE_MONTHS,
    sparse_below_days: int = SPARSE_THRESHOLD_DAYS,
) -> DataFrame:
    """Build and write daily, weekly and monthly panels of the selected series from raw purchase lines.

    See ``forecast_spend`` for the options. Returns a summary with one row per series and grain.
    """
    purchases = Purchases.in_folder(spark, data_dir, fix_names, date_formats)
    output_path = resolve_output_dir(spark, output_dir, "prepare_series")
    return run_preparation(
        purchases,
        output_path,
        cutoff,
        SelectionCriteria(min_days, stale_months, sparse_below_days),
    )
