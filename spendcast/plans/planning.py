"""Planning jobs: the monthly forecast from delivered files, and top-down budget allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcast.concurrency import run_concurrently
from spendcast.functions.amounts import array_sum
from spendcast.functions.dates import (
    DEFAULT_FORMATS,
    month_end,
    month_end_of_number,
    month_number,
)
from spendcast.functions.sql import quote_identifiers, named_columns, with_columns
from spendcast.models.additive import weekly_additive
from spendcast.models.base import HORIZON_MONTHS
from spendcast.operators.cleaning import clean_categories
from spendcast.operators.joins import join_lookup, union_results
from spendcast.operators.series import (
    MIN_DAYS,
    SPARSE_THRESHOLD_DAYS,
    STALE_MONTHS,
    SelectionCriteria,
    rollup_series,
)
from spendcast.plans.deliveries import purchase_records
from spendcast.plans.forecasting import BUDGET_LEVEL, run_forecast
from spendcast.plans.inputs import Purchases
from spendcast.plans.mapping_upkeep import apply_mapping_revisions
from spendcast.schema import (
    APPROVED_CATEGORIES,
    CATEGORY_WORKBOOKS,
    ITEM_MAPPING,
    LINE_COLUMNS,
    MAPPING_FILES,
    NAME_FIXES,
    PURCHASE_FILES,
    PURCHASE_LINES,
    SERIES_KEYS,
)
from spendcast.sources.csv_files import rejected_files
from spendcast.sources.sinks import write_rejected, write_table
from spendcast.sources.staging import resolve_output_dir, materialize
from spendcast.sources.tables import load_files, load_table
from spendcast.sources.workbooks import scan_workbooks


def forecast_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fix_names: bool = True,
    date_formats: Sequence[str] = (DEFAULT_FORMATS, "d/M/yyyy"),
    min_days: int = MIN_DAYS,
    stale_months: int = STALE_MONTHS,
    sparse_below_days: int = SPARSE_THRESHOLD_DAYS,
) -> DataFrame:
    """Run the monthly forecast after ingesting new exports, mapping revisions, workbooks and name fixes.

    Each prediction includes the purchase day count and historical spend of its series. Writes the outputs of
    ``forecast_spend``, plus ``rejected_files``.
    """
    output_path = resolve_output_dir(spark, output_dir, "forecast_from_deliveries")
    name_fixes = load_table(spark, data_dir, NAME_FIXES) if fix_names else None
    history = Purchases(
        *_load_merged_inputs(spark, data_dir, output_path), name_fixes, date_formats
    ).stored_history()
    selection = SelectionCriteria(min_days, stale_months, sparse_below_days)
    predictions = run_forecast(
        history, weekly_additive(), output_path, selection=selection
    ).predictions
    series_stats = history.series.selectExpr(
        *SERIES_KEYS, "no_of_days", f"{array_sum('amounts')} AS history_amount"
    )
    return predictions.join(series_stats, list(SERIES_KEYS)).selectExpr(
        *SERIES_KEYS,
        "month_end",
        "cutoff",
        "bigint(no_of_days) AS no_of_days",
        "history_amount",
        "periods AS sundays",
        "predicted",
    )


def allocate_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each property and category forecast to its cost centres and items, including sparse series.

    Each series is weighted by its own forecast, falling back to its average monthly spend over the last year.
    If all weights in a group are 0, the forecast is split equally. Writes ``budget``, and the outputs of both
    forecasts under ``series`` and ``groups``.
    """
    output_path = resolve_output_dir(spark, output_dir, "allocate_budget")
    history = Purchases.in_folder(spark, data_dir).stored_history()
    series_predictions, group_predictions = run_concurrently(
        spark,
        lambda: run_forecast(
            history, weekly_additive(), f"{output_path}/series"
        ).predictions,
        lambda: run_forecast(
            rollup_series(history, BUDGET_LEVEL),
            weekly_additive(),
            f"{output_path}/groups",
        ).predictions,
    )
    last_year_amounts = (
        f"filter(amounts, (amount, place) -> dates[place] > {month_end('cutoff', -12)})"
    )
    # Both joins collect all months into a map, so the series keys are not shuffled once per month.
    forecasts = series_predictions.groupBy(*SERIES_KEYS).agg(
        *named_columns(forecast=_map_by_month("predicted"))
    )
    series_months = (
        history.series.selectExpr(
            *SERIES_KEYS, "cutoff", f"{array_sum(last_year_amounts)} AS recent_amount"
        )
        .join(forecasts, list(SERIES_KEYS), "left")
        .selectExpr("*", f"explode(sequence(1, {HORIZON_MONTHS})) AS ahead")
    )
    group_key_expr = f"struct({quote_identifiers(BUDGET_LEVEL)}) AS budget_group"
    weights = materialize(
        with_columns(
            series_months,
            month_end=month_end_of_number(f"({month_number('cutoff')} + ahead)"),
        ).selectExpr(
            *SERIES_KEYS,
            "month_end",
            "IF(forecast[month_end] IS NULL, 'history', 'forecast') AS basis",
            "recent_amount",
            "coalesce(forecast[month_end], greatest(double(recent_amount) / 12, 0D)) AS base_amount",
            group_key_expr,
        )
    )
    group_totals = materialize(
        weights.groupBy("budget_group", "month_end")
        .agg(*named_columns(members="count(*)", base="sum(base_amount)"))
        .join(
            group_predictions.selectExpr(group_key_expr, "month_end", "predicted"),
            ["budget_group", "month_end"],
        )
        .groupBy("budget_group")
        .agg(*named_columns(totals=_map_by_month("struct(members, base, predicted)")))
    )
    joined = with_columns(
        join_lookup(weights, group_totals, "budget_group", SERIES_KEYS),
        totals="totals[month_end]",
    )
    budget = joined.filter("totals IS NOT NULL").selectExpr(
        "* EXCEPT (budget_group, totals)",
        "totals.predicted AS group_predicted",
        "totals.predicted * IF(totals.base > 0, base_amount / totals.base, 1 / totals.members) AS budget",
    )
    return write_table(budget, f"{output_path}/budget")


def _map_by_month(value_expr: str) -> str:
    """Build an aggregate expression that maps each row's ``month_end`` to ``value_expr``."""
    return f"map_from_entries(collect_list(struct(month_end, {value_expr})))"


def _load_merged_inputs(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest all delivered files and return the merged purchase lines, item mapping and categories."""
    exports, revisions, workbook_files = (
        load_files(spark, data_dir, table)
        for table in (PURCHASE_FILES, MAPPING_FILES, CATEGORY_WORKBOOKS)
    )
    new_lines, mapping, workbooks = run_concurrently(
        spark,
        lambda: materialize(purchase_records(exports).select(*LINE_COLUMNS)),
        lambda: materialize(
            apply_mapping_revisions(
                load_table(spark, data_dir, ITEM_MAPPING), revisions
            )
        ),
        lambda: scan_workbooks(workbook_files, APPROVED_CATEGORIES),
    )
    rejected = [
        rejected_files(exports, PURCHASE_LINES),
        rejected_files(revisions, ITEM_MAPPING),
        workbooks.rejected,
    ]
    write_rejected(union_results(rejected), f"{output_dir}/rejected_files", "files")
    lines = (
        load_table(spark, data_dir, PURCHASE_LINES)
        .select(*LINE_COLUMNS)
        .unionByName(new_lines)
    )
    return lines, mapping, clean_categories(workbooks.rows)
