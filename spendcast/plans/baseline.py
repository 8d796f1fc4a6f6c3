"""Jobs for each step of the year-ago (seasonal naive) baseline.

The baseline needs no fitting and goes through the same negative-value repair, alignment and roll-up as
the main forecast, so each job also demonstrates one of those steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.amounts import total
from spendcast.functions.dates import month_end
from spendcast.functions.sql import (
    date_literal,
    named_columns,
    over_clause,
    with_columns,
)
from spendcast.operators import postprocess
from spendcast.operators.panels import resample
from spendcast.operators.series import SpendHistory, select_forecastable
from spendcast.plans.inputs import Purchases
from spendcast.schema import SERIES_KEYS, SERIES_KEYS_DDL
from spendcast.sources.staging import resolve_output_dir
from spendcast.sources.stored_table import StoredTable


def weekly_baseline(series_df: DataFrame) -> DataFrame:
    """Return the weekly year-ago forecast before negative-value repair. Input and output are packed as arrays."""
    return postprocess.year_ago_forecast(resample(series_df, "weekly"))


def monthly_baseline(series_df: DataFrame) -> DataFrame:
    """Return monthly actuals and repaired year-ago forecasts for series packed as arrays."""
    return postprocess.rollup_forecast_monthly(
        postprocess.repair_negatives(weekly_baseline(series_df))
    )


def _build_repaired_weeks(
    spark: SparkSession, data_dir: str, donor_strategy: str
) -> DataFrame:
    forecasts = weekly_baseline(Purchases.in_folder(spark, data_dir).selected())
    repaired = postprocess.repair_negatives(forecasts, donor_strategy)
    return postprocess.explode_forecasts(
        repaired, "week_end", ["original", "donor_gaps", "predicted"]
    ).selectExpr(
        *SERIES_KEYS,
        "week_end",
        "original AS predicted",
        "donor_gaps.back AS left_distance",
        "donor_gaps.ahead AS right_distance",
        "predicted AS repaired",
    )


def forecast_year_ago_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all historical weeks and the next 52 (ending Sunday) of each selected series from the week a year earlier."""
    forecasts = weekly_baseline(Purchases.in_folder(spark, data_dir).selected())
    return postprocess.explode_forecasts(forecasts, "week_end")


def repair_negative_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair negative weekly predictions by interpolating over a centred window, as the main forecast does."""
    return _build_repaired_weeks(spark, data_dir, "symmetric").selectExpr(
        "* EXCEPT (left_distance, right_distance)",
        "left_distance IS NOT NULL AS was_repaired",
    )


def repair_negative_weeks_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the negative weekly predictions, repaired from the nearest non-negative week on each side."""
    return _build_repaired_weeks(spark, data_dir, "nearest").filter("predicted < 0")


def count_negative_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' negative weekly predictions and how many of them were repaired."""
    weeks = repair_negative_weeks(spark, data_dir)
    return weeks.groupBy(*SERIES_KEYS).agg(
        *named_columns(
            week_count="count(*)",
            negative_count="count_if(predicted < 0)",
            repaired_count="count_if(was_repaired)",
            unrepaired_amount=total(
                "predicted", where="predicted < 0 AND NOT was_repaired"
            ),
        )
    )


def align_actuals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align actual spend with repaired predictions for every week of the forecast calendar."""
    forecasts = weekly_baseline(Purchases.in_folder(spark, data_dir).selected())
    return postprocess.align_actuals_forecast(postprocess.repair_negatives(forecasts))


def forecast_year_ago_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actuals up to the cut-off and twelve months of year-ago forecasts after it."""
    return monthly_baseline(Purchases.in_folder(spark, data_dir).selected())


def spend_outlook_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly actuals and baseline forecasts to category, cost centre, property and grand total."""
    levels = ("property_name", "cost_center_name", "category_standard")
    amount_aggs = {"gross_amount": "sum(gross_amount)", "predicted": "sum(predicted)"}
    # Pre-aggregate items so that only the category totals are expanded into the four grouping sets.
    category_totals = (
        forecast_year_ago_monthly(spark, data_dir)
        .groupBy("month_end", "kind", *levels)
        .agg(*named_columns(series_count="count(*)", **amount_aggs))
    )
    grouping_sets = [
        ["month_end", "kind", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    level_name = "array('category', 'cost_center', 'property', 'total')[bit_count(grouping_id())]"
    return (
        category_totals.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            *named_columns(
                level_name=level_name, series_count="sum(series_count)", **amount_aggs
            )
        )
        .selectExpr(
            "level_name", *levels, "month_end", "kind", "series_count", *amount_aggs
        )
    )


class ForecastVintages:
    """A table of baseline forecasts, versioned by the cut-off at which they were made."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"cutoff DATE, {SERIES_KEYS_DDL}, month_end DATE, predicted DOUBLE"
        self._table = StoredTable(spark, path, schema)

    def publish(self, history: SpendHistory, cutoff: date) -> None:
        """Forecast as of ``cutoff`` and atomically overwrite only that cut-off's rows."""
        forecasts = monthly_baseline(select_forecastable(history.as_of(cutoff))).filter(
            "kind = 'forecast'"
        )
        self._table.put(
            with_columns(forecasts, cutoff=date_literal(cutoff)), label=cutoff
        )

    def revisions(self) -> DataFrame:
        """Return all stored forecasts, each with the prediction made a month earlier for the same series and month."""
        previous_vintage = f"lag(struct(cutoff, predicted)) {over_clause([*SERIES_KEYS, 'month_end'], 'cutoff')}"
        return (
            self._table.read()
            .selectExpr("*", f"{previous_vintage} AS earlier")
            .selectExpr(
                "* EXCEPT (earlier)",
                f"IF(earlier.cutoff = {month_end('cutoff', -1)}, earlier.predicted, NULL) AS previous_predicted",
            )
        )


def publish_forecast_vintages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_back: Sequence[int] = (0, 1, 2, 1),
) -> DataFrame:
    """Publish baseline forecasts by cut-off, so that months can be backfilled and revisions compared.

    ``months_back`` lists the runs in order, as months before the latest cut-off. By default the last
    three are published and the middle one is then rerun, which has no effect because publishing is idempotent.
    """
    history = Purchases.in_folder(spark, data_dir).stored_history()
    output_path = resolve_output_dir(spark, output_dir, "publish_forecast_vintages")
    vintages = ForecastVintages(spark, f"{output_path}/forecast_vintages")
    if history.latest_date:
        for month_offset in months_back:
            vintages.publish(history, history.cutoff(month_offset))
    return vintages.revisions()
