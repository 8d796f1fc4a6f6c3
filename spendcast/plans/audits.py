"""Data quality audits that trace lines and amounts from the raw tables to the panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.amounts import cast_money, total
from spendcast.functions.arrays import let
from spendcast.functions.dates import month_difference, month_end, parse_date
from spendcast.functions.series_ids import UNIQUE_ID, series_name, split_series_key
from spendcast.functions.sql import date_literal, quote_identifiers, named_columns
from spendcast.functions.text import id_as_string, strip
from spendcast.operators.cleaning import clean_lines
from spendcast.operators.curation import get_active_mappings, count_mappings_by_name
from spendcast.operators.joins import (
    filter_duplicate_candidates,
    join_null_safe,
    union_results,
)
from spendcast.operators.panels import GRAINS, panel_length
from spendcast.operators.series import is_forecastable, is_sparse_or_stale
from spendcast.plans.inputs import Purchases
from spendcast.schema import LINE_COLUMNS, MODEL_ROUTES, PURCHASE_LINES, SERIES_KEYS
from spendcast.sources.staging import materialize_with_metrics
from spendcast.sources.tables import load_table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and series at each pipeline stage, from the raw tables to the three panels.

    The lines are curated once. Panel row counts are derived from each series' first purchase date, so no panel is built.
    """
    purchases = Purchases.in_folder(spark, data_dir)
    daily_counts = (
        purchases.dated()
        .groupBy(*SERIES_KEYS, "booking_date")
        .agg(*named_columns(lines="count(*)"))
    )
    per_series = daily_counts.groupBy(*SERIES_KEYS).agg(
        *named_columns(
            lines="sum(lines)",
            no_of_days="count(booking_date)",
            first_purchase_date="min(booking_date)",
            last_purchase_date="max(booking_date)",
        )
    )
    per_series, metrics = materialize_with_metrics(
        per_series.drop(*SERIES_KEYS), latest="max(last_purchase_date)"
    )
    latest_date = date_literal(metrics["latest"])
    series_stats = per_series.selectExpr(
        "*",
        f"{month_end(latest_date)} AS cutoff",
        f"{month_difference(latest_date, 'last_purchase_date')} AS months_difference",
    )

    def build_count_expr(
        stage: str, rows_expr: str, condition: str | None = None
    ) -> str:
        series_count = f"count_if({condition})" if condition else "CAST(NULL AS BIGINT)"
        row_count = f"coalesce(sum(IF({condition or 'true'}, {rows_expr}, 0)), 0)"
        return f"struct('{stage}' AS stage, {row_count} AS row_count, {series_count} AS series_count)"

    series_stages = [
        build_count_expr("curate_purchases", "lines"),
        build_count_expr("daily_spend", "no_of_days", "no_of_days > 0"),
        build_count_expr("selected", "no_of_days", is_forecastable()),
        build_count_expr(
            "unselected", "no_of_days", f"no_of_days > 0 AND {is_sparse_or_stale()}"
        ),
        *(
            build_count_expr(
                f"{grain}_panel",
                panel_length(grain, "first_purchase_date"),
                is_forecastable(),
            )
            for grain in GRAINS
        ),
    ]
    tables = {
        "approved_categories": purchases.categories,
        "purchase_lines": purchases.lines,
        "active_item_mapping": get_active_mappings(purchases.mapping),
    }
    return union_results(
        [
            *(
                table.selectExpr(f"inline(array({build_count_expr(name, '1')}))")
                for name, table in tables.items()
            ),
            series_stats.selectExpr(f"inline(array({', '.join(series_stages)}))"),
        ]
    )


def reconcile_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw line counts and amounts per property by ingestion outcome: kept, or the reason for dropping.

    Lines are pre-aggregated by item and property to avoid join skew on frequently purchased items.
    """
    purchases = Purchases.in_folder(spark, data_dir)
    item_totals = (
        clean_lines(purchases.lines)
        .groupBy(
            "item_name",
            *named_columns(
                property_name=series_name("property_name"),
                dated=f"{parse_date('booking_date')} IS NOT NULL",
            ),
        )
        .agg(*named_columns(lines="count(*)", amount="sum(gross_amount)"))
    )
    mapping_counts = count_mappings_by_name(purchases.mapping, purchases.categories)
    outcome = """CASE WHEN mapping_count IS NULL THEN 'unknown' WHEN mapping_count = 0 THEN 'withdrawn'
        WHEN approved_count = 0 THEN 'unapproved' WHEN NOT dated THEN 'undated' ELSE 'kept' END"""
    return (
        join_null_safe(item_totals, mapping_counts, "item_name", "left")
        .groupBy("property_name", *named_columns(outcome=outcome))
        .agg(
            *named_columns(
                line_count="sum(lines)",
                gross_amount=total("amount"),
                curated_rows="coalesce(sum(lines * approved_count), 0)",
                curated_amount=total("amount * approved_count"),
            )
        )
    )


def category_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by booked category and mapped standard category, flagging reassignments."""
    curated = Purchases.in_folder(spark, data_dir).curated()
    return (
        curated.selectExpr("*", f"{id_as_string('category_id')} AS booked_category_id")
        .groupBy("booked_category_id", "category_id_standard")
        .agg(
            *named_columns(
                moved="NOT booked_category_id <=> category_id_standard",
                line_count="count(*)",
                gross_amount=total("gross_amount"),
                item_count="count(DISTINCT item_name)",
            )
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase lines; ingestion does not deduplicate them, so they may inflate spend.

    An ``export_count`` above 1 suggests that the line was re-exported.
    """
    lines = load_table(spark, data_dir, PURCHASE_LINES)
    export_count_expr = (
        "count(DISTINCT exported_at)" if "exported_at" in lines.columns else "0L"
    )
    return (
        filter_duplicate_candidates(clean_lines(lines), LINE_COLUMNS)
        .groupBy(*LINE_COLUMNS)
        .agg(*named_columns(copies="count(*)", export_count=export_count_expr))
        .filter("copies > 1")
        .selectExpr(
            "*",
            f"{cast_money('coalesce(gross_amount, 0) * (copies - 1)')} AS extra_amount",
        )
    )


def cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases cancelled by a credit note of the same amount on the same day.

    They net to zero, but the day still counts as a purchase day and can qualify a series for forecasting.
    """
    nonzero_lines = (
        Purchases.in_folder(spark, data_dir).dated().filter("gross_amount <> 0")
    )
    counts_by_sign = (
        f"count(booking_date) FILTER (WHERE gross_amount {op} 0)" for op in "<>"
    )
    return (
        nonzero_lines.groupBy(
            *SERIES_KEYS,
            "item_name",
            "booking_date",
            *named_columns(amount="abs(gross_amount)"),
        )
        .agg(*named_columns(cancelled_count=f"least({', '.join(counts_by_sign)})"))
        .filter("cancelled_count > 0")
    )


def spend_spikes(spark: SparkSession, data_dir: str, factor: int = 25) -> DataFrame:
    """List the days on which a selected series spent at least ``factor`` times its median daily amount.

    These outliers are mostly data entry errors, and a single one can distort a forecast. ``usual_amount`` is
    the lower median over the series' days with positive spend.
    """
    spikes = let(
        f"""filter(
            zip_with(dates, amounts, (booking_date, gross_amount) -> struct(booking_date, gross_amount, usual_amount)),
            day -> day.gross_amount >= {int(factor)} * usual_amount)""",
        bought="sort_array(filter(amounts, amount -> amount > 0))",
        usual_amount="get(bought, (size(bought) - 1) DIV 2)",
    )
    return (
        Purchases.in_folder(spark, data_dir)
        .selected()
        .selectExpr(*SERIES_KEYS, f"inline({spikes})")
    )


def split_series_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the series ids in the model routes into the four key columns, which are null if an id cannot be parsed."""
    ids = load_table(spark, data_dir, MODEL_ROUTES).filter("unique_id IS NOT NULL")
    key_exprs = (
        f"IF(size(pieces) = {len(SERIES_KEYS)}, pieces[{i}], NULL) AS {key}"
        for i, key in enumerate(SERIES_KEYS)
    )
    return (
        ids.selectExpr(f"{strip('unique_id')} AS unique_id")
        .distinct()
        .selectExpr("unique_id", f"{split_series_key('unique_id')} AS pieces")
        .selectExpr("unique_id", "size(pieces) AS piece_count", *key_exprs)
    )


def series_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose id collides with another series' id or does not round-trip to its key columns."""
    # An id can only be ambiguous if a key value contains an underscore, the character used in the separator.
    has_underscore = " OR ".join(f"contains({key}, '_')" for key in SERIES_KEYS)
    candidate_lines = (
        Purchases.in_folder(spark, data_dir).dated().filter(has_underscore)
    )
    totals = (
        candidate_lines.groupBy(*SERIES_KEYS)
        .agg(
            *named_columns(
                lines="count(booking_date)",
                gross_amount=total("gross_amount", where="booking_date IS NOT NULL"),
            )
        )
        .filter("lines > 0")
        .selectExpr("*", UNIQUE_ID)
    )
    return totals.selectExpr(
        *SERIES_KEYS,
        "unique_id",
        "count(*) OVER (PARTITION BY unique_id) AS sharing_count",
        f"{split_series_key('unique_id')} = array({quote_identifiers(SERIES_KEYS)}) AS splits_back",
        "gross_amount",
    ).filter("sharing_count > 1 OR NOT splits_back")
