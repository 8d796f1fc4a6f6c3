"""Reports for planners on forecast coverage, demand patterns and spend distribution."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.amounts import cast_money, safe_ratio, total
from spendcast.functions.arrays import let
from spendcast.functions.dates import month_end, month_end_of_number, month_number
from spendcast.functions.sql import (
    date_literal,
    quote_identifiers,
    literals,
    named_columns,
    over_clause,
    with_columns,
)
from spendcast.operators.clustering import cluster_points
from spendcast.operators.curation import ingest
from spendcast.operators.panels import panel_length, resample
from spendcast.operators.series import (
    MIN_DAYS,
    STALE_MONTHS,
    parse_line_dates,
    is_forecastable,
    series_profile,
    with_cutoff,
)
from spendcast.plans.inputs import Purchases
from spendcast.schema import LINE_AMOUNT_TYPE, SERIES_KEYS, InputError
from spendcast.sources.staging import materialize, materialize_with_metrics

# Thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
INTERMITTENT_INTERVAL_THRESHOLD = 1.32
ERRATIC_VARIATION_THRESHOLD = 0.49

# Weight, in lines, of the group-wide prior when smoothing a property's export delay distribution.
GROUP_CURVE_LINES = 2000

# An HLL sketch with 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _is_in_trailing_year(years_back: int = 0) -> str:
    """Return a SQL predicate for the twelve calendar months ending at the cutoff, or ``years_back`` years earlier."""
    start, end = (
        month_end("cutoff", -12 * years) for years in (years_back + 1, years_back)
    )
    return f"booking_date > {start} AND booking_date <= {end}"


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each property's trailing twelve-month spend by series status: selected, sparse or stale."""
    daily_df = Purchases.in_folder(spark, data_dir).daily()
    profile_df = series_profile(
        daily_df, recent=total("gross_amount", where=_is_in_trailing_year())
    )
    status_expr = f"""CASE WHEN {is_forecastable()} THEN 'selected'
        WHEN months_difference >= {STALE_MONTHS} THEN 'stale' ELSE 'sparse' END"""
    return (
        profile_df.groupBy("property_name", *named_columns(status=status_expr))
        .agg(*named_columns(series_count="count(*)", gross_amount=total("recent")))
        .selectExpr("*", "sum(gross_amount) OVER (PARTITION BY property_name) AS whole")
        .selectExpr(
            "* EXCEPT (whole)", f"{safe_ratio('gross_amount', 'whole')} AS spend_share"
        )
    )


def estimate_late_spend(
    spark: SparkSession, data_dir: str, settled_after_days: int = 180
) -> DataFrame:
    """Estimate late-arriving spend per property and open month, for accruals.

    The cumulative distribution of export delays is estimated from days at least ``settled_after_days`` old at
    the latest export, ignoring lines without an export time. Each property's distribution is shrunk toward the
    group-wide one. The spend of each more recent day is scaled up by the expected completeness for its age.
    """
    horizon_days = int(settled_after_days)
    purchases = Purchases.in_folder(spark, data_dir)
    if "exported_at" not in purchases.lines.columns:
        raise InputError("purchase_lines: lacks the column exported_at")
    dated_df = parse_line_dates(
        ingest(purchases.lines, purchases.mapping, purchases.categories)
    )
    delay_expr = f"nvl2(exported_at, least(greatest(datediff(date(exported_at), booking_date), 0), {horizon_days}), NULL)"
    arrivals_df = dated_df.groupBy(
        "property_name", "booking_date", *named_columns(delay=delay_expr)
    ).agg(
        *named_columns(
            lines="count(booking_date)",
            amount=total("gross_amount"),
            exported_on="max(date(exported_at))",
        )
    )
    arrivals_df, metrics = materialize_with_metrics(
        arrivals_df.filter("lines > 0"),
        today="max(greatest(exported_on, booking_date))",
    )
    as_of_date = date_literal(metrics["today"])
    aged_df = with_columns(
        arrivals_df,
        age=f"datediff({as_of_date}, booking_date)",
        month_end=month_end("booking_date"),
    )

    settled_df = aged_df.filter(f"age >= {horizon_days} AND delay IS NOT NULL").groupBy(
        "property_name", *named_columns(days="delay")
    )
    settled_df = settled_df.agg(*named_columns(lines="sum(lines)"))
    counts_by_delay = dict(settled_df.groupBy("days").sum("lines").collect())
    cumulative_counts = list(
        itertools.accumulate(
            counts_by_delay.get(days, 0) for days in range(horizon_days + 1)
        )
    )
    group_cdf_expr = f"coalesce(get(array({literals(count / max(cumulative_counts[-1], 1) for count in cumulative_counts)}), days), 1D)"
    # Union settled lines (by delay) with open days (by age) so one running sum counts the lines arrived by each age.
    open_days_df = aged_df.filter(f"datediff({as_of_date}, month_end) < {horizon_days}")
    open_by_age_df = open_days_df.selectExpr(
        "property_name", "age AS days", "0L AS lines", "month_end", "amount"
    )
    completeness_df = with_columns(
        open_by_age_df.unionByName(settled_df, allowMissingColumns=True),
        arrived=f"""(sum(lines) {over_clause(["property_name"], "days")} + {GROUP_CURVE_LINES} * {group_cdf_expr})
            / (sum(lines) OVER (PARTITION BY property_name) + {GROUP_CURVE_LINES})""",
    )
    late_amount_expr = "sum(IF(arrived > 0, double(amount) * (1 / arrived - 1), 0D))"
    grouped_by_month = completeness_df.filter("month_end IS NOT NULL").groupBy(
        "property_name", "month_end"
    )
    return grouped_by_month.agg(
        *named_columns(
            booked_amount=total("amount"), expected_late_amount=late_amount_expr
        )
    )


def selection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay series selection at every past month end to show when each series entered or left the forecast.

    A series can only enter in a month in which it has purchases, and leaves in the first booked month in which
    it is stale. Only its own purchase months are evaluated, which avoids a cross join of series and months.
    """
    daily_df = (
        Purchases.in_folder(spark, data_dir)
        .daily()
        .selectExpr(*SERIES_KEYS, f"{month_number('booking_date')} AS month")
    )
    booked_months = daily_df.selectExpr("collect_set(month)").scalar()
    series_window = over_clause(SERIES_KEYS, "month")
    stale_month_expr = f"""IF(next_month - month <= {STALE_MONTHS}, NULL, array_min(filter(
        booked_months, booked -> booked - month >= {STALE_MONTHS} AND coalesce(booked < next_month, true))))"""
    monthly_df = (
        daily_df.repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "month")
        .agg(*named_columns(days="count(*)"))
        .selectExpr(
            "*",
            f"sum(days) {series_window} AS no_of_days",
            f"lead(month) {series_window} AS next_month",
        )
        .filter(f"no_of_days >= {MIN_DAYS}")
        .withColumn("booked_months", booked_months)
        .selectExpr(
            *SERIES_KEYS, "month", "no_of_days", f"{stale_month_expr} AS stale_in"
        )
        .selectExpr(
            "*", f"lag(stale_in IS NOT NULL, 1, true) {series_window} AS was_out"
        )
    )
    changes_expr = """array(struct('entered' AS change_kind, IF(was_out, month, NULL) AS changed_in),
        struct('left' AS change_kind, stale_in AS changed_in))"""
    return (
        monthly_df.selectExpr("*", f"inline({changes_expr})")
        .filter("changed_in IS NOT NULL")
        .selectExpr(
            *SERIES_KEYS,
            f"{month_end_of_number('changed_in')} AS month_end",
            "change_kind",
            "no_of_days",
            "changed_in - month AS months_difference",
        )
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each selected series as smooth, erratic, intermittent or lumpy to guide model selection."""
    weekly_df = resample(Purchases.in_folder(spark, data_dir).selected(), "weekly")
    cv_squared_expr = let(
        "aggregate(bought, 0D, (sum, amount) -> sum + pow(amount / mean - 1, 2)) / size(bought)",
        mean="aggregate(bought, 0D, (sum, amount) -> sum + amount) / size(bought)",
    )
    demand_df = with_columns(
        weekly_df, bought="filter(CAST(amounts AS ARRAY<DOUBLE>), amount -> amount > 0)"
    )
    stats_df = demand_df.selectExpr(
        *SERIES_KEYS,
        "bigint(size(dates)) AS week_count",
        "bigint(size(bought)) AS buying_weeks",
        "try_divide(size(dates), size(bought)) AS mean_interval",
        f"""CASE array_min(bought) = array_max(bought) WHEN true THEN 0D WHEN false THEN {cv_squared_expr} END
            AS squared_variation""",
    )
    # Round so that floating-point error cannot push a series that is exactly at the threshold below it.
    has_low_variation = f"round(squared_variation, 12) < {ERRATIC_VARIATION_THRESHOLD}D"
    pattern_expr = f"""CASE WHEN buying_weeks = 0 THEN 'none'
        WHEN mean_interval < {INTERMITTENT_INTERVAL_THRESHOLD}D THEN IF({has_low_variation}, 'smooth', 'erratic')
        ELSE IF({has_low_variation}, 'intermittent', 'lumpy') END"""
    return stats_df.selectExpr("*", f"{pattern_expr} AS pattern")


def top_items_by_cost_center(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each cost center's top items by trailing twelve-month spend, with prior-year spend for comparison.

    Spark keeps only each task's top rows before the ranking shuffle. Cost center totals are aggregated
    separately because a window sum would shuffle all of a cost center's items to one task.
    """
    cost_center_keys = ["property_name", "cost_center_name"]
    yearly_aggs = {
        "gross_amount": total("gross_amount", where=_is_in_trailing_year()),
        "previous_amount": total("gross_amount", where=_is_in_trailing_year(1)),
    }
    daily_df = with_cutoff(Purchases.in_folder(spark, data_dir).daily())
    items_df = materialize(
        daily_df.groupBy(*SERIES_KEYS)
        .agg(*named_columns(**yearly_aggs))
        .filter("gross_amount > 0")
    )
    rank_window = over_clause(
        cost_center_keys, "gross_amount DESC, item_name_standard, category_standard"
    )
    top_items_df = items_df.selectExpr(
        "*", f"row_number() {rank_window} AS item_rank"
    ).filter(f"item_rank <= {int(top)}")
    return top_items_df.join(
        items_df.groupBy(*cost_center_keys).agg(
            *named_columns(whole="sum(gross_amount)")
        ),
        cost_center_keys,
    ).selectExpr(
        *cost_center_keys,
        "item_rank",
        "category_standard",
        "item_name_standard",
        *yearly_aggs,
        f"{safe_ratio('gross_amount', 'whole')} AS spend_share",
    )


def cluster_seasonal_shapes(
    spark: SparkSession, data_dir: str, families: int = 6
) -> DataFrame:
    """Cluster the selected series by seasonal profile into ``families`` clusters.

    A profile is each calendar month's share of spend over the 24 full months before the cutoff month. Series
    that started later, or had no spend in that period, are excluded.
    """
    selected_df = Purchases.in_folder(spark, data_dir).selected()
    monthly_df = resample(
        selected_df.filter(f"{panel_length('monthly', 'dates[0]')} > 24"), "monthly"
    )
    latest_index_expr = "-2 - pmod(month(cutoff) - 1 - month, 12)"
    two_year_sum_expr = f"element_at(amounts, {latest_index_expr}) + element_at(amounts, {latest_index_expr} - 12)"
    profile_expr = let(
        """IF(whole > 0, array(struct(
            int(array_position(cents, array_max(cents))) AS peak_month,
            transform(cents, amount -> amount / whole) AS point)), array())""",
        cents=f"transform(sequence(1, 12), month -> double(100 * greatest({two_year_sum_expr}, 0)))",
        whole="aggregate(cents, 0D, (sum, amount) -> sum + amount)",
    )
    profiles_df = monthly_df.selectExpr(*SERIES_KEYS, f"inline({profile_expr})")
    return cluster_points(profiles_df, dimensions=12, clusters=families).drop("point")


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and raw item name counts per category, by month, by year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    dated_df = Purchases.in_folder(spark, data_dir).dated()
    monthly_sketches_df = (
        dated_df.groupBy(
            "category_standard", *named_columns(month="trunc(booking_date, 'MM')")
        )
        .agg(
            *named_columns(
                lines="count(booking_date)",
                series=f"hll_sketch_agg(xxhash64({quote_identifiers(SERIES_KEYS)}), {_SKETCH_BITS})",
                names=f"hll_sketch_agg(IF(item_name IS NULL, NULL, xxhash64(item_name)), {_SKETCH_BITS})",
            )
        )
        .filter("lines > 0")
    )
    periods_expr = "array(left(string(month), 7), left(string(month), 4), 'all')"
    return (
        monthly_sketches_df.selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("category_standard", "period")
        .agg(
            *named_columns(
                line_count="sum(lines)",
                series_estimate="hll_sketch_estimate(hll_union_agg(series))",
                name_estimate="hll_sketch_estimate(hll_union_agg(names))",
            )
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per category and year, to spot data entry errors."""
    dated_df = (
        Purchases.in_folder(spark, data_dir).dated().filter("gross_amount IS NOT NULL")
    )
    stats_df = dated_df.groupBy(
        "category_standard", *named_columns(booking_year="year(booking_date)")
    ).agg(
        *named_columns(
            line_count="count(booking_date)",
            min_amount="min(gross_amount)",
            marks=f"percentile_approx({cast_money('gross_amount')}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
            max_amount="max(gross_amount)",
        )
    )
    # Clamp to [min, max]: the sketch uses doubles, which can round very large amounts just outside that range.
    quantile_exprs = (
        f"CAST(least(greatest(marks[{index}], min_amount), max_amount) AS {LINE_AMOUNT_TYPE}) AS {name}"
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    return stats_df.filter("line_count > 0").selectExpr(
        "* EXCEPT (marks, max_amount)", *quantile_exprs, "max_amount"
    )
