"""Aggregate curated lines into spend series and select the series to forecast.

Lines are aggregated by series and day before any grouping by series alone. A series then has at most
one value per calendar day, regardless of its line count, and fits in a single row.

That row is a *packed series*: the key columns, date-ordered ``dates`` and ``amounts`` arrays, the
``latest_date`` across all series and the ``cutoff``. Panels, models and rollups operate on these
arrays, so no shuffle is needed after packing.
"""

from __future__ import annotations

import calendar
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import MAXYEAR, MINYEAR, date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendcast.functions.amounts import cast_money, total
from spendcast.functions.arrays import count_dates_up_to
from spendcast.functions.dates import (
    week_ending_sunday,
    month_difference,
    month_end,
    parse_date,
)
from spendcast.functions.series_ids import series_name
from spendcast.functions.sql import (
    date_literal,
    quote_identifiers,
    named_columns,
    with_columns,
)
from spendcast.functions.text import strip
from spendcast.operators.cleaning import LINE_SALT_COLUMNS, clean_lines
from spendcast.operators.joins import join_null_safe
from spendcast.operators.ordering import cluster_within_partitions
from spendcast.schema import LINE_AMOUNT_TYPE, SERIES_KEYS
from spendcast.session import get_shuffle_partitions, splits_of_at_most
from spendcast.sources.sizes import estimate_decoded_bytes, inherit_size_estimate
from spendcast.sources.staging import materialize, materialize_with_metrics

# A series needs at least MIN_DAYS purchase days to be forecast, is sparse below SPARSE_THRESHOLD_DAYS, and is
# stale once STALE_MONTHS calendar months have passed since its last purchase.
MIN_DAYS = 11
SPARSE_THRESHOLD_DAYS = 21
STALE_MONTHS = 4

# Line-level columns that no aggregation needs.
DETAIL_COLUMNS = ("category", "category_id", "stand_name", "cost_center")

# Clustered lines compress so well that partitions sized by shuffle bytes would not fit in a task's memory.
_DECODED_BYTES_PER_TASK = 128 << 20

# Stored lines expand about 10x during a sort, so an input split of Spark's default size would spill to disk.
_STORED_BYTES_PER_SORT = 32 << 20

# A cost centre above this share of all lines, or this decoded size, is skewed: aggregating one of its series could
# cause a straggler task. The sample only determines the shuffle strategy; all lines are always aggregated.
_SKEW_MIN_SHARE = 0.1
_SKEW_MIN_BYTES = 1 << 30
_SKEW_SAMPLE_FRACTION = 0.02

# These columns are constant across the dated lines of a cluster, since only undated lines keep their raw booking date.
_CLUSTERED_SALT_COLUMNS = ("booking_date", *SERIES_KEYS[:2])


class SelectionCriteria(NamedTuple):
    """Thresholds that determine which series are forecast and which are flagged for planner review."""

    min_days: int = MIN_DAYS
    stale_months: int = STALE_MONTHS
    sparse_below_days: int = SPARSE_THRESHOLD_DAYS

    def selected(self, series: DataFrame) -> DataFrame:
        return select_forecastable(series, self.min_days, self.stale_months)

    def unselected(self, series: DataFrame) -> DataFrame:
        return select_sparse_or_stale(series, self.sparse_below_days, self.stale_months)


def parse_line_dates(
    curated_lines: DataFrame,
    date_formats: Sequence[str] = (),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Parse ``booking_date`` as a date (null if unparseable) and replace missing series keys with ``nan``."""
    key_exprs = {key: series_name(key) for key in keys}
    return with_columns(
        curated_lines,
        booking_date=parse_date("booking_date", date_formats),
        **key_exprs,
    )


def daily_totals(dated: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Aggregate ``line_count`` and ``gross_amount`` per series and day. Days that net to zero are kept.

    An input row with a ``line_count`` represents that many lines. Undated lines are dropped by filtering on
    their null total rather than on the date, because Spark would push a date predicate down to the scan and
    then clean and parse every date twice.
    """
    count_sql = "sum(line_count)" if "line_count" in dated.columns else "count(*)"
    amount_sql = cast_money(
        "sum(coalesce(gross_amount, 0)) FILTER (WHERE booking_date IS NOT NULL)"
    )
    return (
        dated.groupBy(*keys, "booking_date")
        .agg(*named_columns(line_count=count_sql, gross_amount=amount_sql))
        .filter("gross_amount IS NOT NULL")
    )


def with_cutoff(daily: DataFrame) -> DataFrame:
    """Add the ``latest_date`` across all series, and its month end as ``cutoff``, to daily totals.

    The date is a scalar subquery that reuses the aggregation's shuffle, so the lines are not rescanned.
    """
    latest_date = daily.selectExpr("max(booking_date)").scalar()
    return with_columns(
        daily.withColumn("latest_date", latest_date), cutoff=month_end("latest_date")
    )


def series_profile(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS, **measures: str
) -> DataFrame:
    """Compute each series' recency and its exact counts of purchase days, ISO weeks and months.

    ``measures`` adds aggregates as ``name="SQL expression"``; they may reference ``cutoff``.
    """
    aggregates = named_columns(
        no_of_days="count(*)",
        no_of_weeks=f"CAST(size(collect_set({week_ending_sunday('booking_date')})) AS BIGINT)",
        no_of_months=f"CAST(size(collect_set({month_end('booking_date')})) AS BIGINT)",
        last_purchase_date="max(booking_date)",
        latest_date="max(latest_date)",
        cutoff="max(cutoff)",
        months_difference=month_difference("max(latest_date)", "max(booking_date)"),
        **measures,
    )
    return with_cutoff(daily).groupBy(*keys).agg(*aggregates)


def pack_series(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS, pooled: bool = False
) -> DataFrame:
    """Pack daily totals into one row per series, ready for selection.

    Set ``pooled`` if the totals are already partitioned by ``repartition_by_series``, to avoid another shuffle.
    """
    return _with_recency(
        _pack_daily_totals(
            with_cutoff(daily), keys, pooled, carry=["latest_date", "cutoff"]
        )
    )


def as_of(series: DataFrame, cutoff: date) -> DataFrame:
    """Return packed series as of a month end, dropping later days and recomputing recency."""
    if cutoff != shift_month_end(cutoff):
        raise ValueError(f"the cut-off must be the last day of a month, not {cutoff}")
    cutoff_sql = date_literal(cutoff)
    history_slices = {
        name: f"slice({name}, 1, {count_dates_up_to('dates', cutoff_sql)})"
        for name in ("dates", "amounts")
    }
    truncated_df = with_columns(
        series.filter(f"dates[0] <= {cutoff_sql}"), **history_slices, cutoff=cutoff_sql
    )
    return _with_recency(
        truncated_df.withColumn(
            "latest_date", truncated_df.selectExpr("max(array_max(dates))").scalar()
        )
    )


@dataclass(frozen=True)
class SpendHistory:
    """All packed series, materialized once, plus the curated lines without a parseable date."""

    series: DataFrame
    undated_lines: DataFrame
    latest_date: date | None

    def cutoff(self, months_earlier: int = 0) -> date | None:
        """Return the end of the latest booked month, shifted back by ``months_earlier``, or None if no line has a date."""
        return self.latest_date and shift_month_end(self.latest_date, -months_earlier)

    def as_of(self, cutoff: date | None) -> DataFrame:
        """Return the series as of ``cutoff``, or as of the latest cutoff if it is None."""
        return (
            self.series
            if cutoff in (None, self.cutoff())
            else as_of(self.series, cutoff)
        )


def to_counted_lines(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Convert raw or curated lines to *counted lines* by adding the parsed ``booking_day`` and a ``line_count`` of 1.

    Columns used only by the undated lines report are set to null for lines with a parseable date.
    """
    stripped_df = with_columns(
        lines, booking_day=strip("booking_date"), line_count="1L"
    )
    parsed_df = with_columns(
        stripped_df, booking_day=parse_date("booking_day", date_formats)
    )
    report_only_columns = [
        name
        for name in ("booking_date", "exported_at", *DETAIL_COLUMNS)
        if name in lines.columns
    ]
    return with_columns(
        parsed_df,
        **{
            name: f"IF(booking_day IS NULL, {name}, NULL)"
            for name in report_only_columns
        },
    )


def curate_and_repartition(
    counted_lines: DataFrame, curate: Callable[..., DataFrame]
) -> DataFrame:
    """Apply a ``curate`` step that shuffles raw counted lines by item name, then repartition the result by series.

    The lines are materialized first so that hot key detection does not rescan the source. They are cleaned
    before that, because names that differ only in case or whitespace would otherwise form separate clusters.

    ``curate`` receives the lines and the ``spread_by`` columns used to salt hot keys. These keep clusters intact,
    unless a cost centre is so skewed that its own lines must be split across partitions.
    """
    with splits_of_at_most(counted_lines.sparkSession, _STORED_BYTES_PER_SORT):
        staged_df = materialize(
            cluster_within_partitions(clean_lines(counted_lines), ["item_name"])
        )
    is_skewed = _has_skewed_cost_center(staged_df)
    curated_df = curate(
        staged_df, spread_by=LINE_SALT_COLUMNS if is_skewed else _CLUSTERED_SALT_COLUMNS
    )
    marked_df = (
        _mark_undated(curated_df)
        if set(DETAIL_COLUMNS) <= set(counted_lines.columns)
        else curated_df
    )
    return repartition_by_series(marked_df, series_tasks(staged_df), crowded=is_skewed)


def series_tasks(staged_df: DataFrame) -> int:
    """Return the number of partitions to use when repartitioning a materialized DataFrame by series."""
    return max(
        get_shuffle_partitions(staged_df.sparkSession),
        estimate_decoded_bytes(staged_df) // _DECODED_BYTES_PER_TASK,
    )


def repartition_by_series(
    counted_lines: DataFrame,
    num_partitions: int,
    keys: Sequence[str] = SERIES_KEYS,
    crowded: bool = True,
) -> DataFrame:
    """Repartition curated counted lines so that each series is in a single partition.

    Shuffling by series and day would scatter the days, each repeating the full series key. Here the lines stay
    clustered and compress well, and grouping by series needs no further shuffle. ``undated``, if present, is part
    of the partition key, so undated lines are co-located by duplicate group rather than by series.

    Set ``crowded`` if a series may be too large for one task. The lines are then salted by source partition
    and pre-aggregated by day, which costs a second shuffle of about the same size.
    """
    keys = [name for name in (*keys, "undated") if name in counted_lines.columns]
    lines = parse_counted_line_dates(counted_lines).select(
        *keys, "booking_day", "line_count", "gross_amount"
    )
    if not crowded:
        return cluster_within_partitions(lines).repartition(num_partitions, *keys)
    salted_df = with_columns(
        cluster_within_partitions(lines), origin="spark_partition_id()"
    ).repartition(num_partitions, *keys, "origin")
    sums = named_columns(line_count="sum(line_count)", gross_amount="sum(gross_amount)")
    return (
        salted_df.groupBy(*keys, "origin", "booking_day")
        .agg(*sums)
        .drop("origin")
        .repartition(num_partitions, *keys)
    )


def parse_counted_line_dates(counted_lines: DataFrame) -> DataFrame:
    """Like ``parse_line_dates``, but for curated counted lines, whose ``booking_day`` is already parsed."""
    return with_columns(
        counted_lines,
        booking_date="booking_day",
        **{key: series_name(key) for key in SERIES_KEYS},
    )


def store_history(counted_lines: DataFrame, pooled: bool = False) -> SpendHistory:
    """Materialize curated counted lines as packed series and undated lines in a single pass.

    See ``pack_series`` for ``pooled``.
    """
    packed_df = _pack_daily_totals(
        _aggregate_totals_and_undated(counted_lines),
        [*SERIES_KEYS, "undated"],
        pooled,
        line_count="sum(line_count)",
    )
    staged_df, metrics = materialize_with_metrics(
        packed_df, latest_date="max(array_max(dates))"
    )
    latest_date_sql = date_literal(metrics["latest_date"])
    series = staged_df.filter("undated IS NULL").selectExpr(
        *SERIES_KEYS,
        "dates",
        "amounts",
        f"{latest_date_sql} AS latest_date",
        f"{month_end(latest_date_sql)} AS cutoff",
    )
    return SpendHistory(
        inherit_size_estimate(_with_recency(series), staged_df),
        _extract_undated_lines(staged_df),
        metrics["latest_date"],
    )


def rollup_series(history: SpendHistory, level: Sequence[str]) -> SpendHistory:
    """Roll up the history to the key columns in ``level``, setting the other keys to ``all``."""
    if not set(level) <= set(SERIES_KEYS):
        raise ValueError(f"a level is made of the columns {', '.join(SERIES_KEYS)}")
    key_exprs = [name if name in level else f"'all' AS {name}" for name in SERIES_KEYS]
    # Exclude constant keys: Spark does not recognise an existing partitioning on them and would shuffle again.
    keys = [name for name in SERIES_KEYS if name in level] or SERIES_KEYS
    daily_df = history.series.selectExpr(
        *key_exprs,
        "1L AS line_count",
        "inline(arrays_zip(dates, amounts)) AS (booking_day, gross_amount)",
    )
    partitioned_df = repartition_by_series(
        daily_df, series_tasks(history.series), keys
    ).withColumnRenamed("booking_day", "booking_date")
    packed_df = pack_series(daily_totals(partitioned_df, keys), keys, pooled=True)
    return replace(
        history,
        series=materialize(
            packed_df.selectExpr(*key_exprs, *packed_df.drop(*keys).columns)
        ),
    )


class DailyChanges(NamedTuple):
    """Incremental changes from a batch of new lines: daily totals, the affected ``months`` and undated lines."""

    daily: DataFrame
    months: list[date]
    undated_lines: DataFrame


def store_changes(counted_lines: DataFrame) -> DailyChanges:
    """Materialize curated counted lines as daily totals (with ``month_end``) and undated lines in a single pass."""
    totals = with_columns(
        _aggregate_totals_and_undated(counted_lines),
        month_end=month_end("booking_date"),
    )
    staged_df, metrics = materialize_with_metrics(
        totals, months="collect_set(month_end)"
    )
    return DailyChanges(
        staged_df.filter("month_end IS NOT NULL").drop("undated"),
        metrics["months"],
        _extract_undated_lines(staged_df),
    )


def shift_month_end(day: date, months: int = 0) -> date:
    """Return the last day of the month ``months`` months after ``day``, clamped to the supported date range."""
    month_index = day.year * 12 + day.month - 1 + months
    year, month = divmod(min(max(month_index, MINYEAR * 12), MAXYEAR * 12 + 11), 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def is_forecastable(min_days: int = MIN_DAYS, stale_months: int = STALE_MONTHS) -> str:
    """Return a SQL predicate for series with enough purchase days and a recent purchase."""
    return f"(no_of_days >= {min_days} AND months_difference < {stale_months})"


def is_sparse_or_stale(
    min_days: int = SPARSE_THRESHOLD_DAYS, stale_months: int = STALE_MONTHS
) -> str:
    """Return a SQL predicate for series that need planner review, including sparse ones that are still forecastable."""
    return f"(no_of_days < {min_days} OR months_difference >= {stale_months})"


def select_forecastable(
    series: DataFrame, min_days: int = MIN_DAYS, stale_months: int = STALE_MONTHS
) -> DataFrame:
    """Filter packed series or profiles to those that are forecastable."""
    return series.filter(is_forecastable(min_days, stale_months))


def select_sparse_or_stale(
    series: DataFrame,
    min_days: int = SPARSE_THRESHOLD_DAYS,
    stale_months: int = STALE_MONTHS,
) -> DataFrame:
    """Filter packed series or profiles to those that are sparse or stale."""
    return series.filter(is_sparse_or_stale(min_days, stale_months))


def distinct_series(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the distinct series keys in ``rows``."""
    return rows.select(*keys).distinct()


def filter_series(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    keep: bool = True,
) -> DataFrame:
    """Keep the rows whose keys appear in ``series`` (semi join), or exclude them with ``keep=False`` (anti join)."""
    return join_null_safe(
        rows, distinct_series(series, keys), keys, "left_semi" if keep else "left_anti"
    )


def _has_skewed_cost_center(staged_df: DataFrame) -> bool:
    """Check a sample of the lines for a cost centre that exceeds the skew thresholds.

    A series belongs to one cost centre of one property, so the raw lines bound its size regardless of the mapping.
    """
    keys_sql = ", ".join(series_name(strip(name)) for name in SERIES_KEYS[:2])
    counts_df = (
        staged_df.sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(expr(f"xxhash64({keys_sql})"))
        .count()
    )
    max_share = counts_df.selectExpr("coalesce(max(count) / sum(count), 0)").first()[0]
    return (
        max_share > _SKEW_MIN_SHARE
        or max_share * estimate_decoded_bytes(staged_df) > _SKEW_MIN_BYTES
    )


def _mark_undated(counted_lines: DataFrame) -> DataFrame:
    """Add ``undated`` if it is missing: a struct of the whole line when its date is unparseable, otherwise null."""
    if "undated" in counted_lines.columns:
        return counted_lines
    fields = {
        name: name for name in counted_lines.drop("booking_day", "line_count").columns
    }
    fields["gross_amount"] = f"CAST(gross_amount AS {LINE_AMOUNT_TYPE}) AS gross_amount"
    return with_columns(
        counted_lines,
        undated=f"IF(booking_day IS NULL, struct({', '.join(fields.values())}), NULL)",
    )


def _aggregate_totals_and_undated(counted_lines: DataFrame) -> DataFrame:
    """Return daily totals, plus one row per distinct undated line with the whole line in ``undated``."""
    grouped = parse_counted_line_dates(_mark_undated(counted_lines)).groupBy(
        *SERIES_KEYS, "booking_date", "undated"
    )
    return grouped.agg(
        *named_columns(line_count="sum(line_count)", gross_amount=total("gross_amount"))
    )


def _extract_undated_lines(totals: DataFrame) -> DataFrame:
    return totals.filter("undated IS NOT NULL").selectExpr(
        "undated.*", "line_count AS copies"
    )


def _pack_daily_totals(
    daily: DataFrame,
    keys: Sequence[str],
    pooled: bool,
    carry: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    # Unless already partitioned by series, a series' days are spread across all partitions, so map-side aggregation would
    # save nothing. Spark uses sort-based aggregation here, and a leading hash resolves most comparisons without the keys.
    partitioned_df = daily if pooled else daily.repartition(*keys)
    grouped = partitioned_df.groupBy(
        expr(f"xxhash64({quote_identifiers(keys)})"), *keys, *carry
    )
    packed_df = grouped.agg(
        *named_columns(
            days="sort_array(collect_list(struct(booking_date, gross_amount)))",
            **measures,
        )
    )
    return packed_df.selectExpr(
        *keys,
        "days.booking_date AS dates",
        "days.gross_amount AS amounts",
        *carry,
        *measures,
    )


def _with_recency(series: DataFrame) -> DataFrame:
    months_since_purchase = month_difference("latest_date", "element_at(dates, -1)")
    return with_columns(
        series, no_of_days="size(dates)", months_difference=months_since_purchase
    )
