"""The three raw purchasing tables used as input by most jobs."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.dates import parse_date
from spendcast.functions.series_ids import series_key
from spendcast.functions.sql import date_literal, literal
from spendcast.functions.text import normalize_name, strip
from spendcast.operators import series
from spendcast.operators.curation import ingest
from spendcast.operators.joins import fits_broadcast
from spendcast.schema import (
    APPROVED_CATEGORIES,
    ITEM_MAPPING,
    LINE_COLUMNS,
    NAME_FIXES,
    PURCHASE_LINES,
)
from spendcast.sources.staging import materialize
from spendcast.sources.tables import load_table, find_table_path, read_table

_TABLES = (PURCHASE_LINES, ITEM_MAPPING, APPROVED_CATEGORIES)


@dataclass(frozen=True)
class Purchases:
    """The raw purchase lines, item mapping and approved categories.

    If ``fixes`` is set, known misspellings are corrected before mapping. ``date_formats`` overrides the default
    booking date formats with Spark date patterns, such as ``d/M/yyyy``.
    """

    lines: DataFrame
    mapping: DataFrame
    categories: DataFrame
    fixes: DataFrame | None = None
    date_formats: Sequence[str] = ()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        lines_path: str,
        mapping_path: str,
        categories_path: str,
        **options,
    ) -> Purchases:
        """Read each table from its own path. ``options`` sets the remaining fields."""
        paths = (lines_path, mapping_path, categories_path)
        return cls(
            *(read_table(spark, path, table) for path, table in zip(paths, _TABLES)),
            **options,
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        fix_names: bool = False,
        date_formats: Sequence[str] = (),
    ) -> Purchases:
        """Read the tables from ``data_dir``, including ``name_fixes`` if ``fix_names`` is set."""
        fixes_df = load_table(spark, data_dir, NAME_FIXES) if fix_names else None
        return cls.read(
            spark,
            *get_purchase_paths(spark, data_dir),
            fixes=fixes_df,
            date_formats=date_formats,
        )

    def curated(self) -> DataFrame:
        """Return the cleaned lines mapped to standard items and filtered to approved categories."""
        return ingest(
            self.lines.selectExpr(*LINE_COLUMNS),
            self.mapping,
            self.categories,
            self.fixes,
        )

    def counted(self, details: bool = True) -> DataFrame:
        """Return curated counted lines, for jobs that need only totals and, with ``details``, the undated lines.

        Lookup tables too large to broadcast require a shuffle join, for which lines with the same names are
        batched together. The lines are scanned once in either case.
        """
        columns = (
            name
            for name in LINE_COLUMNS
            if details or name not in series.DETAIL_COLUMNS
        )
        lines_df = series.to_counted_lines(
            self.lines.select(*columns), self.date_formats
        )
        curate = functools.partial(
            ingest, mapping=self.mapping, categories=self.categories, fixes=self.fixes
        )
        return (
            series.curate_and_repartition(lines_df, curate)
            if self._shuffles_lines()
            else curate(lines_df)
        )

    def bearing_on(self, unique_id: str) -> Purchases:
        """Reduce the shuffle by dropping lines that can neither match ``unique_id`` nor affect the latest date.

        The last purchase for this ID is itself a curated line, so only later lines can change the latest date.
        """
        if not self._shuffles_lines():
            return self
        id_prefix = series_key([strip("property_name"), strip("cost_center_name")])
        id_suffix = series_key(
            [strip("category_standard"), normalize_name("item_name_standard")]
        )
        matches_prefix = f"startswith({literal(unique_id)}, {id_prefix})"
        mapping_df = materialize(
            self.mapping.filter(f"endswith({literal(unique_id)}, {id_suffix})")
        )
        daily_df = replace(
            self, lines=self.lines.filter(matches_prefix), mapping=mapping_df
        ).daily()
        last_purchase_date = date_literal(
            daily_df.selectExpr("max(booking_date)").first()[0]
        )
        is_after_last_purchase = f"{parse_date(strip('booking_date'), self.date_formats)} > {last_purchase_date}"
        return replace(
            self,
            lines=self.lines.filter(f"{matches_prefix} OR {is_after_last_purchase}"),
        )

    def dated(self) -> DataFrame:
        """Return the curated lines with ``booking_date`` parsed as a date, or null if it is unparseable."""
        return series.parse_line_dates(self.curated(), self.date_formats)

    def daily(self) -> DataFrame:
        """Return the total spend per series and day."""
        return series.daily_totals(
            series.parse_counted_line_dates(self.counted(details=False))
        )

    def packed(self) -> DataFrame:
        """Return all series, packed into one row each."""
        return series.pack_series(self.daily(), pooled=self._shuffles_lines())

    def selected(self) -> DataFrame:
        """Return the packed series that meet the forecast selection criteria."""
        return series.select_forecastable(self.packed())

    def stored_history(self) -> series.SpendHistory:
        """Eagerly compute and materialize all series, for jobs that read them more than once."""
        return series.store_history(self.counted(), pooled=self._shuffles_lines())

    def _shuffles_lines(self) -> bool:
        return not all(
            fits_broadcast(lookup_df)
            for lookup_df in (self.mapping, self.fixes)
            if lookup_df is not None
        )


def get_purchase_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the paths of the purchase lines, item mapping and approved categories in ``data_dir``."""
    return [find_table_path(spark, data_dir, table) for table in _TABLES]
