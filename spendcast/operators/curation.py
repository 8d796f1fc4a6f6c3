"""Map raw item names to standard items in approved categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendcast.functions.sql import named_columns, with_columns
from spendcast.functions.text import normalize_name
from spendcast.operators.cleaning import (
    IS_ACTIVE,
    LINE_SALT_COLUMNS,
    clean_categories,
    clean_lines,
    clean_mapping,
    correct_values,
)
from spendcast.operators.joins import bloom_prefilter, fits_broadcast, join_lookup
from spendcast.schema import STANDARD_COLUMNS
from spendcast.sources.sizes import inherit_size_estimate
from spendcast.sources.staging import materialize


def filter_active_mappings(cleaned_mapping: DataFrame) -> DataFrame:
    """Return the distinct active mappings. A name with several different mappings keeps all of them."""
    return (
        cleaned_mapping.filter(IS_ACTIVE)
        .selectExpr("item_name", *STANDARD_COLUMNS)
        .distinct()
    )


def get_active_mappings(mapping: DataFrame) -> DataFrame:
    """Clean a raw mapping table and return its active mappings."""
    return filter_active_mappings(clean_mapping(mapping))


def get_approved_ids(categories: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of a raw category list as ``category_id_standard``."""
    category_ids = clean_categories(categories).filter("category_id IS NOT NULL")
    return inherit_size_estimate(
        category_ids.selectExpr("category_id AS category_id_standard").distinct(),
        categories,
    )


def filter_categories(mappings: DataFrame, category_ids: DataFrame) -> DataFrame:
    """Keep the mappings whose standard category id is in ``category_ids``."""
    return join_lookup(
        mappings, category_ids, "category_id_standard", ["item_name"], "left_semi"
    )


def mark_approved(mappings: DataFrame, approved_ids: DataFrame) -> DataFrame:
    """Add an ``approved`` flag indicating whether the mapping's standard category id is in ``approved_ids``."""
    approval_lookup = inherit_size_estimate(
        with_columns(approved_ids, approved="true"), approved_ids
    )
    return join_lookup(
        mappings, approval_lookup, "category_id_standard", ["item_name"], "left"
    ).fillna(False, "approved")


def get_approved_mappings(mapping: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the active mappings whose category is approved.

    Filtering the mapping rather than the mapped lines means the large table is joined only once.
    """
    return inherit_size_estimate(
        filter_categories(get_active_mappings(mapping), get_approved_ids(categories)),
        mapping,
    )


def map_items(
    cleaned_lines: DataFrame,
    mappings: DataFrame,
    like: DataFrame | None = None,
    spread_by: Sequence[str] = LINE_SALT_COLUMNS,
) -> DataFrame:
    """Inner join lines to mappings on item name, dropping unmapped lines and emitting one row per match.

    See ``join_lookup`` for ``like`` and ``spread_by``.
    """
    candidates = bloom_prefilter(cleaned_lines, mappings, "item_name")
    sample_source = cleaned_lines if like is None else like
    return join_lookup(
        candidates, mappings, "item_name", spread_by, like=sample_source, many=True
    )


def ingest(
    lines: DataFrame,
    mapping: DataFrame,
    categories: DataFrame,
    fixes: DataFrame | None = None,
    spread_by: Sequence[str] = LINE_SALT_COLUMNS,
) -> DataFrame:
    """Clean raw lines, correct misspellings if ``fixes`` is given, and join to the approved mappings."""
    cleaned_lines = clean_lines(lines)
    mappings = get_approved_mappings(mapping, categories)
    if not fits_broadcast(mappings):
        # A shuffle join scans the lookup several times, first to find the mapped names and the hot keys.
        mappings = materialize(mappings)
    if fixes is None:
        return map_items(cleaned_lines, mappings, spread_by=spread_by)
    if fits_broadcast(fixes):
        return map_items(
            correct_values(cleaned_lines, fixes).drop("corrected"),
            mappings,
            spread_by=spread_by,
        )
    mapped_lines = map_items(
        cleaned_lines,
        _expand_mappings_with_misspellings(mappings, fixes),
        spread_by=spread_by,
    )
    return with_columns(
        mapped_lines, item_name="coalesce(_corrected_name, item_name)"
    ).drop("_corrected_name")


def count_mappings_by_name(mapping: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the active and approved mappings per item name, including names with only inactive mappings."""
    flagged_mappings = mark_approved(
        clean_mapping(mapping).distinct(), get_approved_ids(categories)
    )
    return flagged_mappings.groupBy("item_name").agg(
        *named_columns(
            mapping_count=f"count_if({IS_ACTIVE})",
            approved_count=f"count_if({IS_ACTIVE} AND approved)",
        )
    )


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions by item name, replacing each revised name's rows with those from its latest file.

    Both DataFrames hold cleaned mapping rows with ``file_path`` and ``modified_at``, which are null for rows
    that were never revised. Previously applied revisions are compared again, so merge order does not matter.
    """
    combined = current.unionByName(revisions)
    latest_files = (
        combined.filter("file_path IS NOT NULL")
        .groupBy("item_name")
        .agg(*named_columns(winner="max(struct(modified_at, file_path))"))
    )
    return (
        join_lookup(
            combined,
            latest_files,
            "item_name",
            ["file_path", "item_name_standard"],
            "left",
        )
        .filter("winner IS NULL OR winner = struct(modified_at, file_path)")
        .drop("winner")
        .distinct()
    )


def _expand_mappings_with_misspellings(
    mappings: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Key the mappings by every ``item_name`` that resolves to them, setting ``_corrected_name`` for misspellings.

    Only a mapped name or a known misspelling can resolve to a mapping. Correcting each of these once up front
    lets the lines be corrected and mapped in a single shuffle.
    """
    names = (
        mappings.select("item_name")
        .union(fixes.selectExpr(normalize_name("wrong_name")))
        .distinct()
    )
    spellings = materialize(
        correct_values(
            with_columns(materialize(names), spelling="item_name"),
            fixes,
            spread_by=["spelling"],
        )
    )
    return materialize(
        join_lookup(
            spellings, mappings, "item_name", ["spelling"], many=True
        ).selectExpr(
            "spelling AS item_name",
            "IF(corrected, item_name, NULL) AS _corrected_name",
            *STANDARD_COLUMNS,
        )
    )
