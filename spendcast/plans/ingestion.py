"""Ingestion jobs that transform raw purchase lines into the curated dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.cleaning import (
    clean_lines,
    correct_values,
    filter_by_value,
    add_validation_errors,
)
from spendcast.operators.curation import (
    get_active_mappings,
    get_approved_ids,
    get_approved_mappings,
    map_items,
    mark_approved,
)
from spendcast.operators.joins import fits_broadcast, union_results
from spendcast.plans.inputs import Purchases, get_purchase_paths
from spendcast.schema import (
    APPROVED_CATEGORIES,
    CURATED_DDL,
    HISTORY_EXPORT,
    ITEM_MAPPING,
    LINE_COLUMNS,
    NAME_FIXES,
    PURCHASE_LINES,
)
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.listing import FileListing
from spendcast.sources.sinks import (
    read_written_csv,
    write_csv,
    write_rejected,
    write_table,
)
from spendcast.sources.staging import resolve_output_dir, materialize
from spendcast.sources.tables import load_table


def run_ingestion(
    spark: SparkSession,
    lines_path: str,
    mapping_path: str,
    categories_path: str,
    output_dir: str,
) -> str:
    """Curate Parquet or CSV inputs, write them as CSV to the ``curated`` directory, and return its path.

    Files skipped in the input directories are listed in ``unread_files`` with the reason.
    """
    purchases = Purchases.read(spark, lines_path, mapping_path, categories_path)
    curated_path = write_csv(purchases.curated(), f"{output_dir}/curated")
    dfs_by_path = {
        lines_path: purchases.lines,
        mapping_path: purchases.mapping,
        categories_path: purchases.categories,
    }
    _report_unread_files(spark, dfs_by_path, f"{output_dir}/unread_files")
    return curated_path


def _report_unread_files(
    spark: SparkSession, dfs_by_path: dict[str, DataFrame], report_path: str
) -> None:
    unread_dfs = list(
        filter(
            None,
            (
                FileListing(spark, path).passed_over(df)
                for path, df in dfs_by_path.items()
            ),
        )
    )
    # Overwrite an existing report even if no files were skipped, so that stale entries are cleared.
    if unread_dfs or HadoopPath(spark, report_path).exists():
        empty_df = spark.createDataFrame(
            [], "file_path STRING, modified_at TIMESTAMP_NTZ, reason STRING"
        )
        write_rejected(
            union_results(unread_dfs or [empty_df]), report_path, "unread input files"
        )


def curate_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean purchase lines, map them to standard items and filter to the approved categories.

    Writes ``curated`` as CSV and returns the written data. Lines are not deduplicated. An item name with two
    approved mappings fans out to two rows per line, and unmapped lines are dropped; ``reconcile_spend``
    accounts for both effects.
    """
    resolved_dir = resolve_output_dir(spark, output_dir, "curate_purchases")
    curated_path = run_ingestion(
        spark, *get_purchase_paths(spark, data_dir), resolved_dir
    )
    return read_written_csv(spark, curated_path, CURATED_DDL)


def read_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full purchase history from ``history_export``, a single Latin-1 CSV file of any size.

    The read is split across tasks even though fields contain quoted newlines and unescaped quotes (inch marks).
    Text is returned unmodified, and missing-value markers become null.
    """
    return load_table(spark, data_dir, HISTORY_EXPORT).select(*LINE_COLUMNS)


def active_item_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct active item mappings, flagging those in an approved category."""
    mappings_df = get_active_mappings(load_table(spark, data_dir, ITEM_MAPPING))
    return mark_approved(
        mappings_df, get_approved_ids(load_table(spark, data_dir, APPROVED_CATEGORIES))
    ).selectExpr(
        "item_name",
        "item_name_standard",
        "category_standard",
        "category_id_standard",
        "approved",
    )


def correct_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all purchase lines and replace known misspellings of item names, so that they can be mapped."""
    lines_df = load_table(spark, data_dir, PURCHASE_LINES).selectExpr(*LINE_COLUMNS)
    return correct_values(
        clean_lines(lines_df), load_table(spark, data_dir, NAME_FIXES)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines with a missing or unparseable date, a missing amount or a missing name.

    Writes every line unchanged to ``lines/verdict=quarantined`` or ``lines/verdict=accepted`` in a single pass,
    so the two partitions always add up to the input. Returns the quarantined lines with their validation errors.
    """
    validated_df = add_validation_errors(
        load_table(spark, data_dir, PURCHASE_LINES)
    ).selectExpr("*", "IF(faults = '', 'accepted', 'quarantined') AS verdict")
    resolved_dir = resolve_output_dir(spark, output_dir, "quarantine_bad_lines")
    written_df = write_table(
        validated_df, f"{resolved_dir}/lines", partition_by="verdict"
    )
    return written_df.filter("verdict = 'quarantined'").selectExpr(
        *LINE_COLUMNS, "faults"
    )


def lookup_item_lines(
    spark: SparkSession, data_dir: str, item: str = "rice long grain"
) -> DataFrame:
    """Return all curated lines for one standard item, across properties and raw item names."""
    purchases = Purchases.in_folder(spark, data_dir)
    mappings_df = filter_by_value(
        get_approved_mappings(purchases.mapping, purchases.categories),
        "item_name_standard",
        item,
    )
    if not fits_broadcast(mappings_df):
        # Spark's size estimate ignores the filter. Materializing the mappings exposes their actual size,
        # which allows a broadcast join and avoids shuffling the lines.
        mappings_df = materialize(mappings_df)
    return map_items(
        clean_lines(purchases.lines.selectExpr(*LINE_COLUMNS)), mappings_df
    )
