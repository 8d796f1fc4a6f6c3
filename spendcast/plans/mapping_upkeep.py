"""Maintenance of the manually curated item mapping: find gaps and conflicts, suggest entries, apply revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.concurrency import run_concurrently
from spendcast.functions.amounts import cast_money, total
from spendcast.functions.dates import parse_date
from spendcast.functions.series_ids import series_name
from spendcast.functions.sql import named_columns
from spendcast.functions.text import has_mojibake, normalize_name, repair_mojibake
from spendcast.operators.cleaning import IS_ACTIVE, clean_lines, clean_mapping
from spendcast.operators.curation import (
    get_active_mappings,
    apply_revisions,
    get_approved_mappings,
    count_mappings_by_name,
)
from spendcast.operators.edit_distance import find_fuzzy_matches
from spendcast.operators.graphs import find_connected_components, resolve_chains
from spendcast.operators.joins import join_lookup, join_null_safe, union_results
from spendcast.operators.name_classifier import fit_word_votes, predict_labels
from spendcast.operators.word_overlap import MIN_SIMILARITY, find_best_word_match
from spendcast.plans.deliveries import mapping_revisions
from spendcast.plans.inputs import Purchases
from spendcast.schema import (
    ITEM_MAPPING,
    MAPPING_COLUMNS,
    MAPPING_FILES,
    NAME_FIXES,
    PURCHASE_LINES,
    SERIES_KEYS,
)
from spendcast.sources.csv_files import rejected_files
from spendcast.sources.sinks import write_rejected
from spendcast.sources.staging import resolve_output_dir, materialize
from spendcast.sources.stored_table import StoredTable
from spendcast.sources.tables import load_files, load_table

# Hold out one in every N labeled names to evaluate the category classifier.
HOLDOUT_INTERVAL = 5


def _aggregate_by_item_name(lines_df: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``gross_amount`` per normalized item name, normalizing each raw name only once."""
    raw_names_df = lines_df.groupBy("item_name").agg(
        *named_columns(lines="count(*)", amount="sum(gross_amount)")
    )
    return (
        raw_names_df.selectExpr(
            f"{normalize_name('item_name')} AS item_name", "lines", "amount"
        )
        .groupBy("item_name")
        .agg(*named_columns(line_count="sum(lines)", gross_amount=total("amount")))
    )


def _get_known_names(mapping: DataFrame) -> DataFrame:
    """Return the distinct normalized item names in the mapping, active or not, as ``name``."""
    return mapping.selectExpr(f"{normalize_name('item_name')} AS name").distinct()


def _get_unknown_names(lines_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the non-empty purchased item names that have no mapping row, active or not, as ``name``."""
    purchased_df = _aggregate_by_item_name(lines_df).selectExpr(
        "item_name AS name", "line_count"
    )
    return materialize(
        purchased_df.join(_get_known_names(mapping), "name", "left_anti")
    ).filter("name <> ''")


def _get_rename_edges(mapping: DataFrame) -> DataFrame:
    """Return the active mappings as directed edges from a ``source`` name to a ``target`` name."""
    edges_df = (
        clean_mapping(mapping)
        .filter(IS_ACTIVE)
        .selectExpr("item_name AS source", "item_name_standard AS target")
    )
    return edges_df.filter("source IS NOT NULL AND target IS NOT NULL")


def _clean_base_mapping(mapping: DataFrame) -> DataFrame:
    return clean_mapping(mapping).selectExpr(
        "*",
        "CAST(NULL AS STRING) AS file_path",
        "CAST(NULL AS TIMESTAMP_NTZ) AS modified_at",
    )


def apply_mapping_revisions(
    mapping: DataFrame, revision_files_df: DataFrame
) -> DataFrame:
    """Return the cleaned mapping with each revised name's rows replaced by its latest revision."""
    return apply_revisions(
        _clean_base_mapping(mapping), materialize(mapping_revisions(revision_files_df))
    ).select(*MAPPING_COLUMNS)


def unmapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchased item names that ingestion drops because they have no active mapping, with their spend.

    A name is ``withdrawn`` if it has only inactive mapping rows, and ``unknown`` if it has none.
    """
    mapping = clean_mapping(load_table(spark, data_dir, ITEM_MAPPING))
    active_counts_df = mapping.groupBy("item_name").agg(
        *named_columns(mapping_count=f"count_if({IS_ACTIVE})")
    )
    purchased_df = (
        clean_lines(load_table(spark, data_dir, PURCHASE_LINES))
        .groupBy("item_name")
        .agg(
            *named_columns(
                line_count="count(*)",
                gross_amount=total("gross_amount"),
                property_count="count(DISTINCT property_name)",
                last_booking_date=f"max({parse_date('booking_date')})",
            )
        )
    )
    return (
        join_null_safe(purchased_df, active_counts_df, "item_name", "left")
        .filter("coalesce(mapping_count, 0) = 0")
        .selectExpr(
            "item_name",
            "IF(mapping_count IS NULL, 'unknown', 'withdrawn') AS reason",
            *purchased_df.columns[1:],
        )
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item names with multiple active mappings, and the spend that ingestion double-counts as a result."""
    purchases = Purchases.in_folder(spark, data_dir)
    conflicts_df = count_mappings_by_name(
        purchases.mapping, purchases.categories
    ).filter("mapping_count > 1")
    return (
        join_null_safe(
            conflicts_df, _aggregate_by_item_name(purchases.lines), "item_name", "left"
        )
        .fillna(0)
        .selectExpr(
            "*",
            f"{cast_money('gross_amount * greatest(approved_count - 1, 0)')} AS excess_amount",
        )
    )


def suggest_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new spelling fixes for unknown item names within edit distance 2 of a name in the mapping."""
    mapping = load_table(spark, data_dir, ITEM_MAPPING)
    existing_fixes_df = load_table(spark, data_dir, NAME_FIXES).selectExpr(
        f"{normalize_name('wrong_name')} AS name"
    )
    unknown_df, known_df = run_concurrently(
        spark,
        lambda: _get_unknown_names(
            load_table(spark, data_dir, PURCHASE_LINES), mapping
        ),
        lambda: materialize(_get_known_names(mapping)).filter("name <> ''"),
    )
    best_matches_df = (
        find_fuzzy_matches(unknown_df, known_df)
        .groupBy("name")
        .agg(
            *named_columns(
                best="min(struct(distance, known_name))", candidate_count="count(*)"
            )
        )
    )
    return (
        best_matches_df.join(existing_fixes_df.distinct(), "name", "left_anti")
        .join(unknown_df, "name")
        .selectExpr(
            "name AS item_name",
            "best.known_name AS suggested_name",
            "best.distance",
            "candidate_count",
            "line_count",
        )
    )


def suggest_encoding_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown item names that are mojibake (UTF-8 decoded as Latin-1) of names in the mapping.

    Each corrupted accent adds two edits, so ``suggest_name_fixes`` misses names with more than one. The first two
    columns can be appended directly to the name fixes table.
    """
    mojibake_df = load_table(spark, data_dir, PURCHASE_LINES).filter(
        has_mojibake("item_name")
    )
    raw_names_df = mojibake_df.groupBy("item_name").agg(
        *named_columns(lines="count(*)", amount="sum(gross_amount)")
    )
    fixes_df = (
        raw_names_df.selectExpr("*", f"{repair_mojibake('item_name')} AS repaired")
        .groupBy(
            *named_columns(
                wrong_name=normalize_name("item_name"),
                right_name=normalize_name("repaired"),
            )
        )
        .agg(*named_columns(line_count="sum(lines)", gross_amount=total("amount")))
    )
    known_df = _get_known_names(load_table(spark, data_dir, ITEM_MAPPING))
    matched_df = fixes_df.join(known_df.toDF("right_name"), "right_name", "left_semi")
    return matched_df.join(known_df.toDF("wrong_name"), "wrong_name", "left_anti")


def suggest_item_mappings(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Suggest a standard item for each unknown name, using the mapped name with the highest word similarity."""
    mapping = load_table(spark, data_dir, ITEM_MAPPING)
    targets_df = (
        _get_rename_edges(mapping)
        .groupBy(*named_columns(similar_name="source"))
        .agg(*named_columns(item_name_standard="min(target)"))
    )
    unknown_df = _get_unknown_names(
        load_table(spark, data_dir, PURCHASE_LINES), mapping
    )
    matches_df = find_best_word_match(
        unknown_df, targets_df.selectExpr("similar_name AS name"), min_similarity
    )
    return join_lookup(
        materialize(matches_df), targets_df, "similar_name", ["name"]
    ).selectExpr(
        "name AS item_name", "similar_name", "item_name_standard", "similarity"
    )


def predict_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the mapped names and predict a standard category for every unknown name.

    A fifth of the mapped names, chosen by checksum, is held out and returned as ``test`` rows with their
    true category, so accuracy can be measured on every run.
    """
    mapping = load_table(spark, data_dir, ITEM_MAPPING)
    labeled_df = (
        get_active_mappings(mapping)
        .groupBy(*named_columns(name="item_name"))
        .agg(
            *named_columns(
                label="min(category_id_standard)", other="max(category_id_standard)"
            )
        )
        .filter("name <> '' AND label = other")
        .selectExpr(
            "name",
            "label",
            f"IF(crc32(name) % {HOLDOUT_INTERVAL} = 0, 'test', 'train') AS kind",
        )
    )
    unknown_df, labeled_df = run_concurrently(
        spark,
        lambda: _get_unknown_names(
            load_table(spark, data_dir, PURCHASE_LINES), mapping
        ),
        lambda: materialize(labeled_df),
    )
    inference_df = labeled_df.filter("kind = 'test'").unionByName(
        unknown_df.selectExpr(
            "name", "CAST(NULL AS STRING) AS label", "'unknown' AS kind"
        )
    )
    return predict_labels(
        inference_df, fit_word_votes(labeled_df.filter("kind = 'train'"))
    ).selectExpr(
        "name AS item_name",
        "kind",
        "label AS true_category_id",
        "predicted AS predicted_category_id",
        "confidence",
    )


def resolve_mapping_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of renamed standard items to their current name, flagging cycles and ambiguous mappings."""
    return resolve_chains(
        _get_rename_edges(load_table(spark, data_dir, ITEM_MAPPING))
    ).withColumnRenamed("name", "item_name")


def group_linked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group standard items connected by shared raw names or renames, as candidates for merging into one series."""
    edges_df = materialize(_get_rename_edges(load_table(spark, data_dir, ITEM_MAPPING)))
    standard_names_df = edges_df.selectExpr(
        "target AS name", "target AS standard"
    ).distinct()
    members_df = materialize(
        find_connected_components(edges_df)
        .join(standard_names_df, "name", "left")
        .select("root", "standard")
    )
    components_df = members_df.groupBy("root").agg(
        *named_columns(
            group_name="min(standard)",
            standard_count="count(standard)",
            name_count="count(*)",
        )
    )
    return join_lookup(
        members_df.filter("standard IS NOT NULL"), components_df, "root", ["standard"]
    ).selectExpr(
        "standard AS item_name_standard", "group_name", "standard_count", "name_count"
    )


def upsert_item_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the revision files into the stored mapping, keeping the latest revision of each name.

    The first run initializes the table from the cleaned mapping. Each row records its file's modification time,
    so in later runs with the same ``output_dir`` a late-arriving older file cannot overwrite newer rows.
    """
    base_dir = resolve_output_dir(spark, output_dir, "upsert_item_mapping")
    schema = f"{ITEM_MAPPING.ddl}, file_path STRING, modified_at TIMESTAMP_NTZ"
    table = StoredTable(spark, f"{base_dir}/item_mapping", schema)
    if not table.exists:
        table.replace(
            _clean_base_mapping(load_table(spark, data_dir, ITEM_MAPPING)).distinct()
        )
    files_df = load_files(spark, data_dir, MAPPING_FILES)
    run_concurrently(
        spark,
        lambda: table.replace(
            apply_revisions(table.read(), mapping_revisions(files_df))
        ),
        lambda: write_rejected(
            rejected_files(files_df, ITEM_MAPPING),
            f"{base_dir}/rejected_files",
            "mapping files",
        ),
    )
    return table.read().drop("modified_at")


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which series would gain or lose historical spend if the mapping revisions were applied.

    The old and new mappings are combined into one lookup table of how many times a line is counted under each,
    so the lines are read and joined only once.
    """
    purchases = Purchases.in_folder(spark, data_dir)
    revised_mapping_df = apply_mapping_revisions(
        purchases.mapping, load_files(spark, data_dir, MAPPING_FILES)
    )
    mapping_versions_df = union_results(
        get_approved_mappings(mapping, purchases.categories).selectExpr(
            "*", f"{is_new} AS is_new"
        )
        for mapping, is_new in (
            (purchases.mapping, "false"),
            (revised_mapping_df, "true"),
        )
    )
    weights_df = mapping_versions_df.groupBy(
        "item_name", "category_standard", "item_name_standard"
    ).agg(
        *named_columns(old_times="count_if(NOT is_new)", new_times="count_if(is_new)")
    )
    purchased_df = (
        clean_lines(purchases.lines)
        .selectExpr("*", f"{parse_date('booking_date')} IS NOT NULL AS dated")
        .groupBy("property_name", "cost_center_name", "item_name")
        .agg(
            *named_columns(
                lines="count_if(dated)", amount=total("gross_amount", where="dated")
            )
        )
    )
    weights_df, purchased_df = run_concurrently(
        spark, lambda: materialize(weights_df), lambda: materialize(purchased_df)
    )
    agg_exprs = {
        "old_lines": "sum(lines * old_times)",
        "new_lines": "sum(lines * new_times)",
        "old_amount": total("amount * old_times"),
        "new_amount": total("amount * new_times"),
    }
    return (
        join_lookup(
            purchased_df, weights_df, "item_name", ["property_name", "cost_center_name"]
        )
        .groupBy(*named_columns(**{name: series_name(name) for name in SERIES_KEYS}))
        .agg(*named_columns(**agg_exprs))
        .filter("old_lines <> new_lines OR old_amount <> new_amount")
        .selectExpr(
            *SERIES_KEYS,
            "CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'removed' ELSE 'restated' END AS change_kind",
            *agg_exprs,
        )
    )
