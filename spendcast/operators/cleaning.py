"""Row-level cleaning of purchase lines and manually maintained reference tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from spendcast.functions.dates import parse_date
from spendcast.functions.sql import identifier, literal, named_columns
from spendcast.functions.text import id_as_string, is_blank, normalize_name, strip
from spendcast.operators.joins import join_lookup
from spendcast.sources.sizes import inherit_size_estimate

ACTIVE_FLAG = "0"
IS_ACTIVE = f"remove_flag = {literal(ACTIVE_FLAG)}"

# These columns vary between lines with the same item name, so salting on them spreads a hot key across tasks.
LINE_SALT_COLUMNS = ("booking_date", "gross_amount", "property_name")


def select_and_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select the columns given by the keys of ``names`` and rename them to the corresponding values."""
    return df.selectExpr(
        *(f"{identifier(old)} AS {identifier(new)}" for old, new in names.items())
    )


def strip_strings(
    df: DataFrame,
    lower: Collection[str] = (),
    ids: Collection[str] = (),
    exclude: Collection[str] = ("file_path",),
) -> DataFrame:
    """Trim string columns not in ``exclude``, lowercase ``lower`` columns, and drop a trailing ``.0`` from ``ids``."""

    def build_clean_expr(name: str, dtype: str) -> str:
        column = identifier(name)
        if name in ids:
            return f"{id_as_string(column)} AS {column}"
        if dtype != "string" or name in exclude:
            return column
        return (
            f"{normalize_name(column) if name in lower else strip(column)} AS {column}"
        )

    return df.selectExpr(*(build_clean_expr(name, dtype) for name, dtype in df.dtypes))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim the string columns of purchase lines and lowercase the item name."""
    return strip_strings(lines, lower=["item_name"])


def clean_mapping(mapping: DataFrame) -> DataFrame:
    """Trim the mapping's string columns, lowercase both item names, and convert the flag and id to strings."""
    return strip_strings(
        mapping,
        lower=["item_name", "item_name_standard"],
        ids=["remove_flag", "category_id_standard"],
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    """Trim the category list's string columns and convert its ids to strings."""
    return strip_strings(categories, ids=["category_id"])


def get_unambiguous_fixes(fixes: DataFrame) -> DataFrame:
    """Return the cleaned misspellings that have exactly one correction, excluding self-mappings."""
    pairs = strip_strings(fixes, lower=["wrong_name", "right_name"]).filter(
        "wrong_name <> '' AND right_name <> ''"
    )
    return (
        pairs.groupBy("wrong_name")
        .agg(*named_columns(right_name="min(right_name)", other_name="max(right_name)"))
        .filter("right_name = other_name AND right_name <> wrong_name")
        .drop("other_name")
    )


def correct_values(
    cleaned_lines: DataFrame,
    fixes: DataFrame,
    column: str = "item_name",
    spread_by: Sequence[str] = LINE_SALT_COLUMNS,
) -> DataFrame:
    """Replace exact matches of known misspellings and flag those lines as ``corrected``. Fixes are not chained."""
    lookup = select_and_rename(
        get_unambiguous_fixes(fixes),
        {"wrong_name": column, "right_name": "_right_name"},
    )
    corrected_expr = (
        f"coalesce(_right_name, {identifier(column)}) AS {identifier(column)}"
    )
    return join_lookup(
        cleaned_lines, inherit_size_estimate(lookup, fixes), column, spread_by, "left"
    ).selectExpr(
        *(
            corrected_expr if name == column else identifier(name)
            for name in cleaned_lines.columns
        ),
        "_right_name IS NOT NULL AS corrected",
    )


def add_validation_errors(lines: DataFrame) -> DataFrame:
    """Add ``faults``: the comma-separated validation errors of each raw line, or an empty string if it is valid."""
    checks = {
        "no_date": is_blank("_date_text"),
        "bad_date": f"_date_text <> '' AND {parse_date('_date_text')} IS NULL",
        "no_amount": "gross_amount IS NULL",
        "no_item": is_blank(strip("item_name")),
        "no_property": is_blank(strip("property_name")),
        "no_cost_center": is_blank(strip("cost_center_name")),
    }
    error_exprs = ", ".join(
        f"IF({condition}, '{error_code}', NULL)"
        for error_code, condition in checks.items()
    )
    return lines.selectExpr("*", f"{strip('booking_date')} AS _date_text").selectExpr(
        "* EXCEPT (_date_text)", f"concat_ws(',', {error_exprs}) AS faults"
    )


def filter_by_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Return the rows where ``column`` exactly equals ``value``."""
    return df.filter(f"{identifier(column)} = {literal(value)}")
