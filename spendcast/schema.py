"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

# Composite key that identifies a spend series.
SERIES_KEYS = (
    "property_name",
    "cost_center_name",
    "category_standard",
    "item_name_standard",
)
SERIES_KEYS_DDL = ", ".join(f"{name} STRING" for name in SERIES_KEYS)

LINE_AMOUNT_TYPE = "DECIMAL(18,2)"
TOTAL_AMOUNT_TYPE = "DECIMAL(38,2)"


class InputError(ValueError):
    """Raised when an input is missing, is truncated or lacks a required column."""


@dataclass(frozen=True)
class TableSpec:
    """Schema of an input table, with the options for reading it from CSV or a workbook."""

    name: str
    types: Mapping[str, str]
    csv_headers: Mapping[str, str] = field(default_factory=dict)
    csv_encoding: str = "UTF-8"
    optional: tuple[str, ...] = ()
    sheet: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that every input file must have."""
        return tuple(column for column in self.types if column not in self.optional)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    def header(self, column: str) -> str:
        """Return the CSV header name for ``column``."""
        return self.csv_headers.get(column, column)


PURCHASE_LINES = TableSpec(
    "purchase_lines",
    types={
        "booking_date": "STRING",
        "gross_amount": LINE_AMOUNT_TYPE,
        "category": "STRING",
        "category_id": "STRING",
        "property_name": "STRING",
        "item_name": "STRING",
        "stand_name": "STRING",
        "cost_center_name": "STRING",
        "cost_center": "STRING",
        "exported_at": "TIMESTAMP_NTZ",
    },
    # Header names as exported by the purchasing system.
    csv_headers={
        "booking_date": "Booking Date",
        "gross_amount": "Gross Amount",
        "category": "Category",
        "category_id": "CategoryID",
        "property_name": "Property name",
        "item_name": "Item name",
        "stand_name": "stand_name",
        "cost_center_name": "Cost Center Name",
        "cost_center": "Cost center",
    },
    csv_encoding="ISO-8859-1",
    optional=("exported_at",),
)

# Full export of the purchase line history, with the same headers.
HISTORY_EXPORT = replace(PURCHASE_LINES, name="history_export")

ITEM_MAPPING = TableSpec(
    "item_mapping",
    types={
        "item_name": "STRING",
        "item_name_standard": "STRING",
        "category_standard": "STRING",
        "remove_flag": "STRING",
        "category_id_standard": "STRING",
    },
    # Header names in the manually maintained mapping sheet.
    csv_headers={
        "item_name": "Item_Name",
        "item_name_standard": "Item_Name_Standard",
        "category_standard": "Category_Standard",
        "remove_flag": "Remove_flag",
        "category_id_standard": "CategoryID_Standard",
    },
    csv_encoding="ISO-8859-1",
)

APPROVED_CATEGORIES = TableSpec(
    "approved_categories",
    types={"category": "STRING", "category_id": "STRING"},
    csv_headers={"category": "Category", "category_id": "CategoryID"},
    sheet="category",
)

NAME_FIXES = TableSpec(
    "name_fixes", types={"wrong_name": "STRING", "right_name": "STRING"}
)

MODEL_ROUTES = TableSpec(
    "model_routes", types={"unique_id": "STRING", "model_name": "STRING"}
)

# Feature and target columns of the exam dataset, in feature order.
EXAM_NUMERIC_COLUMNS = ("writing_score", "reading_score")
EXAM_CATEGORICAL_COLUMNS = (
    "gender",
    "race_ethnicity",
    "parental_level_of_education",
    "lunch",
    "test_preparation_course",
)
EXAM_TARGET = "math_score"

# Categorical feature columns of a curated line, in feature order.
PURCHASE_CATEGORICAL_COLUMNS = (*SERIES_KEYS, "item_name")


def build_feature_table_spec(
    name: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    target: str | None,
) -> TableSpec:
    """Build the spec of a feature table, including the target column if one is given."""
    types = {
        "row_id": "BIGINT",
        **dict.fromkeys(numeric_columns, "DOUBLE"),
        **dict.fromkeys(categorical_columns, "STRING"),
    }
    return TableSpec(
        name, {**types, target: "DOUBLE"} if target else types, optional=("row_id",)
    )


EXAM_TRAIN = build_feature_table_spec(
    "exam_train", EXAM_NUMERIC_COLUMNS, EXAM_CATEGORICAL_COLUMNS, EXAM_TARGET
)
EXAM_TEST = build_feature_table_spec(
    "exam_test", EXAM_NUMERIC_COLUMNS, EXAM_CATEGORICAL_COLUMNS, EXAM_TARGET
)

# Binary file tables, with one row per delivered file.
_FILE_COLUMN_TYPES = {
    "file_path": "STRING",
    "modified_at": "TIMESTAMP_NTZ",
    "content": "BINARY",
}
PURCHASE_FILES = TableSpec("purchase_files", _FILE_COLUMN_TYPES)
MAPPING_FILES = TableSpec("mapping_files", _FILE_COLUMN_TYPES)
CATEGORY_WORKBOOKS = TableSpec("category_workbooks", _FILE_COLUMN_TYPES)
EXAM_FILES = TableSpec("exam_files", _FILE_COLUMN_TYPES)

LINE_COLUMNS = PURCHASE_LINES.required
MAPPING_COLUMNS = ITEM_MAPPING.required
STANDARD_COLUMNS = ("category_standard", "item_name_standard", "category_id_standard")
CURATED_COLUMNS = (*LINE_COLUMNS, *STANDARD_COLUMNS)
CURATED_DDL = ", ".join(
    f"{name} {PURCHASE_LINES.types.get(name, 'STRING')}" for name in CURATED_COLUMNS
)
