"""SQL expressions and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendcast.functions.sql import identifier, literal, named_columns

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"
TEXT_OR_EMPTY = "coalesce(text, '')"


def extract_words(text_expr: str) -> str:
    """Return a SQL expression for the array of whitespace-separated words in ``text_expr``."""
    return f"regexp_extract_all({text_expr}, {literal(WORD_PATTERN)}, 0)"


def nest_original_columns(rows: DataFrame, /, **temp_columns: str) -> DataFrame:
    """Nest all input columns in an ``original`` struct to avoid name collisions, and add ``temp_columns``."""
    return rows.select(*named_columns(original="struct(*)", **temp_columns))


def restore_original_columns(rows: DataFrame, /, **result_columns: str) -> DataFrame:
    """Flatten the ``original`` struct and append ``result_columns``, replacing columns of the same name."""
    passthrough_columns = [
        name
        for name in rows.schema["original"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(f"original.{identifier(name)}" for name in passthrough_columns),
        *named_columns(**result_columns),
    )
