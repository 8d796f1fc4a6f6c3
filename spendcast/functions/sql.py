"""Quoting and escaping of identifiers and literals in SQL strings."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that could terminate a literal, start an escape or a ${variable}, or be invisible in a query plan.
_UNSAFE_CHAR_PATTERN = re.compile(r"['\\$]|[^ -~]")


def identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(identifier, names))


def literal(value: str | int | float | date | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if isinstance(value, int):
        return str(value)
    return (
        "'"
        + _UNSAFE_CHAR_PATTERN.sub(lambda match: f"\\U{ord(match.group()):08X}", value)
        + "'"
    )


def date_literal(value: date | None) -> str:
    """Format a nullable date as a SQL expression of type DATE."""
    return f"CAST({literal(value)} AS DATE)"


def literals(values: Iterable[str | int | float | date | None]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name="SQL expression"``. All expressions resolve against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def over_clause(partition_keys: Iterable[str], order_by: str, frame: str = "") -> str:
    """Build a window clause partitioned by ``partition_keys`` and ordered by ``order_by``."""
    return f"OVER (PARTITION BY {quote_identifiers(partition_keys)} ORDER BY {order_by} {frame})"
