"""Monetary and numeric expressions. Amounts stay decimal so that totals do not depend on row order."""

from __future__ import annotations

from spendcast.schema import TOTAL_AMOUNT_TYPE


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all reported totals."""
    return f"CAST({amount} AS {TOTAL_AMOUNT_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Sum amounts across rows, optionally filtered by ``where``; 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def array_sum(amounts: str) -> str:
    """Sum an array of amounts; 0 if it is empty."""
    return f"aggregate({amounts}, {cast_money('0')}, (sum, amount) -> {cast_money('sum + amount')})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return f"IF({denominator} > 0, CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE), NULL)"


def clip_at_zero(value: str) -> str:
    """Replace a negative, NaN or null prediction with 0."""
    return f"greatest(nanvl({value}, 0D), 0D)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return (
        f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), CAST({value} AS DOUBLE), NULL)"
    )
