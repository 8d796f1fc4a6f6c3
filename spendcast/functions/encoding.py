"""Imputation, scaling and encoding expressions that turn a column into features using its training statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from spendcast.functions.amounts import finite_or_null
from spendcast.functions.sql import literal


class Indicator(NamedTuple):
    """Position and scale of a row's active feature among the ``width`` one-hot features of a categorical column.

    The indicator is divided by the scale but not centred, so the inactive features stay zero.
    """

    position: str
    scale: str
    width: int


def impute_median(value: str, median: float) -> str:
    """Replace a null, NaN or infinite value with the training median."""
    return f"coalesce({finite_or_null(value)}, {literal(median)})"


def impute_most_frequent(category: str, mode: str) -> str:
    """Replace a null category with the most frequent training category."""
    return f"coalesce(string({category}), {literal(mode)})"


def standardize(value: str, center: float, scale: float) -> str:
    """Centre and scale a numeric value."""
    return f"({value} - {literal(center)}) / {literal(scale)}"


def indicator_scale(frequency: str) -> str:
    """Return the standard deviation of an indicator with this relative frequency, or 1 if it is constant."""
    return f"coalesce(nullif(sqrt({frequency} * (1 - {frequency})), 0), 1)"


def one_hot_encode(index: str, width: int, scale: str = "1D") -> str:
    """Build an array of length ``width`` with ``1 / scale`` at ``index`` and zeros elsewhere."""
    return f"concat(array_repeat(0D, {index}), array(1 / {scale}), array_repeat(0D, {width - 1} - ({index})))"


def dense_features(numbers: Sequence[str], indicators: Sequence[Indicator]) -> str:
    """Assemble a dense array of the numeric features followed by each categorical column's one-hot block."""
    blocks = [f"CAST(array({', '.join(numbers)}) AS ARRAY<DOUBLE>)"]
    offset = len(numbers)
    for position, scale, width in indicators:
        blocks.append(one_hot_encode(f"{position} - {offset}", width, scale))
        offset += width
    return f"concat({', '.join(blocks)})"


def sparse_features(numbers: Sequence[str], indicators: Sequence[Indicator]) -> str:
    """Assemble the features as a struct of ``size``, ``indices`` and ``values``, omitting inactive indicators."""
    indices = [
        *map(str, range(len(numbers))),
        *(indicator.position for indicator in indicators),
    ]
    values = [*numbers, *(f"1 / {indicator.scale}" for indicator in indicators)]
    return _sparse_vector(
        str(len(numbers) + sum(indicator.width for indicator in indicators)),
        f"CAST(array({', '.join(indices)}) AS ARRAY<INT>)",
        f"CAST(array({', '.join(values)}) AS ARRAY<DOUBLE>)",
    )


def append_sparse(features: str, value: str) -> str:
    """Append one value to a sparse feature vector."""
    size = f"{features}.size"
    indices = f"array_append({features}.indices, {size})"
    values = f"array_append({features}.values, {value})"
    return _sparse_vector(f"{size} + 1", indices, values)


def _sparse_vector(size: str, indices: str, values: str) -> str:
    return f"named_struct('size', {size}, 'indices', {indices}, 'values', {values})"
