"""Estimates of decoded (in-memory) DataFrame size, used to decide whether to broadcast.

On-disk size is a poor proxy: half a megabyte of Parquet can decode to half a gigabyte. Each broadcast
candidate is therefore measured, and the estimate is attached to its DataFrame. Staged tables are measured
during the write, inputs are measured once per file listing state, and subsets inherit their source's size
as an upper bound. Only the remaining cases require an extra scan.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spendcast.functions.sql import identifier
from spendcast.session import get_shuffle_partitions

# Spark's broadcast threshold assumes compressed files, so decoded rows may exceed it by this factor.
_DECOMPRESSION_RATIO = 8
_CELL_BYTES = 8
# The planner reports Long.MaxValue for tables of unknown size.
_UNKNOWN_SIZE_BYTES = 1 << 62

_size_estimators: WeakKeyDictionary[DataFrame, Callable[[], int]] = WeakKeyDictionary()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most decoded bytes that ``spark.sql.autoBroadcastJoinThreshold`` allows; negative if it allows none."""
    return (
        _DECOMPRESSION_RATIO
        * spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size as 8 bytes per cell plus any variable-length content.

    A DataFrame with no attached estimate is measured, unless its on-disk size already rules out a broadcast.
    """
    if df not in _size_estimators:
        size = _get_size_if_over_threshold(df) or _measure_decoded_bytes(df)
        with_size_estimate(df, lambda: size)
    return _size_estimators[df]()


def with_size_estimate(df: DataFrame, estimator: Callable[[], int]) -> DataFrame:
    """Attach a decoded size estimator to the DataFrame. It is evaluated lazily and its result is cached."""
    _size_estimators[df] = functools.cache(estimator)
    return df


def inherit_size_estimate(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Reuse the size estimate of ``source_df`` for a cleaned, filtered or deduplicated subset of it."""
    return with_size_estimate(df, lambda: estimate_decoded_bytes(source_df))


def with_cached_size(df: DataFrame, state: Hashable) -> DataFrame:
    """Return an equivalent DataFrame whose size estimate is cached by ``state``, e.g. a file listing fingerprint."""

    def estimate_size() -> int:
        if size_over_threshold := _get_size_if_over_threshold(df):
            return size_over_threshold
        cache = _get_size_cache(state)
        if not cache:
            cache.append(_measure_decoded_bytes(df))
        return cache[0]

    return with_size_estimate(df.select("*"), estimate_size)


def decoded_bytes_expr(schema: StructType) -> str:
    """Build the SQL aggregate expression used by ``estimate_decoded_bytes``."""
    field_exprs = (
        _variable_bytes_expr(identifier(field.name), field.dataType) for field in schema
    )
    return f"coalesce(sum({' + '.join([f'{_CELL_BYTES * len(schema)}L', *filter(None, field_exprs)])}), 0)"


def get_plan_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a file-based table is its on-disk size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count, at least one per core, for work that adaptive query execution cannot size.

    The count is based on the on-disk size of the source tables, falling back to the session's shuffle
    partition count when that size is unknown.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    num_tasks = (
        input_bytes // bytes_per_task
        if input_bytes < _UNKNOWN_SIZE_BYTES
        else get_shuffle_partitions(spark)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


@functools.lru_cache(maxsize=256)
def _get_size_cache(state: Hashable) -> list[int]:
    return []


def _get_size_if_over_threshold(df: DataFrame) -> int | None:
    estimated_bytes = _DECOMPRESSION_RATIO * max(get_plan_size_bytes(df), 1)
    return (
        estimated_bytes
        if estimated_bytes > get_broadcast_threshold(df.sparkSession)
        else None
    )


def _measure_decoded_bytes(df: DataFrame) -> int:
    return df.selectExpr(decoded_bytes_expr(df.schema)).first()[0]


def _variable_bytes_expr(value: str, data_type: DataType) -> str | None:
    """Return a SQL expression for a value's variable-length bytes, or None for a fixed-width type."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        fixed_expr = f"{_CELL_BYTES}L * size({value})"
        element_expr = _variable_bytes_expr("element", data_type.elementType)
        total_expr = (
            f"aggregate({value}, {fixed_expr}, (bytes, element) -> bytes + {element_expr})"
            if element_expr
            else fixed_expr
        )
        return f"IF({value} IS NULL, 0, {total_expr})"
    if isinstance(data_type, MapType):
        children = {
            f"map_keys({value})": ArrayType(data_type.keyType),
            f"map_values({value})": ArrayType(data_type.valueType),
        }
    elif isinstance(data_type, StructType):
        children = {
            f"{value}.{identifier(field.name)}": field.dataType for field in data_type
        }
    else:
        return None
    child_exprs = (_variable_bytes_expr(*child) for child in children.items())
    return " + ".join([f"{_CELL_BYTES * len(children)}L", *filter(None, child_exprs)])
