"""Global ordering without a single-partition sort, and within-partition clustering to reduce shuffle size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendcast.functions.series_ids import UNIQUE_ID
from spendcast.functions.sql import (
    identifier,
    quote_identifiers,
    named_columns,
    with_columns,
)
from spendcast.schema import SERIES_KEYS
from spendcast.sources.sizes import estimate_num_tasks
from spendcast.sources.staging import checkpoint, materialize

# monotonically_increasing_id() stores the row offset in its low bits and the partition ID in the high bits.
PARTITION_OFFSET_BITS = 33
# Part files are numbered with five digits; beyond that, their names no longer sort in order.
_MAX_ORDERED_FILES = 100_000
# Packed series grow about 40x when exploded to one row per week.
_PACKED_BYTES_PER_PARTITION = 8 << 20
# Names with a common prefix of this many bytes tend to share their first words.
_SORT_PREFIX_BYTES = 8


def cluster_within_partitions(
    df: DataFrame,
    outer_cols: Sequence[str] = SERIES_KEYS[2:],
    inner_cols: Sequence[str] = SERIES_KEYS[:2],
) -> DataFrame:
    """Cluster the rows of each partition by ``outer_cols``, then by ``inner_cols``.

    Shuffle data and files are compressed, so a run of equal values is stored roughly once. Runs that share a prefix
    in the last outer column are adjacent, so the prefix compresses too. The sort key is a single hash-based integer,
    which is far cheaper than comparing strings; a hash collision only costs a few bytes.
    """
    prefix = f"substring(binary(string({identifier(outer_cols[-1])})), 1, {_SORT_PREFIX_BYTES})"
    prefix_hash, outer_hash, inner_hash = (
        f"shiftrightunsigned(xxhash64({hash_args}), {64 - num_bits})"
        for hash_args, num_bits in (
            (prefix, 12),
            (quote_identifiers(outer_cols), 28),
            (quote_identifiers(inner_cols), 24),
        )
    )
    sorted_df = df.sortWithinPartitions(
        expr(
            f"shiftleft({prefix_hash}, 52) | shiftleft({outer_hash}, 24) | {inner_hash}"
        )
    )
    # Spark eliminates a sort before a join or aggregation unless a partition-dependent step sits in between.
    return sorted_df.filter("spark_partition_id() >= 0")


def sort_series(series: DataFrame) -> DataFrame:
    """Add ``unique_id`` to packed series and sort by it, then by the series keys.

    Range partitioning samples its input before shuffling, so the input is materialized to avoid computing it twice.
    The partition count is set explicitly, since Spark would coalesce partitions based on the small packed size.
    """
    materialized_df = materialize(series)
    num_partitions = min(
        estimate_num_tasks(materialized_df, _PACKED_BYTES_PER_PARTITION),
        _MAX_ORDERED_FILES,
    )
    sort_cols = ["unique_id", *SERIES_KEYS]
    return (
        materialized_df.selectExpr("*", UNIQUE_ID)
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def explode_in_order(sorted_series: DataFrame, date_column: str) -> DataFrame:
    """Explode to one row per series and date, with a global one-based row number in ``sort_position``.

    The sorted partitions are checkpointed so that an executor failure cannot change the range boundaries. A row's
    position is its offset in its partition plus the sizes of the preceding partitions; only those sizes are collected.
    The output partitions are in order, so files written from them are too.
    """
    checkpointed_df = checkpoint(sorted_series)
    exploded_df = checkpointed_df.selectExpr(
        "* EXCEPT (dates, amounts)",
        f"inline(arrays_zip(dates, amounts)) AS ({date_column}, gross_amount)",
    )
    return with_columns(
        exploded_df,
        sort_position=f"{_current_position_sql(checkpointed_df, 'size(dates)')} + 1",
    )


def add_row_numbers(
    materialized_df: DataFrame, sort_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number ordered by ``sort_cols``, using the same approach as ``explode_in_order``."""
    checkpointed_df = checkpoint(
        materialized_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    return with_columns(
        checkpointed_df, **{output_col: _current_position_sql(checkpointed_df, "1")}
    )


def range_starts(
    df: DataFrame, partition_id_expr: str, row_count_expr: str = "1"
) -> tuple[int, ...]:
    """Return the starting row offset of each range partition, as identified by the SQL ``partition_id_expr``."""
    sizes = dict(
        df.groupBy(*named_columns(range_no=partition_id_expr))
        .agg(*named_columns(rows=f"sum({row_count_expr})"))
        .collect()
    )
    return tuple(
        itertools.accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )


def global_position_sql(id_expr: str, offsets: Sequence[int]) -> str:
    """Build SQL that converts a ``monotonically_increasing_id()`` over sorted range partitions to a global row index."""
    partition_start = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright({id_expr}, {PARTITION_OFFSET_BITS}))]"
    return f"({partition_start} + ({id_expr} & {2**PARTITION_OFFSET_BITS - 1}))"


def _current_position_sql(sorted_df: DataFrame, row_count_expr: str) -> str:
    return global_position_sql(
        "monotonically_increasing_id()",
        range_starts(sorted_df, "spark_partition_id()", row_count_expr),
    )
