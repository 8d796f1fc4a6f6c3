"""Count and index the levels of categorical columns in a table, at any cardinality.

Everything happens in a single write. The counts are range-partitioned and sorted, and each task numbers its
own partition. A level's global index is that number plus the sizes of the preceding partitions, an offset
that is added on read. Per-column summaries are collected as observed metrics during the same write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from spendcast.functions.sql import identifier, literal, literals, named_columns
from spendcast.operators.ordering import (
    PARTITION_OFFSET_BITS,
    global_position_sql,
    range_starts,
)
from spendcast.sources.sinks import write_table
from spendcast.sources.sizes import get_plan_size_bytes

LEVELS_TYPE = "ARRAY<STRUCT<column_name: STRING, level: STRING>>"

_LEVEL_TABLE_SCHEMA = "column_name STRING, level STRING, uses BIGINT, serial BIGINT"
# Inputs up to this on-disk size use a single partition, avoiding the sampling and shuffle of range partitioning.
_SINGLE_PARTITION_MAX_BYTES = 1 << 20


class LevelSummary(NamedTuple):
    """A column's cardinality (``width``), mode (``commonest``), row count, null count (``gaps``) and level size in bytes."""

    column_name: str
    width: int
    commonest: str
    rows: int
    gaps: int
    level_bytes: int


@dataclass(frozen=True)
class LevelTable:
    """Persisted levels and the start offset of each sorted range partition."""

    stored: DataFrame
    range_starts: tuple[int, ...]

    @classmethod
    def read(cls, spark: SparkSession, path: str, offsets: Sequence[int]) -> LevelTable:
        return cls(spark.read.schema(_LEVEL_TABLE_SCHEMA).parquet(path), tuple(offsets))

    def numbered(self) -> DataFrame:
        """Return ``column_name``, ``level``, ``uses`` and ``place``, a zero-based index in column, then code-point order."""
        return self.stored.selectExpr(
            "* EXCEPT (serial)",
            f"{global_position_sql('serial', self.range_starts)} AS place",
        )


def unpivot_levels(
    df: DataFrame, categorical_cols: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the categorical columns into one ``(column_name, level)`` row per cell."""
    structs = (
        f"struct({literal(name)} AS column_name, string({identifier(name)}) AS level)"
        for name in categorical_cols
    )
    return df.selectExpr(
        *passthrough_cols, f"inline(CAST(array({', '.join(structs)}) AS {LEVELS_TYPE}))"
    )


def summarise_levels(
    df: DataFrame, categorical_cols: Sequence[str]
) -> list[LevelSummary]:
    """Summarise each column that has a non-null level, in the given order. Ties for the mode go to the smallest level."""
    return _parse_summaries(
        _count_levels(df, categorical_cols)
        .select(*named_columns(**_build_summary_aggregates(categorical_cols)))
        .first(),
        categorical_cols,
    )


def store_levels(
    df: DataFrame, categorical_cols: Sequence[str], path: str
) -> tuple[list[LevelSummary], LevelTable]:
    """Compute the same summaries as ``summarise_levels`` and write the levels to ``path``."""
    sort_cols = named_columns(
        column_no=f"array_position(CAST(array({literals(categorical_cols)}) AS ARRAY<STRING>), column_name)"
    )
    counts = _count_levels(df, categorical_cols).select("*", *sort_cols)
    is_small = get_plan_size_bytes(df) <= _SINGLE_PARTITION_MAX_BYTES
    partitioned_df = (
        counts.coalesce(1)
        if is_small
        else counts.repartitionByRange("column_no", "level")
    )
    column_observation = Observation()
    partition_observation = Observation()
    levels = (
        partitioned_df.sortWithinPartitions("column_no", "level")
        .observe(
            column_observation,
            *named_columns(**_build_summary_aggregates(categorical_cols)),
        )
        .filter("level IS NOT NULL")
        .selectExpr(
            "column_name", "level", "uses", "monotonically_increasing_id() AS serial"
        )
        .observe(
            partition_observation,
            *named_columns(
                last_range=f"max(shiftright(serial, {PARTITION_OFFSET_BITS}))"
            ),
        )
    )
    stored_df = write_table(levels, path)
    offsets = (
        range_starts(stored_df, f"shiftright(serial, {PARTITION_OFFSET_BITS})")
        if partition_observation.get["last_range"]
        else (0,)
    )
    return _parse_summaries(column_observation.get, categorical_cols), LevelTable(
        stored_df, offsets
    )


def _count_levels(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    return (
        unpivot_levels(df, categorical_cols)
        .groupBy("column_name", "level")
        .agg(*named_columns(uses="count(*)"))
    )


def _build_summary_aggregates(categorical_cols: Sequence[str]) -> dict[str, str]:
    aggregates = {"cells": "sum(uses)"}
    for index, name in enumerate(categorical_cols):
        is_level = f"column_name = {literal(name)} AND level IS NOT NULL"
        aggregates[f"column_{index}"] = f"""struct(
            count_if({is_level}) AS width,
            min(IF({is_level}, struct(-uses, level), NULL)).level AS commonest,
            sum(IF({is_level}, uses, 0)) AS filled,
            sum(IF({is_level}, octet_length(level), 0)) AS level_bytes)"""
    return aggregates


def _parse_summaries(
    metrics: Row | dict, categorical_cols: Sequence[str]
) -> list[LevelSummary]:
    summaries = []
    for index, name in enumerate(categorical_cols):
        cardinality, mode, non_null_count, level_bytes = metrics[f"column_{index}"]
        if cardinality:
            row_count = metrics["cells"] // len(categorical_cols)
            summaries.append(
                LevelSummary(
                    name,
                    cardinality,
                    mode,
                    row_count,
                    row_count - non_null_count,
                    level_bytes,
                )
            )
    return summaries
