"""Reader for delivered CSV files whose schemas vary from file to file.

Spark's CSV source applies one column order to all files in a scan. This reader instead parses each file
on an executor and keys its cells by that file's header names. Column selection, null handling and
casting are then ordinary column expressions.
"""

from __future__ import annotations

import csv
import functools
import gzip
import io
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.functions.arrays import let
from spendcast.functions.sql import quote_identifiers, literal, literals
from spendcast.functions.text import null_if_missing, parse_number
from spendcast.schema import TableSpec
from spendcast.sources.csv_splits import MAX_CELL_SIZE

_RECORDS_PER_BLOCK = 10_000
_GZIP_MAGIC = b"\x1f\x8b\x08"

_BLOCK_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("block_no", pa.int32()),
        ("record_count", pa.int64()),
        ("ragged_count", pa.int64()),
        ("cells", pa.map_(pa.string(), pa.list_(pa.string()))),
    ]
)


def cast_cell(cell: str, data_type: str) -> str:
    """Build an expression that casts a CSV cell to ``data_type``. Null markers and unparseable values become null."""
    if data_type == "STRING":
        return null_if_missing(cell)
    if data_type.startswith("TIMESTAMP"):
        return f"try_cast({cell} AS {data_type})"
    return parse_number(cell, data_type)


def parse_csv_blocks(
    files: DataFrame, encoding: str, headers_only: bool = False
) -> DataFrame:
    """Parse files into blocks of records. Every file produces at least block 0.

    ``cells`` maps each header name to its column of raw cells. It is empty if the file has no header, and
    null if its content is null. ``ragged_count`` counts the records that are shorter or longer than the header.
    """
    decode = functools.partial(
        _decode_batches, encoding=encoding, headers_only=headers_only
    )
    schema = from_arrow_schema(_BLOCK_SCHEMA, prefer_timestamp_ntz=True)
    return files.select("file_path", "modified_at", "content").mapInArrow(
        decode, schema
    )


def with_file_status(blocks: DataFrame, table: TableSpec) -> DataFrame:
    """Add the ``status`` (``ok``, ``skipped``, ``empty`` or ``missing_header``) and ``missing_headers`` columns."""
    missing_expr = f"array_except(array({literals(map(table.header, table.required))}), map_keys(cells))"
    status_expr = f"""CASE WHEN cells IS NULL THEN 'skipped' WHEN size(cells) = 0 THEN 'empty'
        WHEN size({missing_expr}) > 0 THEN 'missing_header' ELSE 'ok' END"""
    return blocks.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "*",
        f"IF(status = 'missing_header', array_join({missing_expr}, ','), NULL) AS missing_headers",
    )


def read_records(
    files: DataFrame,
    table: TableSpec,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read typed records, with ``file_path`` and ``modified_at``, from the files that have all required headers.

    ``columns`` defaults to the required columns; an optional column is null for files that lack it. With
    ``strict``, a file that lacks a required header fails the query instead of being skipped.
    """
    columns = columns or table.required
    is_valid = "status = 'ok'"
    if strict:
        error_expr = (
            "raise_error(concat(file_path, ' lacks the column(s) ', missing_headers))"
        )
        is_valid = f"IF(missing_headers IS NULL, {is_valid}, {error_expr})"
    valid_blocks = with_file_status(
        parse_csv_blocks(files, table.csv_encoding), table
    ).where(is_valid)
    cast_exprs = (
        f"""transform(coalesce(cells[{literal(table.header(column))}], array()),
            cell -> {cast_cell("cell", table.types[column])})""" for column in columns
    )
    records_expr = (
        f"inline(arrays_zip({', '.join(cast_exprs)})) AS ({quote_identifiers(columns)})"
    )
    return valid_blocks.selectExpr("file_path", "modified_at", records_expr)


def explode_records(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per record.

    Returns ``file_path``, a 1-based ``record_no``, ``header``, and the cells for ``names`` as ``record``.
    """
    records_expr = let(
        "transform(sequence(0, int(record_count) - 1), place -> transform(wanted, column -> column[place]))",
        wanted=f"transform(CAST(array({literals(names)}) AS ARRAY<STRING>), name -> cells[name])",
    )
    block_records = blocks.where("record_count > 0").selectExpr(
        "file_path",
        "block_no",
        "map_keys(cells) AS header",
        f"{records_expr} AS records",
    )
    return block_records.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
    ).selectExpr(
        "file_path",
        f"block_no * {_RECORDS_PER_BLOCK}L + place + 1 AS record_no",
        "header",
        "record",
    )


def rejected_files(files: DataFrame, table: TableSpec) -> DataFrame:
    """Return ``file_path`` and ``reason`` for each file that ``read_records`` skips. Only headers are parsed."""
    headers = with_file_status(
        parse_csv_blocks(files, table.csv_encoding, headers_only=True), table
    )
    return headers.where("status <> 'ok'").selectExpr(
        "file_path", "concat_ws(': ', status, missing_headers) AS reason"
    )


def _resolve_codec(encoding: str) -> str:
    return "utf-8-sig" if encoding.upper() == "UTF-8" else encoding


def _decode_batches(
    batches: Iterator[pa.RecordBatch], encoding: str, headers_only: bool
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(MAX_CELL_SIZE)
    buffer, buffered_records = [], 0
    for batch in batches:
        for file_path, modified_at, content in zip(*batch.columns):
            for block in _iter_file_blocks(content.as_py(), encoding, headers_only):
                buffer.append(
                    {
                        "file_path": file_path.as_py(),
                        "modified_at": modified_at.as_py(),
                        **block,
                    }
                )
                buffered_records += 1 + block["record_count"]
                if buffered_records >= _RECORDS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                    buffer, buffered_records = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _iter_file_blocks(
    content: bytes | None, encoding: str, headers_only: bool
) -> Iterator[dict]:
    if content is None:
        yield {"block_no": 0, "record_count": 0, "ragged_count": 0}
        return
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    text = io.TextIOWrapper(
        stream, encoding=_resolve_codec(encoding), errors="replace", newline=""
    )
    rows = filter(None, csv.reader(text))
    header = next(rows, [])
    for block_no in itertools.count():
        records = (
            [] if headers_only else list(itertools.islice(rows, _RECORDS_PER_BLOCK))
        )
        cells = {}
        for name, *column in itertools.islice(
            itertools.zip_longest(header, *records), len(header)
        ):
            cells.setdefault(name, column)
        yield {
            "block_no": block_no,
            "record_count": len(records),
            "ragged_count": sum(len(record) != len(header) for record in records),
            "cells": list(cells.items()),
        }
        if len(records) < _RECORDS_PER_BLOCK:
            return
