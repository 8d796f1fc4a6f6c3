"""Reader that extracts one sheet from many ``.xlsx`` workbooks, decoding them on the executors."""

from __future__ import annotations

import functools
import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.functions.sql import identifier
from spendcast.schema import TableSpec
from spendcast.sources.staging import materialize

_ROWS_PER_BATCH = 10_000
_SKIPPED_ROW = {"reason": "skipped"}

_SHEET_ROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_row", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("reason", pa.string()),
    ]
)


class WorkbookScanResult(NamedTuple):
    """The parsed rows, plus the ``file_path`` and ``reason`` of each rejected workbook."""

    rows: DataFrame
    rejected: DataFrame


class _WorkbookLayoutError(Exception):
    """Raised when a valid workbook is missing the requested sheet or headers."""


def scan_workbooks(
    files_df: DataFrame, table: TableSpec, sheet: str | None = None
) -> WorkbookScanResult:
    """Read the required columns of ``table`` as strings from one sheet of each file, matching by header name.

    ``sheet`` defaults to the table's declared sheet. Rows where all of these columns are null are skipped.
    A workbook that is corrupt, or is missing the sheet or a header, is rejected entirely.
    """
    sheet = sheet or table.sheet or table.name
    decode = functools.partial(
        _decode_batches, sheet=sheet, headers=list(map(table.header, table.required))
    )
    decoded_df = materialize(
        files_df.select("file_path", "content").mapInArrow(
            decode, from_arrow_schema(_SHEET_ROW_SCHEMA)
        )
    )
    column_exprs = (
        f"cells[{index}] AS {identifier(column)}"
        for index, column in enumerate(table.required)
    )
    return WorkbookScanResult(
        rows=decoded_df.where("reason IS NULL").selectExpr(
            "file_path", "sheet_row", *column_exprs
        ),
        rejected=decoded_df.where("reason IS NOT NULL").select("file_path", "reason"),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], sheet: str, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for file_path, content in zip(*batch.columns):
            try:
                rows = (
                    list(_extract_columns(content.as_py(), sheet, headers))
                    if content.is_valid
                    else [_SKIPPED_ROW]
                )
            except _WorkbookLayoutError as error:
                rows = [{"reason": str(error)}]
            except Exception as error:
                # A corrupt archive can fail in the zip, inflate or XML layer, each with its own exception types.
                rows = [{"reason": f"damaged: {type(error).__name__}: {error}"}]
            buffer.extend({"file_path": file_path.as_py(), **row} for row in rows)
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _SHEET_ROW_SCHEMA)
                buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _SHEET_ROW_SCHEMA)


def _extract_columns(
    content: bytes, sheet: str, headers: Sequence[str]
) -> Iterator[dict]:
    rows = _iter_sheet_rows(*_open_sheet(content, sheet))
    _, header_cells = next(rows, (0, {}))
    column_by_header = {
        name: column for column, name in sorted(header_cells.items(), reverse=True)
    }
    missing = [name for name in headers if name not in column_by_header]
    if missing:
        raise _WorkbookLayoutError(f"missing_header: {','.join(missing)}")
    for row_number, cells in rows:
        values = [cells.get(column_by_header[name]) for name in headers]
        if any(value is not None for value in values):
            yield {"sheet_row": row_number, "cells": values}


def _open_sheet(content: bytes, sheet: str) -> tuple[ElementTree.Element, list[str]]:
    """Return the parsed XML of the named sheet and the workbook's shared strings."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(target: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
            )

        entries = [
            entry
            for entry in read_part("workbook.xml").iterfind(".//{*}sheet")
            if entry.get("name") == sheet
        ]
        if not entries:
            raise _WorkbookLayoutError(f"missing_sheet: {sheet}")
        attributes = {
            name.rpartition("}")[2]: value for name, value in entries[0].items()
        }
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in read_part("_rels/workbook.xml.rels")
        }
        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            read_part("sharedStrings.xml").findall("{*}si")
            if has_shared_strings
            else []
        )
        return read_part(targets[attributes["id"]]), [
            _extract_text(entry) for entry in shared_strings
        ]


def _iter_sheet_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and values by column. A row or cell without an address follows the previous one."""
    row_number = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r", row_number + 1))
        column, cells = 0, {}
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _read_cell_value(cell, shared_strings)
        yield row_number, cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _read_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _extract_text(inline_string)
    raw_value = cell.findtext("{*}v") or None
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _extract_text(element: ElementTree.Element) -> str:
    """Return the content of a plain or rich text element, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
