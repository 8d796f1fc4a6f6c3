"""Parsing of a single CSV file split: record boundary detection and cell extraction.

A quote opens a quoted cell only as the cell's first character; elsewhere in an unquoted cell it is literal.
The effect of a run of consecutive quotes therefore depends only on its length and the preceding byte:

- an even-length run leaves the quote state unchanged;
- an odd-length run at the start of a cell toggles the state;
- any other odd-length run resets the state to unquoted: it either closes a cell or is literal (an inch mark).

The quote state at each line end can thus be computed by counting runs, without looping over the bytes.
"""

from __future__ import annotations

import contextlib
import csv
import io
import itertools
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

UNLIMITED_BYTES = sys.maxsize
MAX_CELL_SIZE = 2**31 - 1

_QUOTE = ord('"')
_CELL_TERMINATORS = list(b",\r\n")


class LineBlock:
    """A block of consecutive complete lines. ``ends`` holds the offset just past each line feed."""

    def __init__(self, data: bytes, ends: np.ndarray):
        self.data, self.ends = data, ends
        byte_values = np.frombuffer(data, np.uint8)
        quote_offsets = np.flatnonzero(byte_values == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_runs = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        # For a run at offset 0, index -1 wraps around to the block's trailing line feed.
        starts_cell = np.isin(byte_values[odd_runs - 1], _CELL_TERMINATORS)
        resets = np.concatenate(
            ([0], np.where(starts_cell, 0, np.arange(1, len(odd_runs) + 1)))
        )
        run_counts = np.searchsorted(odd_runs, ends)
        last_reset = np.maximum.accumulate(resets)[run_counts]
        self._swapped = (run_counts - last_reset) % 2 == 1
        self._never_closed = last_reset == 0

    def end_quoted(self, starts_quoted: bool) -> np.ndarray:
        """Whether each line ends within a quoted cell, given whether the first starts within one."""
        return self._swapped ^ (self._never_closed & starts_quoted)


class SplitParser:
    """Follows the lines of a split, given whether it starts within a quoted cell.

    ``head`` is everything through the first record that ends here, and None while there is none. ``tail`` is
    what follows the last record end. Both belong to records that may reach into other splits. They are kept
    up to ``edge_bytes``; ``is_whole`` tells whether that was enough.
    """

    def __init__(self, quoted: bool, edge_bytes: int = UNLIMITED_BYTES):
        self.quoted = quoted
        self.head = None
        self.tail = bytearray()
        self._edge_bytes = edge_bytes

    @property
    def is_whole(self) -> bool:
        return max(len(self.head or b""), len(self.tail)) < self._edge_bytes

    def advance(self, lines: LineBlock) -> bytes:
        """Consume the next block of lines and return the records it completes, excluding the head."""
        quoted = lines.end_quoted(self.quoted)
        self.quoted, data, ends, start = (
            bool(quoted[-1]),
            memoryview(lines.data),
            lines.ends[~quoted],
            0,
        )
        if self.head is None:
            ends = ends[ends > len(data) - len(lines.data.lstrip(b"\r\n"))]
            if len(ends):
                start = ends[0]
                self._keep(data[:start])
                self.head, self.tail = self.tail, bytearray()
        records = b""
        if len(ends):
            records, self.tail, start = (
                b"".join((self.tail, data[start : ends[-1]])),
                bytearray(),
                ends[-1],
            )
        self._keep(data[start:])
        return records

    def _keep(self, data: memoryview) -> None:
        self.tail += data[: self._edge_bytes - len(self.tail)]


def parse_records(data: bytes, encoding: str) -> list[list[str]]:
    """Parse each record into cells, skipping empty lines and replacing undecodable bytes with U+FFFD."""
    csv.field_size_limit(MAX_CELL_SIZE)
    return list(
        filter(
            None, csv.reader(io.StringIO(data.decode(encoding, "replace"), newline=""))
        )
    )


def parse_columns(
    data: bytes, encoding: str, indices: Sequence[int], num_columns: int
) -> list[pa.Array]:
    """Parse the columns at ``indices``, with nulls for negative indices and for records that are too short.

    Uses Arrow's parser, which is several times faster but requires ``num_columns`` cells in every record,
    and falls back to ``parse_records``.
    """
    # Arrow also treats a NUL byte as the end of the chunk it is scanning.
    if b"\0" not in data:
        with contextlib.suppress(pa.ArrowInvalid):
            return _parse_uniform_records(data, encoding, indices, num_columns)
    records = parse_records(data, encoding)
    columns = dict(
        enumerate(itertools.islice(itertools.zip_longest(*records), max(indices) + 1))
    )
    return [
        pa.array(columns.get(index, [None] * len(records)), pa.string())
        for index in indices
    ]


def _parse_uniform_records(
    data: bytes, encoding: str, indices: Sequence[int], num_columns: int
) -> list[pa.Array]:
    # Prepend an empty line so Arrow does not strip a leading character that looks like a byte order mark.
    text = b"\n" + data.decode(encoding, "replace").encode()
    column_types = dict.fromkeys((str(max(index, 0)) for index in indices), pa.string())
    table = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            use_threads=False,
            block_size=len(text) + 1,
            column_names=list(map(str, range(num_columns))),
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            check_utf8=False,
            column_types=column_types,
            include_columns=list(column_types),
        ),
    )
    return [
        (
            table[str(index)].combine_chunks()
            if index >= 0
            else pa.nulls(len(table), pa.string())
        )
        for index in indices
    ]
