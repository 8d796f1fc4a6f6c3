"""Parallel reader for CSV files of any size, including files with multiline quoted cells.

Spark's CSV source either splits a file at every line break, quoted or not, or reads the whole file in one task.
A task cannot tell on its own whether its split starts inside a quoted cell, so this reader makes three passes:

1. Scan each split speculatively from both start states (quoted and unquoted), without parsing records. This
   yields its end state and two boundary fragments: the bytes up to its first record end and after its last.
2. Run a prefix scan over each file's split summaries to resolve the start state of each split. This also joins
   the fragments into the records that span split boundaries, the first of which is the header.
3. Parse the records between the boundary fragments of each split.

The lines are never shuffled. The driver collects only a flag and the column indices per split, which is less
than the task metadata it already holds. All reads go through Spark's text source, so any file system and
compression codec that Spark supports will work. The encoding must be ASCII-compatible, such as Latin-1 or UTF-8.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.schema import InputError
from spendcast.session import broadcast_with_code
from spendcast.sources.csv_splits import (
    UNLIMITED_BYTES,
    LineBlock,
    SplitParser,
    parse_columns,
    parse_records,
)
from spendcast.sources.staging import materialize_with_metrics

# With the wrong start state a boundary fragment can span a whole split, so the first scan caps its size. If a
# real fragment exceeds the cap, the splits are rescanned using their resolved start states.
MAX_BOUNDARY_BYTES = 1 << 20

_ROWS_PER_BATCH = 16
_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"
_SPLIT_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length)"

_PARSE_STATE_TYPE = pa.struct(
    [
        ("quoted", pa.bool_()),
        ("is_whole", pa.bool_()),
        ("head", pa.binary()),
        ("tail", pa.binary()),
    ]
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    [
        ("split_id", pa.int64()),
        ("file_id", pa.int64()),
        ("start", pa.int64()),
        ("readings", pa.list_(_PARSE_STATE_TYPE)),
    ]
)
_RESOLVED_SPLIT_SCHEMA = pa.schema(
    [
        ("split_id", pa.int64()),
        ("file_id", pa.int64()),
        ("quoted", pa.bool_()),
        ("is_whole", pa.bool_()),
        ("places", pa.list_(pa.int32())),
        ("width", pa.int32()),
        ("seam_records", pa.list_(pa.list_(pa.string()))),
        ("fault", pa.string()),
    ]
)


class _SplitPlan:
    """Compact, array-backed lookup of each split's start state and the indices of the requested columns."""

    def __init__(self, settled: DataFrame, columns: int):
        splits = settled.selectExpr(
            "split_id", "quoted", "array_append(places, width) AS layout"
        ).toArrow()
        splits = splits.sort_by("split_id")
        self._ids = splits["split_id"].to_numpy()
        self._quoted = splits["quoted"].to_numpy()
        layouts = pc.list_flatten(splits["layout"]).to_numpy().reshape(-1, columns + 1)
        self._layouts, self._layout_numbers = np.unique(
            layouts, axis=0, return_inverse=True
        )

    def has_column(self, column: int) -> bool:
        return bool((self._layouts[:, column] >= 0).any())

    def of(self, split_id: int) -> tuple[bool, list[int], int]:
        """Return whether the split starts inside quotes, the requested column indices, and the header width."""
        index = min(np.searchsorted(self._ids, split_id), len(self._ids) - 1)
        if self._ids[index] != split_id:
            raise RuntimeError("a CSV file has changed while it was being read")
        *column_indices, width = self._layouts[self._layout_numbers[index]].tolist()
        return bool(self._quoted[index]), column_indices, width


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    encoding: str = "UTF-8",
    edge_bytes: int = MAX_BOUNDARY_BYTES,
) -> DataFrame:
    """Read a CSV file, or all files under a directory, with one string column per requested header.

    Each file is parsed independently using its own header; for duplicate names, the first occurrence is used.
    Cells are returned verbatim. Empty lines are skipped, extra cells are ignored and missing cells are null.
    An ``optional`` column is null for files that lack it, and omitted if no file has it. Raises ``InputError``
    naming a file that lacks a ``required`` header or ends inside a quoted cell. ``edge_bytes`` caps the
    boundary fragment size in the first scan and does not affect the result.
    """
    names = [*required, *optional]
    lines = _scan_lines(spark, str(path))
    resolve_splits = functools.partial(
        _resolve_file_splits, names=names, required=required, encoding=encoding
    )
    resolved, metrics = _analyze_splits(lines, resolve_splits, edge_bytes)
    if metrics["cut_edges"]:
        resolved, metrics = _analyze_splits(
            lines,
            resolve_splits,
            UNLIMITED_BYTES,
            broadcast_with_code(spark, _SplitPlan(resolved, len(names))),
        )
    if invalid_file := metrics["faulty"]:
        raise InputError(
            f"{lines.where(lines.file_id == invalid_file.file_id).first().file_path} {invalid_file.fault}"
        )
    plan = _SplitPlan(resolved, len(names))
    present_columns = [
        column for column in range(len(names)) if plan.has_column(column)
    ]
    if len(present_columns) < len(required):
        raise InputError(f"{path} lacks the column(s) {', '.join(required)}")

    aliases = [f"cell_{column}" for column in range(len(names))]
    load_plan = broadcast_with_code(spark, plan)

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_plan = load_plan()
        for split, blocks in _iter_splits(batches):
            quoted, column_indices, width = split_plan.of(split["split_id"])
            for records in filter(None, map(SplitParser(quoted).advance, blocks)):
                yield pa.record_batch(
                    parse_columns(records, encoding, column_indices, width), aliases
                )

    interior_records = lines.select("split_id", "line").mapInArrow(
        parse_splits, ", ".join(f"{alias} STRING" for alias in aliases)
    )
    boundary_records = resolved.selectExpr("explode(seam_records) AS record")
    records = interior_records.union(
        boundary_records.selectExpr(
            *(f"record[{column}]" for column in range(len(names)))
        )
    )
    return records.select(*(aliases[column] for column in present_columns)).toDF(
        *(names[column] for column in present_columns)
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines, including their line feeds, with the same split boundaries on every evaluation.

    Spark sizes splits from the current config and core count of the session that created the scan. The scan is
    therefore created in an isolated session where both are pinned, then attached to the caller's session.
    """
    scan_session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for name, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    lines = scan_session.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"{_SPLIT_ID_EXPR} AS split_id",
        f"{_FILE_ID_EXPR} AS file_id",
        "_metadata.file_block_start AS start",
        "_metadata.file_path",
        "concat(binary(value), X'0A') AS line",
    )
    empty_df = spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in lines.dtypes)
    )
    return empty_df.limit(0).union(lines)


def _analyze_splits(
    lines: DataFrame,
    resolve_splits: Callable[[Iterable[dict]], Iterator[dict]],
    edge_bytes: int,
    load_previous_plan: Callable[[], _SplitPlan] | None = None,
) -> tuple[DataFrame, dict]:
    """Summarise each split, then stream each file's summaries through ``resolve_splits`` in offset order.

    With ``load_previous_plan``, no boundary fragments are kept for start states that the plan has ruled out.
    """

    def summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        previous_plan = load_previous_plan and load_previous_plan()
        for split, blocks in _iter_splits(batches):
            start_states = (
                previous_plan.of(split["split_id"])[:1]
                if previous_plan
                else (False, True)
            )
            parsers = [
                SplitParser(quoted, edge_bytes if quoted in start_states else 0)
                for quoted in (False, True)
            ]
            for block in blocks:
                for parser in parsers:
                    parser.advance(block)
            yield {**split, "readings": list(map(_serialize_parse_state, parsers))}

    def resolve_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        summaries = (summary for batch in batches for summary in batch.to_pylist())
        for _, file_summaries in itertools.groupby(
            summaries, operator.itemgetter("file_id")
        ):
            yield from resolve_splits(file_summaries)

    summaries = _map_to_rows(
        lines.drop("file_path"), summarise_splits, _SPLIT_SUMMARY_SCHEMA
    )
    sorted_summaries = summaries.repartition("file_id").sortWithinPartitions(
        "file_id", "start"
    )
    return materialize_with_metrics(
        _map_to_rows(sorted_summaries, resolve_files, _RESOLVED_SPLIT_SCHEMA),
        cut_edges="count_if(NOT is_whole)",
        faulty="min(IF(fault IS NULL, NULL, struct(file_id, fault)))",
    )


def _serialize_parse_state(reading: SplitParser) -> dict:
    fragments = (
        {"head": reading.head and bytes(reading.head), "tail": bytes(reading.tail)}
        if reading.is_whole
        else {}
    )
    return {"quoted": reading.quoted, "is_whole": reading.is_whole, **fragments}


def _resolve_file_splits(
    summaries: Iterable[dict],
    names: Sequence[str],
    required: Sequence[str],
    encoding: str,
) -> Iterator[dict]:
    """Propagate the quote state through one file's splits and reassemble the records that span them."""
    quoted, partial_record, header, column_indices = (
        False,
        bytearray(),
        [],
        [-1] * len(names),
    )
    for summary, next_summary in itertools.pairwise(itertools.chain(summaries, [None])):
        state, records, error = summary["readings"][quoted], [], None
        if state["head"] is not None:
            records, partial_record = (
                parse_records(partial_record + state["head"], encoding),
                bytearray(),
            )
        partial_record += state["tail"] or b""
        if records and not header:
            header = records.pop(0)
            column_indices = [
                header.index(name) if name in header else -1 for name in names
            ]
            if missing := [name for name in required if name not in header]:
                error = f"lacks the column(s) {', '.join(missing)}"
        if state["quoted"] and not next_summary:
            error = "ends within a quoted cell"
        yield {
            **summary,
            "quoted": quoted,
            "is_whole": state["is_whole"],
            "places": column_indices,
            "width": len(header),
            "seam_records": [
                list(map(dict(enumerate(record)).get, column_indices))
                for record in records
            ],
            "fault": error,
        }
        quoted = state["quoted"]


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[LineBlock]]]:
    """Yield the metadata (all columns except ``line``) and the line blocks of each split in a partition."""

    def iter_blocks() -> Iterator[tuple[dict, LineBlock]]:
        for batch in batches:
            lines = batch["line"].cast(pa.large_binary())
            offsets = np.frombuffer(
                lines.buffers()[1], np.int64, len(lines) + 1, 8 * lines.offset
            )
            for start, end in itertools.pairwise(
                [0, *pc.run_end_encode(batch["split_id"]).run_ends.to_pylist()]
            ):
                (split,) = batch.drop_columns(["line"])[start : start + 1].to_pylist()
                data = lines.buffers()[2][offsets[start] : offsets[end]].to_pybytes()
                yield split, LineBlock(
                    data, offsets[start + 1 : end + 1] - offsets[start]
                )

    for split, pairs in itertools.groupby(iter_blocks(), operator.itemgetter(0)):
        yield split, map(operator.itemgetter(1), pairs)


def _map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in itertools.batched(func(batches), _ROWS_PER_BATCH)
        )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
