"""Look up corpus-wide counts for each document's keys without exploding to one row per key.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its key counts and emits
one packed row, a *cell*, per hash bucket of the key space. Each bucket sums its cells and returns to each block
the totals of its keys that occur more than once. Hot keys cause no skew: every key costs one entry per block.

The numbers of blocks and buckets both grow with the corpus, so the number of cells would grow quadratically while
each cell shrinks. Above ``MAX_DIRECT_BUCKETS``, cells therefore pass through an intermediate aggregation stage of
*relays*. Each relay merges the cells of about sqrt(blocks) blocks for sqrt(buckets) buckets. Keys are then shuffled
twice, but the number of cells grows only as O(n^1.5) in the corpus size. Both paths produce the same counts.

A key is identified by its *slot*: its bucket plus 32 more bits. Keys occasionally collide and share a count,
which overestimates both. Counts are never underestimated, and all documents see the same count for a given key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spendcast.llm.batches import (
    sizes_to_offsets,
    pack,
    release_memory,
    run_offsets,
    unpack,
)
from spendcast.llm.columns import TEXT_OR_EMPTY
from spendcast.sources.staging import stage_and_release

BLOCK_BYTES = 4 << 20
MAX_DIRECT_BUCKETS = 8192
ROW_KEY = f"xxhash64(doc_id, {TEXT_OR_EMPTY})"

_BYTES_PER_ROW = 64
_BLOCKS_PER_TASK = 4
_MAX_COUNT = 2**32 - 1
_CELL_SCHEMA = "sender BIGINT, bucket BIGINT, tags BINARY, counts BINARY"

CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table], np.ndarray],
    map_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
    words_per_key: int = 1,
    max_direct_buckets: int = MAX_DIRECT_BUCKETS,
) -> DataFrame:
    """Count ``extract_keys(block)`` across all blocks, then materialise ``map_fn(block, lookup_counts)``.

    Each block has the columns ``doc_id``, ``text`` and ``row_key``, a hash of the first two. ``lookup_counts``
    maps an array of the block's 64-bit keys to their corpus-wide counts. The texts are shuffled once, and the
    shuffle output is read twice.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_OR_EMPTY} AS text")
    total_bytes = docs.selectExpr(
        f"coalesce(sum(octet_length(text) + {_BYTES_PER_ROW}L), 0)"
    ).first()[0]
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(total_bytes // block_bytes + 1, 2 * num_cores)
    num_buckets = num_blocks // words_per_key + 1
    num_tasks = max(total_bytes // (_BLOCKS_PER_TASK * BLOCK_BYTES), num_cores)
    cell_width = 1 if num_buckets <= max_direct_buckets else math.isqrt(num_buckets)
    keyed_docs = docs.selectExpr("*", f"{ROW_KEY} AS row_key")
    partitioned_docs = keyed_docs.selectExpr(
        "*", f"pmod(row_key, {num_blocks}) AS block"
    ).repartition(num_tasks, "block")

    def keys_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) % np.uint64(num_buckets) << 32 | keys & 0xFFFFFFFF

    def count_block(block):
        slots, counts = np.unique(
            keys_to_slots(extract_keys(block)), return_counts=True
        )
        release_memory()
        return _partition_into_cells(
            block["block"][0].as_py(), slots, counts, cell_width
        )

    def map_block(block, responses):
        lookup_totals = _build_count_lookup(responses, cell_width)
        result = map_fn(block, lambda keys: lookup_totals(keys_to_slots(keys)))
        release_memory()
        return result

    partial_counts = partitioned_docs.groupBy("block").applyInArrow(
        count_block, _CELL_SCHEMA
    )
    total_counts = (
        _aggregate_counts(partial_counts, num_tasks)
        if cell_width == 1
        else _aggregate_counts_via_relays(partial_counts, num_tasks, cell_width)
    )
    totals_by_block = total_counts.repartition(num_tasks, "sender").groupBy("sender")
    return stage_and_release(
        partitioned_docs.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(map_block, schema)
    )


def _aggregate_counts(cells: DataFrame, num_tasks: int) -> DataFrame:
    """Replace each cell's partial counts with corpus-wide totals, keeping only keys that occur more than once."""

    def sum_bucket(bucket):
        inverse = np.unique(
            unpack(bucket["tags"], _tag_dtype(1))[0], return_inverse=True
        )[1]
        return _build_response_cells(
            bucket,
            np.bincount(inverse, unpack(bucket["counts"], np.uint32)[0])[inverse],
            1,
        )

    return (
        cells.repartition(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(sum_bucket, _CELL_SCHEMA)
    )


def _aggregate_counts_via_relays(
    cells: DataFrame, num_tasks: int, cell_width: int
) -> DataFrame:
    """Two-stage ``_aggregate_counts`` for cells spanning ``cell_width`` buckets, with ``cell_width`` senders per relay."""

    def merge_partial_counts(relay_cells):
        slots, inverse = np.unique(
            _unpack_slots(relay_cells, cell_width), return_inverse=True
        )
        counts = np.bincount(inverse, unpack(relay_cells["counts"], np.uint32)[0])
        return _partition_into_cells(relay_cells["relay"][0].as_py(), slots, counts, 1)

    def distribute_totals(relay_cells, responses):
        return _build_response_cells(
            relay_cells,
            _build_count_lookup(responses, 1)(_unpack_slots(relay_cells, cell_width)),
            cell_width,
        )

    relays = cells.selectExpr(
        "*", f"shiftleft(sender DIV {cell_width}, 32) + bucket AS relay"
    ).repartition(num_tasks, "relay")
    total_counts = _aggregate_counts(
        relays.groupBy("relay").applyInArrow(merge_partial_counts, _CELL_SCHEMA),
        num_tasks,
    ).repartition(num_tasks, "sender")
    return (
        relays.groupBy("relay")
        .cogroup(total_counts.groupBy("sender"))
        .applyInArrow(distribute_totals, _CELL_SCHEMA)
    )


def _tag_dtype(cell_width: int) -> type:
    """Return the dtype for tags, which are slot offsets within a cell and fit in 32 bits for single-bucket cells."""
    return np.uint32 if cell_width == 1 else np.uint64


def _partition_into_cells(
    sender: int, slots: np.ndarray, counts: np.ndarray, cell_width: int
) -> pa.Table:
    """Partition sorted slots into cells of ``cell_width`` buckets, each keyed by its first bucket."""
    first_buckets = (slots >> 32) // cell_width * cell_width
    offsets = run_offsets(first_buckets)
    senders = np.full(len(offsets) - 1, sender)
    buckets = first_buckets[offsets[:-1]].astype(np.int64)
    return _build_cell_table(
        senders,
        buckets,
        (slots - (first_buckets << 32)).astype(_tag_dtype(cell_width)),
        counts,
        offsets,
    )


def _unpack_slots(cells: pa.Table, cell_width: int) -> np.ndarray:
    tags, offsets = unpack(cells["tags"], _tag_dtype(cell_width))
    return (
        np.repeat(cells["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets))
        + tags
    )


def _build_count_lookup(responses: pa.Table, cell_width: int) -> CountLookup:
    responses = responses.sort_by("bucket")
    repeated_slots = np.append(
        _unpack_slots(responses, cell_width), np.uint64(2**64 - 1)
    )
    totals = np.append(unpack(responses["counts"], np.uint32)[0], 1)

    def lookup_totals(slots: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(repeated_slots, slots)
        return np.where(repeated_slots[indices] == slots, totals[indices], 1)

    return lookup_totals


def _build_response_cells(
    cells: pa.Table, totals: np.ndarray, cell_width: int
) -> pa.Table:
    tags, offsets = unpack(cells["tags"], _tag_dtype(cell_width))
    is_repeated = totals > 1
    offsets = sizes_to_offsets(is_repeated)[offsets]
    return _build_cell_table(
        cells["sender"],
        cells["bucket"],
        tags[is_repeated],
        totals[is_repeated],
        offsets,
    ).filter(np.diff(offsets) > 0)


def _build_cell_table(
    senders, buckets, tags: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    packed = [
        pack(values, offsets)
        for values in (tags, counts.clip(max=_MAX_COUNT).astype(np.uint32))
    ]
    return pa.table(
        [senders, buckets, *packed], names=["sender", "bucket", "tags", "counts"]
    )
