"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first: in
descending order of length, each is matched with the longest piece that still fits. The smaller pieces are
then placed using best-fit decreasing bin packing.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendcast.functions.sql import with_columns
from spendcast.llm.batches import (
    sizes_to_offsets,
    pack,
    concat_ranges,
    release_memory,
    offsets_to_row_indices,
    limit_arrow_batch_size,
    iter_text_slices,
)
from spendcast.llm.columns import restore_original_columns, nest_original_columns
from spendcast.llm.tokens import distribute_tokenizer
from spendcast.sources.sizes import estimate_num_tasks
from spendcast.sources.staging import materialize_with_metrics

SEQUENCE_CAPACITY = 4096
END_OF_DOCUMENT_ID = 1
PIECES_PER_SHARD = 50_000

# An encoder has a one-time cost per distinct word, so tasks should be large enough to amortise it.
_BYTES_PER_ENCODER = 64 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    eod_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenise each row, append ``eod_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``token_ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``eod_token_id``. Duplicate rows and rows with a null id are processed normally; other columns are ignored.
    """
    create_encoder = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or create_encoder()
            for row_slice in iter_text_slices(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                row_indices = offsets_to_row_indices(sizes_to_offsets(piece_counts))
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                piece_lengths = np.minimum(
                    doc_lengths[row_indices] - piece_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": piece_lengths,
                        "token_ids": pack(
                            np.insert(token_ids, offsets[1:], eod_token_id),
                            sizes_to_offsets(piece_lengths),
                        ),
                    }
                )
            release_memory()
        del encoder
        release_memory()

    num_tasks = estimate_num_tasks(docs, _BYTES_PER_ENCODER)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).coalesce(num_tasks)
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the length
    distribution of the whole corpus. Each shard is packed by one task, at an overhead of about one sequence
    per shard. Ties in length are broken by id and piece. Duplicate rows are packed separately.
    """
    indexed_df = nest_original_columns(pieces, serial="monotonically_increasing_id()")
    with limit_arrow_batch_size(pieces.sparkSession):
        staged_df, metrics = materialize_with_metrics(
            indexed_df, pieces="count(*)", longest="max(original.length)"
        )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of {metrics['longest']} tokens does not fit a sequence of {capacity}"
        )
    num_shards = metrics["pieces"] // shard_pieces + 1

    def pack_shard(shard):
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = assign_bins(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins, np.int64) * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths_df = staged_df.selectExpr(
        "serial", "original.doc_id", "original.piece", "original.length"
    )
    assignments = (
        with_columns(
            lengths_df,
            shard=f"pmod(xxhash64(coalesce(doc_id, serial), piece, length), {num_shards})",
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return restore_original_columns(
        staged_df.join(assignments, "serial"),
        sequence_id="sequence_id",
        offset="offset",
    )


def assign_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and its offset within that bin. ``lengths`` must be in descending order."""
    bins, offsets, bin_loads = [], [], []
    # Open bins indexed by remaining capacity, and a sorted list of those capacities.
    bins_by_free_space: dict[int, list[int]] = {}
    free_spaces: list[int] = []

    def add_to_bin(length: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length

    def register_open_bin(bin_id: int) -> None:
        free_space = capacity - bin_loads[bin_id]
        if free_space not in bins_by_free_space:
            bisect.insort(free_spaces, free_space)
        bins_by_free_space.setdefault(free_space, []).append(bin_id)

    def pop_best_fit_bin(length: int) -> int:
        index = bisect.bisect_left(free_spaces, length)
        if index == len(free_spaces):
            return len(bin_loads)
        bin_id = bins_by_free_space[free_spaces[index]].pop()
        if not bins_by_free_space[free_spaces[index]]:
            del bins_by_free_space[free_spaces.pop(index)]
        return bin_id

    num_large = sum(3 * length > capacity for length in lengths)
    for item, partner in enumerate(_match_large_items(lengths[:num_large], capacity)):
        add_to_bin(lengths[item], len(bin_loads) if partner is None else bins[partner])
    for bin_id in range(len(bin_loads)):
        register_open_bin(bin_id)
    for length in lengths[num_large:]:
        add_to_bin(length, pop_best_fit_bin(length))
        register_open_bin(bins[-1])
    return bins, offsets


def _match_large_items(lengths: list[int], capacity: int) -> list[int | None]:
    """For each item, return the index of the longer item whose bin it joins, or None.

    ``lengths`` must be in descending order. Anything that fits with one item also fits with every shorter
    one, so this greedy algorithm yields a maximum matching.
    """
    partners: list[int | None] = [None] * len(lengths)
    candidates: list[int] = []
    next_shortest = len(lengths) - 1
    for item, length in enumerate(lengths):
        if partners[item] is not None:
            continue
        while next_shortest > item and lengths[next_shortest] + length <= capacity:
            candidates.append(next_shortest)
            next_shortest -= 1
        while candidates and candidates[-1] <= item:
            candidates.pop()
        if candidates:
            partners[candidates.pop()] = item
    return partners
