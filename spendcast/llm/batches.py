"""Helpers for processing Arrow text batches as flat NumPy arrays in Python workers.

Variable-length rows are stored as one flat array of values plus ``offsets``, which holds the start index
of each row followed by the total length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from spendcast.session import setting

# Intermediate arrays use tens of bytes of memory per byte of text.
_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 3 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, in order. ``codes`` index into the ``vocabulary`` of distinct words."""

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, self.vocabulary)), np.uint64
        )[self.codes]


def split_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(_combine_chunks(texts).fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return EncodedWords(
        vocabulary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash for each span of consecutive word hashes, in constant time per span."""
    cumsums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=cumsums[1:])
    return (cumsums[starts + lengths] - cumsums[starts]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64), len(hashes)
    )[starts]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of a few megabytes at most. Longer texts are kept whole."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _SLICE_BYTES
    )
    return itertools.starmap(slice, itertools.pairwise(run_offsets(slice_ids).tolist()))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the size of Arrow batches sent to Python within a ``with`` block, as each has several off-heap copies."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each row to one binary value, which is far cheaper for Spark to move than arrays or exploded rows."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``pack`` into values and offsets."""
    packed = _combine_chunks(packed).cast(pa.large_binary())
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    byte_offsets = np.frombuffer(
        packed.buffers()[1], np.int64, len(packed) + 1, 8 * packed.offset
    )
    values = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
