"""Byte-level byte-pair encoding (BPE) and decoding, producing the same ids as ``tiktoken`` for the same ranks.

Long texts are split into overlapping chunks that are distributed across tasks. Each chunk is pre-tokenised
from its first character, which may fall inside a word. This affects only the first piece or two: the split
pattern has no lookbehind, so once adjacent chunks share a piece boundary, all later boundaries match too.

The *seam* of an overlap is a piece boundary near its midpoint, as computed by the later chunk. Both chunks
contain the overlap, so each can compute the seam independently. The earlier chunk checks that the seam is
also one of its own boundaries, and each chunk encodes the pieces between its two seams. If the check fails,
e.g. inside a word longer than the overlap, the text around that seam is pre-tokenised again when the chunks
are merged.

A text that fits in one chunk has no seam and is encoded without a shuffle.
"""

from __future__ import annotations

import base64
import bisect
import functools
import itertools
import operator
import os
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from spendcast.llm.batches import pack, release_memory, iter_text_slices, unpack
from spendcast.llm.columns import restore_original_columns, nest_original_columns
from spendcast.session import broadcast_with_code
from spendcast.sources.sizes import estimate_num_tasks

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for the default ranks: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID = np.dtype("<u4")
_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64
# Number of trailing pieces in a chunk that subsequent text can still change, e.g. 'l becoming 'll.
_UNSTABLE_TAIL_PIECES = 2
_UNICODE_NONCHARACTER = "\U0010ffff"
_STORED_BYTES_PER_TASK = 16 << 20

_ENCODED_CHUNK_SCHEMA = (
    "doc_id BIGINT, origin BIGINT, chunk_no INT, token_ids BINARY, in_step BOOLEAN"
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (null for unused ranks), and the pre-tokenisation pattern.

    The pattern must match every character and must not use lookbehind. ``newer_characters`` holds the characters
    that ``regex`` recognises but ``tiktoken`` does not yet; they must not be treated as letters or digits.
    """

    tokens: pa.Array
    pattern: str = SPLIT_PATTERN
    newer_characters: str = ""

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file of base64 tokens and ranks. Defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
        ranks_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in itertools.batched(ranks_file.read_bytes().split(), 2)
        }
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            pattern,
            _find_newer_unicode_chars(),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to its concatenated token bytes. Raises ``ValueError`` for an unknown id."""
        ids, offsets = unpack(token_ids, _TOKEN_ID)
        if (ids >= len(self.tokens)).any() or (
            tokens := self.tokens.take(ids)
        ).null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_offsets = unpack(tokens, np.uint8)
        return pack(data, token_offsets[offsets])


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``stride`` bytes and overlap by ``overlap`` bytes. Neither setting affects the token ids."""

    stride: int = 1 << 14
    overlap: int = 256

    def __post_init__(self):
        if not 4 <= self.overlap <= self.stride:
            raise ValueError(
                "the overlap must hold any one character, and be no longer than the stride"
            )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Tokenise each row's text into ``doc_id``, ``n_tokens`` and ``token_ids`` (packed little-endian uint32).

    Null or empty texts produce no ids, and long texts are never truncated. Special tokens are treated as ordinary
    text, and invalid UTF-8 is replaced with U+FFFD. Among pairs of equal rank, the leftmost merges first. Duplicate
    rows and rows with a null id each produce their own output row. Other columns are ignored.
    """
    get_vocabulary = broadcast_with_code(docs.sparkSession, vocabulary)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = functools.cache(lambda: ChunkEncoder(get_vocabulary(), chunking))
        for batch in batches:
            for row_slice in iter_text_slices(batch["chunk"]):
                chunk_columns = (
                    batch[row_slice]
                    .select(["chunk", "chunk_no", "is_last"])
                    .to_pydict()
                    .values()
                )
                ids, is_aligned = zip(*map(get_encoder().encode_chunk, *chunk_columns))
                keys = batch[row_slice].select(["doc_id", "origin", "chunk_no"])
                yield keys.append_column("token_ids", pa.array(ids)).append_column(
                    "in_step", pa.array(is_aligned)
                )
        get_encoder.cache_clear()
        release_memory()

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = functools.cache(lambda: ChunkEncoder(get_vocabulary(), chunking))
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (doc_id, _), doc_chunks in itertools.groupby(
            chunks, operator.itemgetter("doc_id", "origin")
        ):
            unique_chunks, num_copies = {}, 0
            for chunk in doc_chunks:
                unique_chunks[chunk["chunk_no"]] = chunk["token_ids"], chunk["in_step"]
                num_copies += chunk["chunk_no"] == 0
            merged = {
                "doc_id": pa.array([doc_id], pa.int64()),
                "token_ids": [get_encoder().join([*unique_chunks.values()])],
            }
            yield from itertools.repeat(pa.record_batch(merged), num_copies)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    is_long = f"octet_length(text) > {chunking.stride + chunking.overlap}"
    num_tasks = estimate_num_tasks(docs, _STORED_BYTES_PER_TASK)
    short_docs = _split_into_chunks(
        texts.filter(f"NOT {is_long}"), chunking, whole=True
    ).mapInArrow(encode_chunks, _ENCODED_CHUNK_SCHEMA)
    long_docs = (
        _split_into_chunks(texts.filter(is_long), chunking, whole=False)
        .repartition(num_tasks, "doc_id", "origin", "chunk_no")
        .mapInArrow(encode_chunks, _ENCODED_CHUNK_SCHEMA)
        .repartition(num_tasks, "doc_id", "origin")
        .sortWithinPartitions("doc_id", "origin", "chunk_no")
        .mapInArrow(merge_chunks, "doc_id BIGINT, token_ids BINARY")
    )
    n_tokens_expr = f"length(token_ids) DIV {_TOKEN_ID.itemsize} AS n_tokens"
    return (
        short_docs.select("doc_id", "token_ids")
        .union(long_docs)
        .selectExpr("doc_id", n_tokens_expr, "token_ids")
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of each row's ``token_ids``, or null if they are null.

    The bytes are valid UTF-8 unless the id sequence was cut mid-character. An unknown id fails the query.
    """
    get_vocabulary = broadcast_with_code(encoded_docs.sparkSession, vocabulary)

    @arrow_udf("BINARY")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = get_vocabulary()
        for ids in batches:
            yield pa.concat_arrays(
                [vocab.decode(ids[row_slice]) for row_slice in iter_text_slices(ids)]
            )

    decoded_df = nest_original_columns(encoded_docs).withColumn(
        "decoded", decode(expr("coalesce(original.token_ids, binary(''))"))
    )
    return restore_original_columns(
        decoded_df, decoded="IF(original.token_ids IS NULL, NULL, decoded)"
    )


class ChunkEncoder:
    """Pre-tokenises, encodes and merges chunks within a task."""

    def __init__(
        self, vocabulary: Vocabulary, chunking: ChunkingConfig = ChunkingConfig()
    ):
        self._vocabulary = vocabulary
        self._chunking = chunking
        self._find_pieces = regex.compile(vocabulary.pattern).findall
        self._newer = frozenset(vocabulary.newer_characters)
        self._stand_ins = dict.fromkeys(map(ord, self._newer), _UNICODE_NONCHARACTER)
        ranks = {
            token: rank
            for rank, token in enumerate(vocabulary.tokens.to_pylist())
            if token is not None
        }
        self._ids = _PieceIdCache(_build_bpe_encoder(r"(?s).+", ranks))

    def encode_chunk(
        self, chunk: bytes, chunk_no: int, is_last: bool
    ) -> tuple[bytes, bool]:
        """Return the token ids between the chunk's seams, and whether the end seam aligns with a piece boundary."""
        # A multi-byte character split by the chunk edge is dropped here; the adjacent chunk contains it in full.
        text = chunk.decode(errors="ignore")
        if chunk_no:
            text = text[
                self._seam(chunk[: self._chunking.overlap].decode(errors="ignore")) :
            ]
        pieces = self._split(text)
        if is_last:
            return self._encode(pieces), True
        overlap = chunk[self._chunking.stride :].decode(errors="ignore")
        seam = len(text) - len(overlap) + self._seam(overlap)
        stable_pieces, end = _stable_prefix(pieces, seam)
        return self._encode([*stable_pieces, text[end:seam]]), end == seam

    def join(self, chunks: Sequence[tuple[bytes, bool]]) -> bytes:
        """Concatenate the token ids of a text's chunks, re-encoding the text around misaligned seams."""
        merged_ids, pending_texts = [], []
        for (ids, is_aligned), (next_ids, _) in itertools.pairwise(
            [*chunks, (None, True)]
        ):
            if is_aligned and not pending_texts:
                merged_ids.append(ids)
                continue
            pending_texts.append(self._decode(ids))
            if next_ids is None:
                merged_ids.append(self._encode(self._split("".join(pending_texts))))
            elif is_aligned:
                text = "".join(pending_texts)
                stable_pieces, end = _stable_prefix(
                    self._split(text + self._decode(next_ids)), len(text)
                )
                merged_ids.append(self._encode(stable_pieces))
                pending_texts = [text[end:]] if end < len(text) else []
        return b"".join(merged_ids)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._newer.isdisjoint(text):
            return self._find_pieces(text)
        offsets = itertools.accumulate(
            map(len, self._find_pieces(text.translate(self._stand_ins))), initial=0
        )
        return [text[start:end] for start, end in itertools.pairwise(offsets)]

    def _seam(self, overlap: str) -> int:
        """Return the last stable piece boundary at or before the overlap's midpoint, as split by the later chunk."""
        return _stable_prefix(self._split(overlap), len(overlap) // 2)[1]

    def _encode(self, pieces: Sequence[str]) -> bytes:
        return b"".join(map(self._ids.__getitem__, pieces))

    def _decode(self, ids: bytes) -> str:
        return self._vocabulary.decode(pa.array([ids]))[0].as_py().decode()


class _PieceIdCache(dict):
    """Bounded cache of token ids by piece. Frequent pieces tend to appear early, so entries are never evicted."""

    def __init__(self, encode_fn: Callable[[str], list[int]]):
        super().__init__()
        self._merge = encode_fn

    def __missing__(self, piece: str) -> bytes:
        ids = array(_TOKEN_ID.char, self._merge(piece)).tobytes()
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _stable_prefix(pieces: list[str], limit: int) -> tuple[list[str], int]:
    """Return the leading pieces that end by ``limit`` and that subsequent text cannot change, and their end offset."""
    offsets = list(
        itertools.accumulate(map(len, pieces[:-_UNSTABLE_TAIL_PIECES]), initial=0)
    )
    count = bisect.bisect_right(offsets, limit) - 1
    return pieces[:count], offsets[count]


def _split_into_chunks(
    texts: DataFrame, chunking: ChunkingConfig, whole: bool
) -> DataFrame:
    """Split texts by byte offset, which takes constant time per chunk. With ``whole``, emit one chunk per text.

    ``origin`` distinguishes texts that share a ``doc_id``. It is deterministic and independent of row order, so
    task retries give the same value. It is salted with the input partition id, so that the copies of a heavily
    duplicated row do not all go to one task.
    """
    binary_df = texts.selectExpr("doc_id", "binary(make_valid_utf8(text)) AS data")
    if whole:
        return binary_df.selectExpr(
            "doc_id",
            "0L AS origin",
            "0 AS chunk_no",
            "data AS chunk",
            "true AS is_last",
        )
    starts_expr = f"sequence(1, greatest(length(data) - {chunking.overlap}, 1), {chunking.stride})"
    chunked_df = binary_df.selectExpr(
        "doc_id",
        "xxhash64(spark_partition_id(), data) AS origin",
        f"size({starts_expr}) AS chunk_count",
        f"transform({starts_expr}, start -> substring(data, start, {chunking.stride + chunking.overlap})) AS chunks",
    )
    return chunked_df.selectExpr(
        "* EXCEPT (chunks)", "posexplode_outer(chunks) AS (chunk_no, chunk)"
    ).selectExpr("* EXCEPT (chunk_count)", "chunk_no + 1 = chunk_count AS is_last")


def _build_bpe_encoder(
    pattern: str, ranks: dict[bytes, int]
) -> Callable[[str], list[int]]:
    """Return a function that BPE-encodes each match of ``pattern`` using the given merge ranks."""
    return tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _find_newer_unicode_chars() -> str:
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return bytes(
        _build_bpe_encoder(r"\p{Cn}", {bytes([code]): code for code in range(256)})(
            assigned_chars
        )
    ).decode()
