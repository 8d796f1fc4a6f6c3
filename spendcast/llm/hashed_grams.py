"""Vectorized CRC-32 feature hashing of word n-grams for a batch of texts.

An n-gram is its words joined by spaces, so its CRC can be computed incrementally from that of its prefix. For a
*head* (frequent) word, the update never reads the bytes: CRC is linear, so it reduces to a table lookup by word
length and an XOR with the word's precomputed state. Frequent bigrams are looked up directly. For a *tail*
(infrequent) word, the CRC is computed over its bytes. Both paths match ``zlib.crc32`` exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendcast.llm.batches import sizes_to_offsets, pack, unpack

MAX_HEAD_WORD_LENGTH = 32

_SPACE = ord(" ")
# Words consist of digits, ASCII letters and non-ASCII bytes. This table lowercases A-Z and zeroes non-word bytes.
_NORMALIZATION_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else 0 for code in range(256)
).lower()
# Per-byte CRC lookup table. It accounts for zlib inverting the register before and after each update.
_CRC_TABLE = np.array([zlib.crc32(bytes([code])) for code in range(256)], np.uint32)


class WordBuffer(NamedTuple):
    """Tokenized texts: the concatenated word bytes, each word's byte offset and each text's word offset."""

    data: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def spelled(self) -> pa.Array:
        return pack(self.data, self.offsets)

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.text_offsets[1:], np.diff(self.text_offsets)) - np.arange(
            len(self.offsets) - 1
        )


def tokenize_words(texts: pa.Array) -> WordBuffer:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. A null text yields no words."""
    data, text_byte_offsets = unpack(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" "),
        np.uint8,
    )
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = normalized > 0
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    return WordBuffer(
        normalized[is_word_byte],
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, text_byte_offsets),
    )


class HeadVocabulary:
    """Precomputed CRC states for frequent words, and CRC states and buckets for their frequent bigrams."""

    def __init__(
        self, words: Iterable[bytes], pairs: Iterable[bytes], num_buckets: int
    ):
        word_ids = {word: word_id for word_id, word in enumerate(words)}
        in_vocab_pairs = [
            pair for pair in pairs if all(word in word_ids for word in pair.split(b" "))
        ]
        split_pairs = (pair.split(b" ") for pair in in_vocab_pairs)
        self.buckets = num_buckets
        self.words = pa.array(list(word_ids), pa.binary())
        self.pairs = pa.array(
            [
                word_ids[first] * len(word_ids) + word_ids[second]
                for first, second in split_pairs
            ],
            pa.int64(),
        )
        self._opening_states = _crc32_hashes(word_ids)
        self._following_states = _crc32_hashes(b" " + word for word in word_ids)
        self._pair_states = _crc32_hashes(in_vocab_pairs)
        self._pair_buckets = self._pair_states % num_buckets
        self._shifts = _build_crc_shift_tables(max(map(len, word_ids), default=0) + 1)

    def run_buckets(
        self, words: WordBuffer, max_ngram_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start word indices and hash buckets for each n-gram size from 1. N-grams never span texts."""
        word_ids = _lookup_indices(words.spelled(), self.words)
        starts = np.arange(len(word_ids))
        words_left = words.words_left()
        states = np.zeros(len(word_ids), np.uint32)
        head_indices, tail_indices = _split_hits_and_misses(word_ids)
        states[head_indices] = self._opening_states[word_ids[head_indices]]
        states[tail_indices] = _update_crc_with_words(
            states[tail_indices], words, tail_indices
        )
        yield starts, states % self.buckets
        for prefix_size in range(1, max_ngram_size):
            has_next_word = words_left[starts] > prefix_size
            starts = starts[has_next_word]
            states = states[has_next_word]
            buckets = np.empty_like(states)
            misses = slice(None)
            if prefix_size == 1:
                pair_ids = self._pair_numbers(word_ids[starts], word_ids[starts + 1])
                hits, misses = _split_hits_and_misses(pair_ids)
                states[hits] = self._pair_states[pair_ids[hits]]
                buckets[hits] = self._pair_buckets[pair_ids[hits]]
            states[misses] = self._continued(
                states[misses], words, starts[misses] + prefix_size, word_ids
            )
            buckets[misses] = states[misses] % self.buckets
            yield starts, buckets

    def _pair_numbers(
        self, first_ids: np.ndarray, second_ids: np.ndarray
    ) -> np.ndarray:
        pair_ids = np.full(len(first_ids), -1)
        both_in_head = np.flatnonzero((first_ids >= 0) & (second_ids >= 0))
        pair_ids[both_in_head] = _lookup_indices(
            pa.array(
                first_ids[both_in_head].astype(np.int64) * len(self.words)
                + second_ids[both_in_head]
            ),
            self.pairs,
        )
        return pair_ids

    def _continued(
        self,
        states: np.ndarray,
        words: WordBuffer,
        positions: np.ndarray,
        word_ids: np.ndarray,
    ) -> np.ndarray:
        """Return each CRC state updated with a space and the word at the corresponding position."""
        head_indices, tail_indices = _split_hits_and_misses(word_ids[positions])
        result = np.empty_like(states)
        prefix_states = states[head_indices]
        head_positions = positions[head_indices]
        table_offsets = (
            words.offsets[head_positions + 1] - words.offsets[head_positions] + 1
        ) * 256
        updated_states = self._following_states[word_ids[head_positions]]
        for byte_index, table in enumerate(self._shifts):
            updated_states ^= table[
                table_offsets + (prefix_states >> 8 * byte_index & 0xFF)
            ]
        result[head_indices] = updated_states
        result[tail_indices] = _update_crc_with_words(
            _update_crc_with_byte(states[tail_indices], _SPACE),
            words,
            positions[tail_indices],
        )
        return result


def _crc32_hashes(ngrams: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, ngrams), np.uint32)


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


def _split_hits_and_misses(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(ids >= 0), np.flatnonzero(ids < 0)


def _update_crc_with_byte(
    states: np.ndarray, byte_values: np.ndarray | int
) -> np.ndarray:
    return _CRC_TABLE[states.astype(np.uint8) ^ byte_values] ^ states >> 8


def _build_crc_shift_tables(max_bytes: int) -> np.ndarray:
    """Build a lookup table for each of the four bytes of a CRC state.

    Entry ``256 * length + value`` is that byte's contribution to the CRC after ``length`` more input bytes.
    """
    shifted = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    for _ in range(max_bytes):
        shifted.append(_update_crc_with_byte(shifted[-1], 0) ^ _CRC_TABLE[0])
    return np.concatenate(shifted, axis=1)


def _update_crc_with_words(
    states: np.ndarray, words: WordBuffer, positions: np.ndarray
) -> np.ndarray:
    """Return each CRC state updated with the word at the corresponding position.

    Words are sorted by length, so those with bytes left to process always form a suffix of the array.
    """
    lengths = np.minimum(
        words.offsets[positions + 1] - words.offsets[positions],
        MAX_HEAD_WORD_LENGTH + 1,
    ).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    sorted_states = states[order]
    starts = words.offsets[positions[order]]
    *finished_counts, first_long_index, _ = np.cumsum(
        np.bincount(lengths, minlength=MAX_HEAD_WORD_LENGTH + 2)
    )
    for byte_index, num_finished in enumerate(finished_counts):
        sorted_states[num_finished:] = _update_crc_with_byte(
            sorted_states[num_finished:], words.data[byte_index:][starts[num_finished:]]
        )
    for index in range(first_long_index, len(order)):
        remaining_bytes = words.data[
            starts[index]
            + MAX_HEAD_WORD_LENGTH : words.offsets[positions[order[index]] + 1]
        ]
        sorted_states[index] = zlib.crc32(remaining_bytes, sorted_states[index])
    result = np.empty_like(sorted_states)
    result[order] = sorted_states
    return result
