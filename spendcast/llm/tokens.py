"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendcast.llm.batches import release_memory, split_words, unpack

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_ID = np.dtype("<u4")

_MAX_CACHE_BYTES = 16 << 20
_CACHE_SLOTS = 1 << 21
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_TRAILING_PUNCTUATION = ".,!?;:"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_PROBES = [
    word + mark
    for word in ("a", "The", "QUICK", _LETTERS * 2)
    for mark in ("", *_TRAILING_PUNCTUATION)
]
_SPACING_PROBE = " One  word,\tthen\n\nit's 2 more ~ "


def distribute_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a factory that each task calls to create its encoder.

    Defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    vocabulary_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    broadcast_json = spark.sparkContext.broadcast(
        vocabulary_path.read_text(encoding="utf-8")
    )
    return lambda: Encoder(broadcast_json.value)


class WordIdCache:
    """Cache of token ids by word, stored in flat arrays that use a quarter of the memory of a dict.

    A word is cached only if its hash slot is free. Frequent words tend to appear early, so no eviction is needed.
    """

    def __init__(self, slots: int = _CACHE_SLOTS):
        self._places = np.zeros(slots, np.int32)
        self._words = pa.nulls(1, pa.string())
        self._ids = pa.nulls(1, pa.binary())

    def recall(self, words: list[str]) -> list[bytes | None]:
        """Return the token ids of each word, or None on a cache miss."""
        indices = self._places[self._slots_of(words)]
        is_hit = pc.equal(self._words.take(indices), pa.array(words, pa.string()))
        return (
            self._ids.take(pc.if_else(is_hit, indices, 0))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def add(self, ids_by_word: dict[str, bytes]) -> None:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            return
        words = list(ids_by_word)
        ids = list(ids_by_word.values())
        slots = self._slots_of(words)
        is_free = self._places[slots] == 0
        self._places[slots[is_free]] = len(self._words) + np.arange(is_free.sum())
        self._words = pa.concat_arrays(
            [self._words, pa.array(words, pa.string()).filter(is_free)]
        )
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(ids, pa.binary()).filter(is_free)]
        )

    def _slots_of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)) % len(self._places)


class Encoder:
    """Produces the same ids as the tokenizer with added special tokens, padding and truncation disabled.

    A tokenizer that discards whitespace encodes each word independently, so each distinct word is encoded
    once and cached, which saves most of the work. If its preprocessing also only lowercases alphabetic words and
    splits off trailing punctuation, those words go directly to its model, at a third of the cost. Any other
    tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        release_memory()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordIdCache()
        probe_ids, separator_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, _SEPARATOR, *_SPACING_PROBE.split()]
        )
        self._separator = np.frombuffer(separator_ids, TOKEN_ID)
        self._by_word = probe_ids == b"".join(word_ids) and len(self._separator) == 1
        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = {
            ord(letter): self._spelled_for_model(letter) for letter in _LETTERS
        }
        self._marks = dict(
            zip(_TRAILING_PUNCTUATION, self._encode_each(list(_TRAILING_PUNCTUATION)))
        )
        self._by_model = self._by_word and self._model_takes_plain_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null texts produce no tokens."""
        if not self._by_word:
            ids = [
                self._encode_each([text])[0] for text in texts.fill_null("").to_pylist()
            ]
            return unpack(pa.array(ids, pa.binary()), TOKEN_ID)
        words = split_words(texts)
        ids, word_offsets = unpack(
            pa.array(self._look_up(words.vocabulary), pa.binary()).take(words.codes),
            TOKEN_ID,
        )
        return ids, word_offsets[words.offsets]

    def _spelled_for_model(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _model_takes_plain_words(self) -> bool:
        added_stems = (
            token.content.rstrip(_TRAILING_PUNCTUATION)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        fast_path_ids = [
            self._encode_plain(stem) + punct_ids
            for stem, punct_ids in map(self._stem_and_mark, _PLAIN_PROBES)
        ]
        return fast_path_ids == self._encode_each(_PLAIN_PROBES) and all(
            stem and not stem.isalpha() for stem in added_stems
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        word_ids = self._memory.recall(words)
        miss_indices = [index for index, ids in enumerate(word_ids) if ids is None]
        stem_punct_pairs = [
            self._stem_and_mark(words[index]) if self._by_model else (words[index], b"")
            for index in miss_indices
        ]
        stems = list(dict(stem_punct_pairs))
        ids_by_stem = dict(zip(stems, self._memory.recall(stems)))
        ids_by_stem |= self._learn(
            [stem for stem, ids in ids_by_stem.items() if ids is None]
        )
        for index, (stem, punct_ids) in zip(miss_indices, stem_punct_pairs):
            word_ids[index] = ids_by_stem[stem] + punct_ids
        return word_ids

    def _learn(self, stems: list[str]) -> dict[str, bytes]:
        ids_by_stem = {
            stem: self._encode_plain(stem)
            for stem in stems
            if self._by_model and not stem.lstrip(_LETTERS)
        }
        for batch in itertools.batched(
            [stem for stem in stems if stem not in ids_by_stem], _WORDS_PER_CALL
        ):
            ids_by_stem.update(zip(batch, self._encode_words(list(batch))))
        self._memory.add(ids_by_stem)
        return ids_by_stem

    def _stem_and_mark(self, word: str) -> tuple[str, bytes]:
        """Split a word of Latin-1 letters into a lowercase stem and trailing punctuation ids. Leave others unchanged."""
        punct_ids = self._marks.get(word[-1], b"")
        stem = word[:-1] if punct_ids else word
        return (
            (word, b"")
            if not stem or stem.lstrip(_LETTERS)
            else (stem.lower(), punct_ids)
        )

    def _encode_plain(self, stem: str) -> bytes:
        tokens = self._tokenize(
            stem if stem.isascii() else stem.translate(self._spellings)
        )
        return array(TOKEN_ID.char, [token.id for token in tokens]).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words as one joined string, which is twice as fast. Fall back if any yields the separator id."""
        (joined_ids,) = self._encode_each([f" {_SEPARATOR} ".join([*words, ""])])
        ends = (
            np.flatnonzero(np.frombuffer(joined_ids, TOKEN_ID) == self._separator)
            * TOKEN_ID.itemsize
        ).tolist()
        if len(ends) != len(words):
            return self._encode_each(words)
        return [
            joined_ids[prev_end + TOKEN_ID.itemsize : end]
            for prev_end, end in zip([-TOKEN_ID.itemsize, *ends], ends)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]
