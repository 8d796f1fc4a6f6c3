"""Test token ids against the tokenizer, and sequence packing against its invariants and a reference implementation."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendcast.llm import jobs
from spendcast.llm.packing import tokenize_into_pieces, pack_pieces, assign_bins
from spendcast.llm.tokens import DEFAULT_VOCABULARY, Encoder, WordIdCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)


def read_tokenizer_definition(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def get_validated_sequence_lengths(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return sorted(sequence_lengths.values())


def reference_sequence_lengths(lengths, capacity):
    large_lengths = [length for length in lengths if 3 * length > capacity]
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop(0))
        if paired_length := max(
            (length for length in large_lengths if length + bins[-1] <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            bins[-1] += paired_length
    for length in (length for length in lengths if 3 * length <= capacity):
        if best_fit := max(
            (load for load in bins if load + length <= capacity), default=0
        ):
            bins.remove(best_fit)
        bins.append(best_fit + length)
    return sorted(bins)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x1c",
            "\xa0",
            "~",
            "'s",
            "e",
            "\u0301",
            "Σ",
            "İ",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none() | st.lists(edge_cases | st.text(max_size=3)).map("".join),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize("change", ["none", "keeps case", "added word"])
def test_simple_words_match_full_tokenizer_ids(change):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    if change == "keeps case":
        tokenizer.normalizer = None
    if change == "added word":
        tokenizer.add_tokens(["ench"])
    stems = [
        "bench",
        "Bench",
        "BENCHmark",
        "\u212aelvin",
        "b2",
        "",
        *(f"{chr(code)}e{chr(code)}" for code in range(400)),
    ]
    suffixes = ["", ".", ",", "?!", "...", "'s", ".x"]
    text = " ".join(stem + suffix for stem in stems for suffix in suffixes)
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_assign_bins_matches_reference_pairing_and_best_fit(lengths):
    lengths.sort(reverse=True)
    assert get_validated_sequence_lengths(
        zip(*assign_bins(lengths, 30), lengths), 30
    ) == reference_sequence_lengths(lengths, 30)


def test_edge_case_rows_are_chunked_and_packed_across_shards(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *(" ".join(random_words(size, size)) for size in range(40)),
            ]
        )
    ]
    rows += [rows[12], (None, "no id")]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "length"),
        capacity=64,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces_df, "serial", "offset"), 64, shard_pieces=50
    ).collect()
    assert Counter(tuple(row[:5]) for row in packed) == Counter(
        reference_chunks(rows, 64)
    )
    assert {row.serial for row in packed} == {"mine"}
    get_validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed], 64
    )


def test_job_packs_into_near_minimal_sequence_count(spark, sample_dir):
    packed = jobs.pack_documents(spark, sample_dir).collect()
    expected = reference_chunks(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert sorted(tuple(row[:5]) for row in packed) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    sequence_lengths = get_validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed], 4096
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


def test_empty_input_returns_no_pieces_and_oversized_pieces_raise(spark):
    assert (
        pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_cache_collisions_never_return_wrong_ids():
    cache = WordIdCache(slots=8)
    ids_by_word = {f"wört{i}": b"%d" % i for i in range(200)}
    assert cache.recall([]) == [] and cache.recall(["wört0"]) == [None]
    for batch in ({}, dict(list(ids_by_word.items())[:3]), ids_by_word):
        cache.add(batch)
    cache_hits = {
        word: ids
        for word, ids in zip(ids_by_word, cache.recall(list(ids_by_word)))
        if ids is not None
    }
    assert len(cache_hits) == 8 and cache_hits.items() <= ids_by_word.items()
