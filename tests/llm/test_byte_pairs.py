"""Test chunked byte-pair encoding against tiktoken on unchunked text, and the encode/decode round trip."""

import functools
import hashlib
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from spendcast.llm import byte_pairs, jobs
from spendcast.llm.byte_pairs import ChunkEncoder, ChunkingConfig, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
    collect_records,
    read_stored_rows,
    with_conflicting_columns,
)

# With this pattern, a chunk that starts inside a run of digits stays misaligned until the run ends.
DIGIT_TRIPLES_PATTERN = r"\p{N}{1,3}| ?\p{L}+|\s+(?!\S)|[\s\S]"
FRAGMENTS = [
    *"'slre1 \n\t\x1c!é漢😀\u088f",
    "'ll",
    "  ",
    " the",
    "7" * 40,
    "x" * 50,
    " " * 30,
    "<|endoftext|>",
]


@functools.cache
def vocabulary(pattern=byte_pairs.SPLIT_PATTERN):
    return Vocabulary.load(pattern=pattern)


@functools.cache
def whole_text_encoder(pattern):
    ranks = {token: rank for rank, token in enumerate(vocabulary().tokens.to_pylist())}
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@functools.cache
def chunk_encoder(pattern, chunking):
    return ChunkEncoder(vocabulary(pattern), chunking)


def expected_ids(text, pattern=byte_pairs.SPLIT_PATTERN):
    return np.array(
        whole_text_encoder(pattern).encode_ordinary(text or ""), "<u4"
    ).tobytes()


def encode_chunks(text, pattern, chunking):
    data = text.encode()
    encoder = chunk_encoder(pattern, chunking)
    starts = range(0, max(len(data) - chunking.overlap, 1), chunking.stride)
    chunks = [
        data[start : start + chunking.stride + chunking.overlap] for start in starts
    ]
    return [
        encoder.encode_chunk(chunk, index, index + 1 == len(chunks))
        for index, chunk in enumerate(chunks)
    ]


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=3), min_size=10, max_size=80
    ).map("".join),
    st.sampled_from([byte_pairs.SPLIT_PATTERN, DIGIT_TRIPLES_PATTERN]),
    st.sampled_from(
        [ChunkingConfig(4, 4), ChunkingConfig(13, 12), ChunkingConfig(40, 24)]
    ),
)
def test_token_ids_are_independent_of_chunk_boundaries(text, pattern, chunking):
    assert chunk_encoder(pattern, chunking).join(
        encode_chunks(text, pattern, chunking)
    ) == expected_ids(text, pattern)


def test_prose_chunks_merge_without_reencoding():
    chunks = encode_chunks(
        " it's ".join(random_words(1, 20_000)),
        byte_pairs.SPLIT_PATTERN,
        ChunkingConfig(),
    )
    assert len(chunks) > 10 and all(is_aligned for _, is_aligned in chunks)


def test_job_returns_digests_of_token_ids_and_decoded_text(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = jobs.digest_encoded_documents(spark, sample_dir)
    assert result_df.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("chunking", [ChunkingConfig(), ChunkingConfig(1000, 16)])
def test_edge_case_rows_round_trip(spark, chunking):
    long_text = " ".join(random_words(2, 200_000))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                "😀" * 9000 + " " * 40_000 + "end",
                "ab " * 338 + "cd",
                "ab " * 339,
            ]
        )
    ]
    rows += [
        (8, long_text),
        (8, long_text[::-1]),
        *[(None, long_text[:50_000]), (None, "aaaaa")] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "chunk", "origin", "token_ids"
    ).coalesce(2)
    encoded_df = with_conflicting_columns(
        byte_pairs.encode_documents(docs_df, vocabulary(), chunking), "decoded"
    )
    result = collect_records(byte_pairs.decode_documents(encoded_df, vocabulary()))
    assert Counter(
        (row["doc_id"], row["token_ids"], row["decoded"]) for row in result
    ) == Counter(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    assert all(
        row["n_tokens"] * 4 == len(row["token_ids"]) and row["original"] == "mine"
        for row in result
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert byte_pairs.encode_documents(
        docs_df, vocabulary()
    ).first().token_ids == expected_ids("a\N{REPLACEMENT CHARACTER}b")


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark):
    partial_emoji_ids = expected_ids("😀")[:4]
    encoded_df = create_df(
        spark, {"token_ids": pa.binary()}, [(partial_emoji_ids,), (None,), (b"",)]
    )
    decoded = [
        row["decoded"]
        for row in collect_records(
            byte_pairs.decode_documents(encoded_df, vocabulary())
        )
    ]
    assert decoded == ["😀".encode()[:3], None, b""]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary().decode(pa.array([np.array([50_256], "<u4").tobytes()]))


def test_pickled_encoder_works_without_package_installed(tmp_path):
    script = "import pickle, sys; new, known = pickle.load(sys.stdin.buffer); new(known).encode_chunk(b'a b', 0, True)"
    pickled = cloudpickle.dumps((ChunkEncoder, vocabulary()))
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_empty_input_returns_no_rows(spark):
    encoded_df = byte_pairs.encode_documents(
        create_documents_df(spark, []), vocabulary()
    )
    assert collect_records(byte_pairs.decode_documents(encoded_df, vocabulary())) == []
