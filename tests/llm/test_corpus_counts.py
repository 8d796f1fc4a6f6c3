"""Test the distributed count exchange, both direct and relayed, against a local count."""

from collections import Counter

import pyarrow as pa
import pytest

from spendcast.llm.batches import split_words
from spendcast.llm.corpus_counts import map_with_counts
from tests.llm.support import create_documents_df, random_words, collect_records


@pytest.mark.parametrize("direct_buckets", [1000, 4], ids=["direct", "relayed"])
def test_each_word_gets_its_corpus_frequency(spark, direct_buckets):
    def extract_keys(block):
        return split_words(block["text"]).hashes()

    def attach_counts(block, lookup_counts):
        offsets = pa.array(split_words(block["text"]).offsets, pa.int32())
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "uses": pa.ListArray.from_arrays(
                    offsets, lookup_counts(extract_keys(block))
                ),
            }
        )

    word_lists = [[], *(["everywhere", *random_words(seed, 30)] for seed in range(300))]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, word_lists)))
    counts_df = map_with_counts(
        docs_df,
        extract_keys,
        attach_counts,
        "doc_id BIGINT, uses ARRAY<BIGINT>",
        1500,
        1,
        direct_buckets,
    )
    word_counts = Counter(word for words in word_lists for word in words)
    expected = {
        doc_id: [word_counts[word] for word in words]
        for doc_id, words in enumerate(word_lists)
    }
    assert {
        row["doc_id"]: row["uses"] for row in collect_records(counts_df)
    } == expected
