"""Tests that the sampling exponent meets its targets and that sampled documents fit their token budgets."""

import itertools
import math
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash

from spendcast.llm import jobs
from spendcast.llm.mixing import MixConfig, choose_exponent, mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    read_stored_rows,
    with_conflicting_columns,
)

SIZES = np.array([1e6, 1e4, 1e3])
NUMBERS = np.array([1.0, 3.0, 2.0])


def compute_mix_metrics(config):
    """Return the normalised entropy of the source weights and the maximum number of epochs over any source."""
    sizes = np.repeat(SIZES, NUMBERS.astype(int))
    weights = sizes ** choose_exponent(SIZES, NUMBERS, config)
    weights /= weights.sum()
    return (
        -weights @ np.log(weights) / math.log(6),
        (weights * config.budget * sizes.sum() / sizes).max(),
    )


def make_skewed_corpus():
    sources = ["hot"] * 900 + ["middle"] * 200 + ["small"] * 40 + [None] * 30
    return [
        (doc_id, "word " * (1 + doc_id * 7 % 50), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    assert compute_mix_metrics(MixConfig(entropy=0.8, max_epochs=1000))[
        0
    ] == pytest.approx(0.8)
    entropy, epochs = compute_mix_metrics(MixConfig(entropy=0.8, max_epochs=4))
    assert entropy < 0.8 and epochs == pytest.approx(4)
    assert choose_exponent(SIZES, NUMBERS, MixConfig(entropy=0.01)) == 1
    assert choose_exponent(
        SIZES, NUMBERS, MixConfig(entropy=1, max_epochs=1000)
    ) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=5)


def test_sources_fill_budgets_epoch_by_epoch_regardless_of_partitioning(
    spark, shuffling_spark
):
    rows = make_skewed_corpus()
    config = MixConfig(entropy=0.9, block_tokens=500)
    sampled = (
        mix_sources(create_documents_df(spark, rows), config)
        .orderBy("progress", "doc_id")
        .collect()
    )
    total_tokens = sum(len(text.split()) for _, text, _, _ in rows)
    weights = {row.source: row.source_weight for row in sampled}
    assert sum(weights.values()) == pytest.approx(1)
    sample_counts = Counter(row.doc_id for row in sampled)
    for source, weight in weights.items():
        source_rows = [row for row in sampled if row.source == source]
        assert (
            -1 < weight * total_tokens - sum(row.n_tokens for row in source_rows) < 50
        )
        assert sum(
            row.n_tokens for row in source_rows if row.progress < 0.5
        ) == pytest.approx(weight * total_tokens / 2, rel=0.5)
        epoch_counts = [sample_counts[row[0]] for row in rows if row[3] == source]
        assert max(epoch_counts) - min(epoch_counts) <= 1 and max(epoch_counts) <= 4
    assert 0 <= sampled[0].progress and sampled[-1].progress <= 1
    assert (
        len(list(itertools.groupby(row.source for row in sampled))) < len(sampled) / 8
    )
    rerun_df = mix_sources(
        create_documents_df(shuffling_spark, rows[::-1]).repartition(3), config
    )
    assert {(row.doc_id, row.epoch) for row in rerun_df.collect()} == {
        (row.doc_id, row.epoch) for row in sampled
    }


def test_proportional_mix_samples_edge_case_rows_once(spark):
    rows = [(doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[4], (None, "no id", None, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (99, "", None, "wordless")]),
        "epoch",
        "draw",
        "stop",
    )
    sampled = mix_sources(docs, MixConfig(entropy=0)).collect()
    assert Counter(tuple(row[:4]) for row in sampled) == Counter(rows)
    assert {(row.epoch, row.draw, row.stop) for row in sampled} == {(0, "mine", "mine")}


def reference_xxhash64(*values):
    """Return Spark's xxhash64 of the byte-encoded values as an unsigned integer."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def plain_draw(source, docs, budget):
    """Yield (doc_id, epoch) from (doc_id, token count) pairs in shuffled blocks until the next would exceed the budget."""
    num_blocks = math.ceil(
        sum(n_tokens for _, n_tokens in docs) / MixConfig.block_tokens
    )

    def sort_key(doc_id, epoch):
        doc_hash = reference_xxhash64(struct.pack("<i", 0), struct.pack("<q", doc_id))
        block = (doc_hash - (doc_hash >> 63 << 64)) % num_blocks
        return (
            reference_xxhash64(
                source.encode(), struct.pack("<i", epoch), struct.pack("<q", block)
            ),
            doc_hash,
        )

    for epoch in itertools.count():
        for doc_id, n_tokens in sorted(docs, key=lambda doc: sort_key(doc[0], epoch)):
            if (budget := budget - n_tokens) < 0:
                return
            yield doc_id, epoch


def test_job_rebalances_sources_and_matches_reference_sampler(spark, sample_dir):
    docs_by_source = {}
    for doc_id, source, text in read_stored_rows(
        sample_dir, "documents", "doc_id", "source", "text"
    ):
        docs_by_source.setdefault(source, []).append(
            (doc_id, len(WORD_PATTERN.findall(text)))
        )
    sizes = np.array(
        [
            float(sum(n_tokens for _, n_tokens in docs))
            for docs in docs_by_source.values()
        ]
    )
    exponent = choose_exponent(
        sizes, np.ones(len(sizes)), MixConfig(jobs.NEAR_DUPLICATE_SIMILARITY)
    )
    weights = sizes**exponent / (sizes**exponent).sum()
    assert exponent < 0.5 and -weights @ np.log(weights) == pytest.approx(
        jobs.NEAR_DUPLICATE_SIMILARITY * math.log(len(sizes))
    )

    sampled = jobs.mix_sources(spark, sample_dir).collect()
    expected_samples = map(
        plain_draw,
        docs_by_source,
        docs_by_source.values(),
        np.round(weights * sizes.sum()),
    )
    assert sorted((row.doc_id, row.epoch) for row in sampled) == sorted(
        itertools.chain(*expected_samples)
    )
    sampled_sizes = np.array(
        [
            sum(row.n_tokens for row in sampled if row.source == source)
            for source in docs_by_source
        ]
    )
    assert (
        0.95 * sizes.sum() < sampled_sizes.sum() <= sizes.sum()
        and sampled_sizes.std() < sizes.std() / 2
    )


@pytest.mark.parametrize("entropy", [0.3, 0.9])
def test_without_budget_only_overrepresented_sources_are_downsampled(spark, entropy):
    rows = make_skewed_corpus()
    sampled = mix_sources(
        create_documents_df(spark, rows), MixConfig(entropy, max_epochs=1, budget=None)
    ).collect()
    assert (
        len({row.doc_id for row in sampled}) == len(sampled)
        and sum(row.source is None for row in sampled) == 30
    )
    assert (len(sampled) == len(rows)) == (entropy == 0.3)
    total_tokens = sum(row.n_tokens for row in sampled)
    for source, weight in {row.source: row.source_weight for row in sampled}.items():
        assert sum(
            row.n_tokens for row in sampled if row.source == source
        ) / total_tokens == pytest.approx(weight, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, [])).collect() == []
