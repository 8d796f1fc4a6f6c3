"""End-to-end pipeline tests on a corpus with injected test cases. All PII in the corpus is synthetic."""

import itertools
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from spendcast.llm.jobs import DOCUMENTS
from spendcast.llm.mixing import MixConfig
from spendcast.sources.staging import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_packing import get_validated_sequence_lengths, reference_chunks
from tests.llm.test_pii import plain_spans


def write_documents(spark, data_dir, rows):
    create_documents_df(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text", "lang", "source")
    longest_text = max(rows, key=lambda row: len(row[1]))[1]
    injected_rows = [
        (900, None),
        (901, "12 34"),
        (902, f"{longest_text} more"),
        (903, f"{longest_text[:300]} jo@example.com"),
    ]
    stage_outputs = []

    def materialize_and_capture(result, path):
        materialized_df = materialize(result, path=path)
        stage_outputs.append(materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "stage_and_release", materialize_and_capture)
    corpus_pipeline.run(
        spark,
        write_documents(spark, tmp_path, rows + injected_rows),
        MixConfig(entropy=0.99, max_epochs=1, budget=0.9),
    )
    *doc_outputs, pieces = stage_outputs
    assert all(
        list(output[0].asDict()) == list(DOCUMENTS.types) for output in doc_outputs
    )
    identified, deduplicated, redacted, mixed = (
        {row.doc_id: row.text for row in output} for output in doc_outputs
    )

    assert (
        not {900, 901} & identified.keys()
        and {902, 903} <= identified.keys()
        and len(identified) >= len(rows)
    )
    assert (
        deduplicated.keys()
        == {
            cluster_id
            for _, _, cluster_id, _ in brute_force_clusters(list(identified.items()))
        }
        and 902 not in deduplicated
    )
    assert redacted.keys() == deduplicated.keys() and redacted[903].endswith(" [EMAIL]")
    assert not any(map(plain_spans, redacted.values())) and all(
        row.n_chars == len(row.text) for row in doc_outputs[2]
    )
    assert (
        mixed.items() < redacted.items()
        and len(mixed) == len(doc_outputs[3]) > len(redacted) / 2
    )
    assert Counter(tuple(piece[:5]) for piece in pieces) == Counter(
        reference_chunks(mixed.items(), 4096)
    )
    get_validated_sequence_lengths(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 4096
    )


def test_mixing_preserves_balanced_corpus_and_downsamples_only_dominant_source(
    spark, sample_dir
):
    balanced_df = create_documents_df(
        spark,
        read_stored_rows(sample_dir, "documents", "doc_id", "text", "lang", "source"),
    )
    assert (
        corpus_pipeline.mix_sources(spark, balanced_df, sample_dir).count()
        == balanced_df.count()
    )
    skewed_df = spark.range(1400).selectExpr(
        "id AS doc_id", "'two words' AS text", "least(id DIV 100, 4) AS source"
    )
    source_counts = dict(
        corpus_pipeline.mix_sources(spark, skewed_df, sample_dir)
        .groupBy("source")
        .count()
        .collect()
    )
    shares = np.array(list(source_counts.values())) / sum(source_counts.values())
    assert [source_counts[source] for source in range(4)] == [100] * 4
    assert -shares @ np.log(shares) / np.log(5) == pytest.approx(
        corpus_pipeline.MIX.entropy, abs=0.001
    )


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(spark):
    rows = [
        (doc_id, text, "xx", "a")
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, " ".join(random_words(0, 200_000))]
        )
    ]
    rows += [rows[4], (None, "no id", None, None), (None, None, None, None)]
    conflicting_columns = [
        "document",
        "score",
        "component_id",
        "spans",
        "epoch",
        "progress",
        "n_tokens",
        "offset",
        "length",
    ]
    docs = materialize(
        with_conflicting_columns(
            create_documents_df(spark, rows).selectExpr("*", "0L AS n_chars"),
            *conflicting_columns,
        )
    )
    stage_outputs = [
        apply_stage(spark, docs, "unused").collect()
        for _, apply_stage in corpus_pipeline.STAGES
    ]
    for row in itertools.chain(*stage_outputs[:-1]):
        assert (
            list(row.asDict()) == docs.columns
            and row[:4] in rows
            and {row[name] for name in conflicting_columns} == {"mine"}
        )
    assert {7} <= {row.doc_id for row in stage_outputs[0]} <= {7, 8}
    assert list(map(len, stage_outputs[1:3])) == [len(rows) - 1, len(rows)]
    assert sum(piece.piece == 0 for piece in stage_outputs[-1]) == len(rows)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
