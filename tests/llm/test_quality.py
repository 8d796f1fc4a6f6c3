"""Test quality metrics against a pure Python reference, and host filtering on hosts of known quality."""

import re
from collections import Counter

import numpy as np
import pytest

from spendcast.llm import jobs
from spendcast.llm.quality import fit_beta_prior, extract_domain, evaluate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)


def reference_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (4, 5, 6, 20_000)),
        *(" ".join(random_words(seed, seed, vocabulary=3)) for seed in range(60)),
        "x\n \n \nx\nx\r\nx \n\n<#|>",
        " ".join(random_words(1, 5) + random_words(2, 40) + random_words(1, 5)),
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    result = evaluate_documents(
        with_conflicting_columns(
            create_documents_df(spark, rows), "words", "start", "host", "kept"
        )
    ).collect()
    assert Counter(tuple(row[:7]) for row in result) == Counter(
        reference_counts(*row) for row in rows
    )


def test_blocks_large_low_quality_host_but_not_host_with_few_samples(shuffling_spark):
    host_counts = {
        "spam": (80, 20),
        "unlucky": (2, 1),
        None: (30, 2),
        **{f"good{i}": (i % 9, 60) for i in range(30)},
    }
    texts = ("too short", " ".join(random_words(0, 30)))
    rows = [
        (0, text, None, host)
        for host in host_counts
        for text, count in zip(texts, host_counts[host])
        for _ in range(count)
    ]
    result = evaluate_documents(create_documents_df(shuffling_spark, rows)).collect()
    assert len(result) == len(rows)
    assert Counter(row.host for row in result if row.kept) == {
        host: host_counts[host][1] for host in host_counts.keys() - {"spam"}
    }
    failure_rates = {row.host: row.host_failure_rate for row in result}
    failures, sizes = np.array(
        [
            (n_failed, n_failed + n_passed)
            for host, (n_failed, n_passed) in host_counts.items()
            if host
        ]
    ).T
    alpha, beta = fit_beta_prior(
        len(sizes),
        sizes.sum(),
        failures.sum(),
        (sizes**2).sum(),
        (failures**2 / sizes).sum(),
    )
    assert [failure_rates[host] for host in host_counts if host] == pytest.approx(
        (failures + alpha) / (sizes + alpha + beta)
    )
    assert (
        failure_rates["unlucky"] < 0.5 < 0.7 < failure_rates["spam"] < 0.8
        and failure_rates["good0"] > 0
        and failure_rates[None] is None
    )


def test_fit_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = fit_beta_prior(
        len(sizes),
        sizes.sum(),
        failures.sum(),
        (sizes**2).sum(),
        (failures**2 / sizes).sum(),
    )
    assert prior == pytest.approx((2, 8), rel=0.05)


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80/",
        "not a url",
        None,
    ]
    docs = create_documents_df(
        spark, [(doc_id, "text", None, url) for doc_id, url in enumerate(urls)]
    )
    result = (
        evaluate_documents(docs, host=extract_domain("source"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.host for row in result] == ["example.org", "example.org", None, None]


def test_job_matches_reference_counts_and_keeps_high_quality_documents(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row for row in jobs.judge_quality(spark, sample_dir).collect()
    }
    expected = [
        reference_counts(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(tuple(row[:7]) for row in rows_by_id.values()) == sorted(expected)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    high_quality_rows = [
        rows_by_id[doc_id]
        for doc_id, quality in read_stored_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    ]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.98
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(create_documents_df(spark, [])).collect() == []
