"""Tests for language identification on held-out documents, known language mixtures and edge cases."""

import itertools
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from spendcast.llm import jobs
from spendcast.llm.language import (
    _estimate_shares,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_stored_rows,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne"],
    "bb": ["sch", "ung", "ter", "ne"],
    "cc": ["ди", "на", "ро"],
}


def make_synthetic_text(seed, **words):
    rng = random.Random(seed)
    parts = (
        "".join(rng.choices(SYLLABLES[lang], k=3))
        for lang, count in words.items()
        for _ in range(count)
    )
    return " ".join(parts)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, make_synthetic_text(seed, **{lang: 80}), lang)
        for lang in SYLLABLES
        for seed in range(9)
    ]
    return create_documents_df(
        spark, [*rows, (1, None, "xx"), (2, "123", "yy"), (3, "unlabelled words", None)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    result = jobs.identify_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_detects_languages_and_shares_in_multilingual_documents(spark, model):
    mixtures = [
        {"aa": 300},
        {"aa": 210, "bb": 90},
        {"cc": 150, "bb": 100, "aa": 50},
        {"bb": 499, "aa": 1},
    ]
    docs = create_documents_df(
        spark,
        [
            (i, make_synthetic_text(100 + i, **word_counts).upper())
            for i, word_counts in enumerate(mixtures)
        ],
    )
    result = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.languages for row in result] == [
        ["aa"],
        ["aa", "bb"],
        ["cc", "bb", "aa"],
        ["bb"],
    ]
    assert result[1].shares + result[2].shares == pytest.approx(
        [0.7, 0.3, 1 / 2, 1 / 3, 1 / 6], abs=0.02
    )
    assert [row.score for row in result] == pytest.approx([1, 0.7, 0.5, 1], abs=0.02)


def test_share_estimation_matches_grid_search_likelihood():
    likelihoods = (
        np.random.default_rng(0).random((2, 500)).astype(np.float32)
        ** np.float32([[2], [3]])
        + 0.001
    )
    sizes = np.array([1, 99, 400])
    grid = np.linspace(0, 1, 2001)[:, None]
    _, log_likelihoods = _estimate_shares(
        likelihoods, sizes, np.ones((2, 3)), np.full(3, -np.inf)
    )
    for log_likelihood, word_likelihoods in zip(
        log_likelihoods, np.split(likelihoods, [1, 100], axis=1)
    ):
        assert log_likelihood == pytest.approx(
            np.log(grid * word_likelihoods[0] + (1 - grid) * word_likelihoods[1])
            .sum(axis=1)
            .max(),
            abs=0.15,
        )


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, model
):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "kalo"), (None, "kalo")]
        ),
        "score",
    )
    result = identify_languages(docs, model).orderBy("doc_id").collect()
    assert model.languages == ("aa", "bb", "cc")
    undetermined_ids = [
        row.doc_id
        for row in result
        if (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    ]
    assert undetermined_ids == [0, 1, 2, 3, 6]
    assert [(row.lang_pred, row["a.b"]) for row in result[:2]] == [("aa", "mine")] * 2


def test_filter_drops_texts_without_known_dominant_language(spark, model):
    texts = [
        make_synthetic_text(1, aa=50),
        make_synthetic_text(2, aa=80, bb=20),
        make_synthetic_text(3, aa=40, bb=40, cc=40),
        "漢字",
        "12",
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "score", "document"
    )
    assert filter_known_languages(docs, model).orderBy(
        "doc_id"
    ).collect() == docs.orderBy("doc_id").head(2)


def test_bucket_count_is_independent_of_language_count(spark, labelled):
    small_model = fit_language_model(labelled, bits=9)
    assert small_model.log_probabilities.shape == (3, 512)
    assert (
        identify_languages(
            create_documents_df(spark, [(1, make_synthetic_text(50, bb=30))]),
            small_model,
        )
        .first()
        .lang_pred
        == "bb"
    )
    many_languages_df = create_documents_df(
        spark, [(i, "same words", f"l{i:02}") for i in range(40)]
    )
    tied_model = fit_language_model(many_languages_df)
    assert tied_model.log_probabilities.shape == (40, 1 << 18)
    assert identify_languages(many_languages_df, tied_model).first().lang_pred == "l00"
    with pytest.raises(ValueError, match="more than 39"):
        fit_language_model(many_languages_df, most_languages=39)


def test_script_without_spaces_is_weighted_by_length(spark):
    def make_han_text(seed, count):
        return "".join(
            random.Random(seed).choices(
                [chr(0x4E00 + code) for code in range(400)], k=count
            )
        )

    rows = [(seed, make_han_text(seed, 3000), "zh") for seed in range(20)] + [
        (20, make_synthetic_text(1, aa=5000), "aa")
    ]
    mixed_df = create_documents_df(
        spark, [(1, f"{make_han_text(99, 5249)} {make_synthetic_text(2, aa=8)}")]
    )
    prediction = identify_languages(
        mixed_df, fit_language_model(create_documents_df(spark, rows))
    ).first()
    assert prediction.lang_pred == "zh" and prediction.score > 0.8


@pytest.mark.parametrize("learned", [1, 2, 4])
def test_unknown_languages_and_random_letters_are_dropped(spark, sample_dir, learned):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "lang")
    languages = sorted({lang for _, _, lang in rows})[:learned]
    known_rows = [row for row in rows if row[2] in languages]
    unknown_texts = [
        "Вчера вечером мы долго гуляли по старому городу и разговаривали о книгах. "
        * 5,
        "Eilen illalla kävelimme pitkään vanhassa kaupungissa ja puhuimme kirjoista. "
        * 5,
        "".join(random.Random(0).choices(string.ascii_lowercase + " " * 5, k=2000)),
    ]
    model = fit_language_model(create_documents_df(spark, known_rows[50:]))
    docs = create_documents_df(
        spark, known_rows[:50] + [(-1, text) for text in unknown_texts]
    )
    retained_ids = [row.doc_id for row in filter_known_languages(docs, model).collect()]
    assert -1 not in retained_ids and len(retained_ids) >= 49
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} <= set(
        languages
    )


def reference_ngram_buckets(word):
    """Yield the hash buckets of the 1- to 4-grams ending at each letter and at the end-of-word marker."""
    code_points = [0, 0, 0, *map(ord, word), 0]
    for end in range(3, len(code_points)):
        state = 1
        for code_point in code_points[end::-1][:4]:
            state = (state + code_point) * 0x9E3779B1 % 2**32
            yield state >> 14
            state ^= state >> 15


def test_model_and_predictions_match_brute_force_reference(spark, labelled, model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for row in labelled.filter(labelled.lang.isin(*SYLLABLES)).collect():
        counts[row.lang].update(
            bucket
            for word in row.text.split()
            for bucket in reference_ngram_buckets(word)
        )
    seen_buckets = sorted(sum(counts.values(), Counter()))
    smoothed = np.array(
        [[counts[lang][bucket] + 0.5 for bucket in seen_buckets] for lang in SYLLABLES]
    )
    assert model.log_probabilities[:, seen_buckets] == pytest.approx(
        np.log(smoothed.T / smoothed.sum(axis=1)).T, abs=1e-5
    )

    def fit_subset(likelihoods, subset):
        shares, subset_likelihoods = (
            np.full(len(subset), 1 / len(subset)),
            likelihoods[:, subset],
        )
        for _ in range(300):
            shares = (
                subset_likelihoods * shares / (subset_likelihoods @ shares)[:, None]
            ).mean(axis=0)
        penalised_score = np.log(subset_likelihoods @ shares).sum() - 3 * np.log(
            len(subset_likelihoods) + 1
        ) * len(subset)
        return penalised_score, {
            model.languages[lang_index]: share
            for lang_index, share in zip(subset, shares)
        }

    count_combinations = itertools.product([0, 1, 2, 5, 60], [0, 3, 40], [1, 4, 90])
    texts = [
        make_synthetic_text(seed, **dict(zip(SYLLABLES, word_counts)))
        for seed, word_counts in enumerate(count_combinations)
    ]
    subsets = [
        list(subset)
        for size in (1, 2, 3)
        for subset in itertools.combinations(range(3), size)
    ]
    for row in identify_languages(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        log_likelihoods = np.array(
            [
                model.log_probabilities[:, [*reference_ngram_buckets(word)]].sum(1) / 4
                for word in row.text.split()
            ]
        )
        likelihoods = (
            np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) + 0.001
        )
        _, best_shares = max(
            (fit_subset(likelihoods, subset) for subset in subsets),
            key=lambda fit: fit[0],
        )
        assert dict(zip(row.languages, row.shares)) == pytest.approx(
            best_shares, abs=0.01
        )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
