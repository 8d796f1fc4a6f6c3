"""Language identification that models each document as a mixture of languages.

Each language is a distribution over character n-grams. Text is split into *segments*: words, with long words
split into chunks of about eight letters, so that scripts without spaces also contribute evidence in proportion to
their length. Expectation-maximisation (EM) estimates the mixture weights, the fraction of segments in each language.
Languages are then added to the document's set in descending order of weight, but only if they improve the likelihood
by more than a penalty. This follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents" (2014).

The mixture only compares the trained languages with each other. To detect unknown languages, each one also has a
uniform *background* model, whose n-gram probability is somewhat below what the language assigns to its own text.
A segment is *recognised* if it is more likely under some language than under that language's background model.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from spendcast.functions.sql import named_columns
from spendcast.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    offsets_to_row_indices,
    limit_arrow_batch_size,
    split_words,
    iter_text_slices,
)
from spendcast.llm.columns import restore_original_columns, nest_original_columns

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_LANGUAGES = 256
LANGUAGE_PENALTY = 3.0
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 4
_SEGMENT_LETTERS = 8
_SMOOTHING = 0.5
# Interpolates the background log-probability between a language's own text (0) and random n-grams (1).
_BACKGROUND_DEPTH = 0.25
# Names and loanwords occur in every language, so no single word should be able to rule a language out.
_OUTLIER_WORD_PROBABILITY = 1e-3
# EM stops once the log-likelihood is provably within this many nats of its maximum, plus a per-segment tolerance.
_TOLERANCE = 0.1
_TOLERANCE_PER_SEGMENT = 1e-4

_MIXTURE_SCHEMA = (
    "lang_pred STRING, score DOUBLE, languages ARRAY<STRING>, shares ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language (rows) and n-gram hash bucket (columns), plus each language's background value."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    backgrounds: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    bits: int = BUCKET_BITS,
    most_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the n-gram counts of all rows with non-null ``text`` and ``lang``, including duplicates.

    Each language uses ``2 ** bits`` hash buckets (1 MB by default), regardless of corpus size. To bound the size of
    the broadcast model, ``ValueError`` is raised if there are more than ``most_languages`` distinct labels.
    """
    labelled_docs = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    languages = tuple(
        sorted(
            row.lang
            for row in labelled_docs.select("lang").distinct().head(most_languages + 1)
        )
    )
    if len(languages) > most_languages:
        raise ValueError(f"lang has more than {most_languages} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << bits))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for text_slice in iter_text_slices(texts):
                    words = split_words(texts[text_slice])
                    buckets, word_indices = _hash_char_ngrams(words.vocabulary, bits)
                    frequencies = np.tile(
                        np.bincount(words.codes)[word_indices], _MAX_NGRAM_LENGTH
                    )
                    counts[languages.index(language.as_py())] += np.bincount(
                        buckets.ravel(), frequencies, 1 << bits
                    )
            release_memory()
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.ravel()[nonzero_indices]}
        )

    totals = (
        labelled_docs.mapInArrow(count_ngrams, "cell BIGINT, uses DOUBLE")
        .groupBy("cell")
        .agg(*named_columns(uses="sum(uses)"))
    )
    with limit_arrow_batch_size(labelled_docs.sparkSession):
        totals = totals.toArrow()
    counts = np.zeros((len(languages), 1 << bits))
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    has_ngrams = counts.any(axis=1)
    seen_buckets = counts.any(axis=0)
    counts = counts[has_ngrams]
    smoothed_totals = (counts[:, seen_buckets] + _SMOOTHING).sum(axis=1, keepdims=True)
    # Buckets never seen in training get the same low probability in every language.
    log_probabilities = np.log(
        (counts + _SMOOTHING)
        / np.where(seen_buckets, smoothed_totals, smoothed_totals.max(initial=1))
    )
    # Use leave-one-out counts to estimate each language's mean log-probability on unseen text.
    loo_log_probs = (
        counts * np.log(((counts - 1).clip(min=0) + _SMOOTHING) / smoothed_totals)
    ).sum(axis=1) / counts.sum(axis=1)
    backgrounds = loo_log_probs - _BACKGROUND_DEPTH * (
        loo_log_probs - log_probabilities.mean(axis=1)
    )
    trained_languages = tuple(
        language for language, is_trained in zip(languages, has_ngrams) if is_trained
    )
    return LanguageModel(
        trained_languages, log_probabilities.astype(np.float32), backgrounds
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``languages`` and ``shares`` columns, predicted from ``text`` only.

    ``languages`` lists the selected languages by descending mixture weight (``shares``), and ``lang_pred`` is the
    first of them. Each additional language must improve the log-likelihood by ``penalty`` times the log of the
    segment count. ``score`` is the largest weight for a multilingual text, or the language's posterior probability
    for a monolingual one, multiplied by the fraction of letters in recognised segments. Text in an unknown language
    therefore scores near 0.

    Ties are broken by language name. Texts are never truncated, and duplicate rows get identical results. Texts
    that are null or contain no letters are labelled ``und`` with a score of 0, as are all texts if the model has
    no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities, model.backgrounds)
    )

    @arrow_udf(_MIXTURE_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            _predict_mixtures(texts[text_slice], *broadcast_model.value, penalty)
            for text_slice in iter_text_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    predictions = nest_original_columns(docs).withColumn(
        "mixture", predict(expr("string(original.text)"))
    )
    return restore_original_columns(
        predictions,
        **{
            name: f"mixture.{name}"
            for name in ("lang_pred", "score", "languages", "shares")
        },
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text is mostly in one language known to the model, leaving their columns unchanged."""
    predictions = identify_languages(
        docs.selectExpr("struct(*) AS document", "text"), model
    )
    return predictions.filter(f"size(languages) > 0 AND score >= {min_score}").select(
        "document.*"
    )


def _hash_char_ngrams(words: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at or just after each letter.

    Returns the hash buckets, with one row per n-gram length, and the word index of each position.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        padding.join(["", *words, ""]).encode("utf-32-le"), np.uint32
    )
    lowercase_map = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] == "L":
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_map[code_points]
    ends = np.flatnonzero(letters[1:] | letters[:-1]) + 1
    word_indices = offsets_to_row_indices(
        sizes_to_offsets(np.fromiter(map(len, words), np.int64) + len(padding))
    )[ends - len(padding)]
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(ends)), np.uint32)
    hash_state = np.ones(len(ends), np.uint32)
    for lag in range(_MAX_NGRAM_LENGTH):
        hash_state = (hash_state + letters[ends - lag]) * np.uint32(0x9E3779B1)
        buckets[lag] = hash_state >> (32 - bits)
        hash_state ^= hash_state >> 15
    return buckets, word_indices


def _predict_mixtures(
    texts: pa.Array,
    languages: tuple[str, ...],
    log_probabilities: np.ndarray,
    backgrounds: np.ndarray,
    penalty: float,
) -> pa.Array:
    weights = np.zeros((len(texts), len(languages) + 1))
    scores = np.zeros(len(texts))
    if languages:
        likelihoods, n_segments, recognised_ratio = _segment_likelihoods(
            texts, log_probabilities, backgrounds
        )
        if n_segments.any():
            weights[n_segments > 0, 1:], scores[n_segments > 0] = _select_languages(
                likelihoods, n_segments[n_segments > 0], penalty
            )
        scores *= recognised_ratio
    labels = pa.array([UNDETERMINED, *languages])
    order = np.argsort(-weights, axis=1, kind="stable")
    weights = np.take_along_axis(weights, order, axis=1)
    offsets = pa.array(sizes_to_offsets((weights > 0).sum(axis=1)), pa.int32())
    fields = {
        "lang_pred": labels.take(order[:, 0]),
        "score": pa.array(scores),
        "languages": pa.ListArray.from_arrays(offsets, labels.take(order[weights > 0])),
        "shares": pa.ListArray.from_arrays(offsets, weights[weights > 0]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _segment_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray, backgrounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each segment's likelihoods relative to its most likely language.

    Also returns each text's segment count and the fraction of its letters in recognised segments.
    """
    words = split_words(texts)
    buckets, word_indices = _hash_char_ngrams(
        words.vocabulary, log_probabilities.shape[1].bit_length() - 1
    )
    n_ngrams = np.bincount(word_indices, minlength=len(words.vocabulary))
    segments_per_word = np.maximum(
        (n_ngrams + _SEGMENT_LETTERS // 2) // _SEGMENT_LETTERS, n_ngrams > 0
    )
    word_offsets = sizes_to_offsets(segments_per_word)
    segment_ids = (
        word_offsets[word_indices]
        + concat_ranges(np.zeros_like(n_ngrams), n_ngrams)
        * segments_per_word[word_indices]
        // n_ngrams[word_indices]
    )
    # Each n-gram length covers the whole segment, so average over lengths to avoid counting evidence repeatedly.
    log_likelihoods = np.array(
        [
            np.bincount(segment_ids, row[buckets].mean(axis=0))
            for row in log_probabilities
        ]
    )
    likelihoods = (
        np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        + _OUTLIER_WORD_PROBABILITY
    ).astype(np.float32)
    lengths = np.bincount(segment_ids)
    recognised_lengths = lengths * (
        log_likelihoods > backgrounds[:, None] * lengths
    ).any(axis=0)

    text_segments = concat_ranges(
        word_offsets[words.codes], segments_per_word[words.codes]
    )
    offsets = sizes_to_offsets(segments_per_word[words.codes])[words.offsets]
    n_recognised, n_total = (
        np.diff(sizes_to_offsets(counts[text_segments])[offsets])
        for counts in (recognised_lengths, lengths)
    )
    return (
        likelihoods.take(text_segments, axis=1),
        np.diff(offsets),
        n_recognised / n_total.clip(min=1),
    )


def _select_languages(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's language set by penalised likelihood, and return its mixture weights and score."""
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), sizes_to_offsets(n_segments)[:-1], axis=1
    ).astype(np.float64)
    best_loglik = monolingual_loglik.max(axis=0)
    weights = (
        np.arange(len(monolingual_loglik))[:, None] == monolingual_loglik.argmax(axis=0)
    ).astype(np.float64)
    scores = 1 / np.exp(monolingual_loglik - best_loglik).sum(axis=0)

    cost = penalty * np.log(n_segments + 1)
    full_weights, full_loglik = _estimate_shares(
        likelihoods, n_segments, np.ones_like(weights), best_loglik + cost
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for n_extra in range(1, len(monolingual_loglik)):
        # The mixture of all languages gives an upper bound on the likelihood of any subset.
        allowed = (ranks <= n_extra) & (full_loglik - n_extra * cost > best_loglik)
        if not allowed.any():
            break
        trial_weights, loglik = _estimate_shares(
            likelihoods, n_segments, allowed, best_loglik + n_extra * cost
        )
        improved = loglik - n_extra * cost > best_loglik
        best_loglik[improved] = (loglik - n_extra * cost)[improved]
        weights[:, improved], scores[improved] = trial_weights[
            :, improved
        ], trial_weights[:, improved].max(axis=0)
    return weights.T, scores


def _estimate_shares(
    likelihoods: np.ndarray,
    n_segments: np.ndarray,
    allowed: np.ndarray,
    target_loglik: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages for all texts at once, returning mixture weights and log-likelihoods.

    The log-likelihood is concave in the weights, so its gradient bounds the remaining improvement. Iteration stops
    for a text once that bound is within tolerance or too small to reach ``target_loglik``.
    """
    weights = allowed / allowed.sum(axis=0).clip(min=1)
    loglik = np.full(len(n_segments), -np.inf)
    text_indices = np.arange(len(n_segments))
    active = allowed.any(axis=0)
    while active.any():
        if not active.all():
            likelihoods = likelihoods.compress(np.repeat(active, n_segments), axis=1)
            text_indices, n_segments = text_indices[active], n_segments[active]
        starts, current_weights = (
            sizes_to_offsets(n_segments)[:-1],
            weights[:, text_indices],
        )
        mixture = sum(
            np.repeat(weight, n_segments) * row
            for weight, row in zip(current_weights.astype(np.float32), likelihoods)
        )
        gradient = (
            np.array([np.add.reduceat(row / mixture, starts) for row in likelihoods])
            / n_segments
        )
        loglik[text_indices] = np.add.reduceat(np.log(mixture), starts)
        weights[:, text_indices] = (
            current_weights * gradient / (current_weights * gradient).sum(axis=0)
        )
        max_gain = n_segments * np.log((gradient * (current_weights > 0)).max(axis=0))
        active = (max_gain > _TOLERANCE + _TOLERANCE_PER_SEGMENT * n_segments) & (
            loglik[text_indices] + max_gain > target_loglik[text_indices]
        )
    return weights, loglik
