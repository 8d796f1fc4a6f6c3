"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

The source and target corpora are each modeled as a distribution over the hash buckets of their word 1- to
3-grams. A document's weight is its log-likelihood ratio of target to source. Adding Gumbel noise and taking the
top scores gives a sample without replacement. This follows Xie, Santurkar, Ma and Liang, "Data Selection for
Language Models via Importance Resampling" (2023).

Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. Weights are integers, in
thousandths of a nat, so results do not depend on summation order. The texts are never shuffled and are scanned
three times: to build the head vocabulary, to count features per bucket and to compute the weights.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from spendcast.functions.sql import literal, named_columns, with_columns
from spendcast.llm.batches import (
    sizes_to_offsets,
    release_memory,
    limit_arrow_batch_size,
    iter_text_slices,
)
from spendcast.llm.columns import restore_original_columns, nest_original_columns
from spendcast.llm.hashed_grams import (
    MAX_HEAD_WORD_LENGTH,
    HeadVocabulary,
    tokenize_words,
)
from spendcast.operators.ordering import add_row_numbers
from spendcast.session import broadcast_with_code
from spendcast.sources.staging import materialize, materialize_with_metrics

_UNITS_PER_NAT = 1000
# Each slice of about 1 MB emits counts only for the words and bigrams that occur at least this often in it.
_MIN_COUNT_PER_SLICE = 4
# Only n-grams with a large enough share of the total count are sorted, leaving at most this many per head entry.
_CANDIDATES_PER_HEAD_ENTRY = 8
# Only scores in the highest bands are sorted. A band is about 1% wide, so 64-bit scores span fewer than 9000 bands.
_SCORE_BAND = "int(sign(score) * floor(100 * log1p(abs(score))))"


@dataclass(frozen=True)
class HashingConfig:
    """Feature hashing settings: n-grams of up to ``longest_run`` words, hashed by CRC-32 modulo ``buckets``.

    ``head_words`` and ``head_pairs`` limit how much is collected and broadcast. They affect speed, never results.
    """

    buckets: int = 10_000
    longest_run: int = 3
    head_words: int = 1 << 15
    head_pairs: int = 1 << 15


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket feature counts for the source and target corpora."""

    hashing: HashingConfig
    head: HeadVocabulary
    corpus_totals: np.ndarray
    target_totals: np.ndarray

    @property
    def gains(self) -> np.ndarray:
        """Each bucket's smoothed log probability ratio of target to source, in thousandths of a nat, rounded down."""
        corpus_total, target_total = (
            float(totals.sum() + len(totals))
            for totals in (self.corpus_totals, self.target_totals)
        )
        ratios = (
            (self.target_totals + 1)
            * corpus_total
            / ((self.corpus_totals + 1) * target_total)
        )
        return np.array(
            [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``least_words`` words, rounded down, seeded by ``seed``."""

    percent: int = 5
    least_words: int = 20
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("the share to draw must be within 0 to 100 percent")


def resample(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    hashing: HashingConfig = HashingConfig(),
) -> DataFrame:
    """Return the sampled documents, with the columns added by ``compute_importance_weights`` and ``rank_documents``."""
    return rank_documents(
        compute_importance_weights(docs, fit_importance(docs, target, hashing)),
        sampling,
    ).filter("rank IS NOT NULL")


def fit_importance(
    docs: DataFrame, target: DataFrame, hashing: HashingConfig = HashingConfig()
) -> ImportanceModel:
    """Fit the model from exact feature counts over the full ``text`` of both DataFrames, including duplicate rows.

    Null and empty texts have no features. An empty DataFrame is allowed and gives a uniform bucket distribution.
    """
    head_vocab = build_head_vocabulary(docs, hashing)
    return ImportanceModel(
        hashing,
        head_vocab,
        _count_features_by_bucket(docs, head_vocab, hashing),
        _count_features_by_bucket(target, head_vocab, hashing),
    )


def build_head_vocabulary(
    docs: DataFrame, hashing: HashingConfig = HashingConfig()
) -> HeadVocabulary:
    """Build a vocabulary of the most frequent words and bigrams. Rare ones are dropped before the shuffle."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield from _count_frequent_ngrams(batch["text"][text_slice])
            release_memory()

    def collect_top_ngrams(ngram_size: int, limit: int) -> list[bytes]:
        is_candidate = f"words = {ngram_size} AND uses * {_CANDIDATES_PER_HEAD_ENTRY * limit}D >= {metrics['votes'] or 0}"
        return (
            totals_df.filter(is_candidate)
            .orderBy(desc("uses"), "gram")
            .limit(limit)
            .toArrow()["gram"]
            .to_pylist()
        )

    partial_counts_df = _select_binary_text(docs).mapInArrow(
        count_partition_ngrams, "words BIGINT, gram BINARY, uses BIGINT"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        counts_df = partial_counts_df.groupBy("words", "gram").agg(
            *named_columns(uses="sum(uses)")
        )
        totals_df, metrics = materialize_with_metrics(counts_df, votes="sum(uses)")
    return HeadVocabulary(
        collect_top_ngrams(1, hashing.head_words),
        collect_top_ngrams(2, hashing.head_pairs),
        hashing.buckets,
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios, to every row.

    Texts are never truncated. All three columns are zero for a text that is null or has no words.
    """
    get_model_params = broadcast_with_code(
        docs.sparkSession, (model.head, model.gains, model.hashing.longest_run)
    )

    @arrow_udf("n_words BIGINT, n_features BIGINT, weight BIGINT")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_params = get_model_params()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _compute_batch_weights(texts[text_slice], *model_params)
                    for text_slice in iter_text_slices(texts)
                ]
            )
            release_memory()

    weighted_df = nest_original_columns(docs).withColumn(
        "weighed", compute_weights(expr("binary(string(original.text))"))
    )
    return restore_original_columns(
        weighted_df,
        **{name: f"weighed.{name}" for name in ("n_words", "n_features", "weight")},
    )


def rank_documents(
    weighted_df: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add ``score`` (the weight plus Gumbel noise derived from ``doc_id``) and ``rank`` (1-based, null if not sampled).

    The highest scores are sampled, with ties broken by the smaller ID. A null ID gets the same noise as an empty
    string and sorts last among ties. Duplicate rows are counted separately and receive consecutive ranks.
    """
    id_hash = f"bigint(conv(left(sha2(concat('{sampling.seed}:', coalesce(string(doc_id), '')), 256), 8), 16, 10))"
    gumbel_noise = f"floor(-{_UNITS_PER_NAT}D * ln(-ln(({id_hash} + 0.5D) / {2**32}D)))"
    nested_df = nest_original_columns(
        weighted_df,
        doc_id="doc_id",
        score=f"weight + {gumbel_noise}",
        eligible=f"n_words >= {sampling.least_words}",
    )
    with limit_arrow_batch_size(weighted_df.sparkSession):
        scored_df = materialize(nested_df)
    band_counts = sorted(
        scored_df.filter("eligible")
        .groupBy(*named_columns(band=_SCORE_BAND))
        .count()
        .collect(),
        reverse=True,
    )
    cumulative_counts = list(itertools.accumulate(count for _, count in band_counts))
    sample_size = cumulative_counts[-1] * sampling.percent // 100 if band_counts else 0
    cutoff_band = (
        band_counts[bisect.bisect_left(cumulative_counts, sample_size)].band
        if sample_size
        else None
    )
    is_candidate = (
        f"coalesce(eligible AND {_SCORE_BAND} >= {literal(cutoff_band)}, false)"
    )
    candidates_df = with_columns(
        scored_df.filter(is_candidate), falling="-score", nameless="doc_id IS NULL"
    )
    ranked_df = add_row_numbers(
        candidates_df, ["falling", "nameless", "doc_id"], "place"
    )
    combined_df = ranked_df.unionByName(
        scored_df.filter(f"NOT {is_candidate}"), allowMissingColumns=True
    )
    return restore_original_columns(
        combined_df, score="score", rank=f"IF(place < {sample_size}, place + 1, NULL)"
    )


def _select_binary_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("binary(string(text)) AS text")


def _count_frequent_ngrams(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    words = tokenize_words(texts)
    encoded = words.spelled().dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(word_ids, minlength=len(vocabulary))
    is_frequent = (counts >= _MIN_COUNT_PER_SLICE) & (
        pc.binary_length(vocabulary).to_numpy() <= MAX_HEAD_WORD_LENGTH
    )
    yield _ngram_count_batch(1, vocabulary.filter(is_frequent), counts[is_frequent])

    starts = np.flatnonzero(
        is_frequent[word_ids[:-1]]
        & is_frequent[word_ids[1:]]
        & (words.words_left()[:-1] > 1)
    )
    pair_keys, counts = np.unique(
        word_ids[starts] * len(vocabulary) + word_ids[starts + 1], return_counts=True
    )
    is_frequent = counts >= _MIN_COUNT_PER_SLICE
    first_words, second_words = map(
        vocabulary.take, np.divmod(pair_keys[is_frequent], len(vocabulary))
    )
    yield _ngram_count_batch(
        2,
        pc.binary_join_element_wise(first_words, second_words, b" "),
        counts[is_frequent],
    )


def _ngram_count_batch(
    ngram_size: int, ngrams: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"words": np.full(len(counts), ngram_size), "gram": ngrams, "uses": counts}
    )


def _count_features_by_bucket(
    docs: DataFrame, head_vocab: HeadVocabulary, hashing: HashingConfig
) -> np.ndarray:
    """Count the features in each bucket. Tasks pre-aggregate, so only one row per task and bucket is shuffled."""
    get_head_vocab = broadcast_with_code(docs.sparkSession, head_vocab)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_ngrams = get_head_vocab().run_buckets
        totals = np.zeros(hashing.buckets, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                for _, buckets in hash_ngrams(
                    tokenize_words(batch["text"][text_slice]), hashing.longest_run
                ):
                    totals += np.bincount(buckets, minlength=hashing.buckets)
            release_memory()
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "uses": totals[nonempty_buckets]}
        )

    partial_counts_df = _select_binary_text(docs).mapInArrow(
        count_partition_features, "bucket BIGINT, uses BIGINT"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        bucket_counts = (
            partial_counts_df.groupBy("bucket")
            .agg(*named_columns(uses="sum(uses)"))
            .toArrow()
        )
    totals = np.zeros(hashing.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["uses"].to_numpy()
    return totals


def _compute_batch_weights(
    texts: pa.Array,
    head_vocab: HeadVocabulary,
    log_ratios: np.ndarray,
    max_ngram_size: int,
) -> pa.Array:
    words = tokenize_words(texts)
    feature_counts, weights = np.zeros((2, len(texts)), np.int64)
    for starts, buckets in head_vocab.run_buckets(words, max_ngram_size):
        offsets = np.searchsorted(starts, words.text_offsets)
        feature_counts += np.diff(offsets)
        weights += np.diff(sizes_to_offsets(log_ratios[buckets])[offsets])
    columns = {
        "n_words": np.diff(words.text_offsets),
        "n_features": feature_counts,
        "weight": weights,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
