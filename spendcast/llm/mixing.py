"""Mix the sources of a corpus with temperature sampling under a token budget.

A source with token share p gets a weight proportional to p ** exponent: 1 keeps the natural distribution
and 0 weights all sources equally. The exponent is found by bisection. Each source then supplies its share
of the budget over one or more epochs. Each epoch visits blocks of documents in its own seeded random
order, and the last epoch is truncated when the budget is exhausted.

Document text is never sorted or grouped: a document's sort key within an epoch is a hash, and the cutoff
of the last epoch is computed from token counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spendcast.functions.sql import named_columns, over_clause, with_columns
from spendcast.llm.columns import (
    TEXT_OR_EMPTY,
    restore_original_columns,
    nest_original_columns,
    extract_words,
)
from spendcast.operators.joins import join_lookup, join_null_safe
from spendcast.sources.staging import materialize

WORD_COUNT = f"size({extract_words(TEXT_OR_EMPTY)})"

# An epoch sort key holds the block hash in its high bits and the document hash in its low bits.
_SORT_KEY_BITS = 62
_DOCUMENT_BITS = 26
# The cutoff is first narrowed to one of 2 ** _RANGE_BITS equal key ranges, then located within that range.
_RANGE_BITS = 16
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``entropy`` is the target entropy of the weights, as a fraction of the entropy of uniform weights. The
    weights are flattened only as far as needed to reach it, and never so far that a source is read more than
    ``max_epochs`` times. ``budget`` is the number of tokens to sample, as a multiple of the corpus size. If it is
    None, the entropy target is always met and as many tokens are sampled as the weights allow within
    ``max_epochs``. ``tokens`` is a SQL expression for a document's token count, such as a column of
    precomputed counts; it defaults to the word count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float | None = 1.0
    tokens: str = WORD_COUNT
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= (self.budget or 0) <= self.max_epochs:
            raise ValueError(
                "no mix can spend a budget of more than max_epochs times the corpus"
            )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``n_tokens``, ``source_weight``, ``epoch`` and ``progress``.

    ``epoch`` is the zero-based pass over a ``source``. Ordering by ``progress``, which runs from 0 to 1,
    interleaves the blocks of all sources according to their weights. No source exceeds its budget, and any
    shortfall is smaller than its next document.

    A null source is treated as a separate source. Null and negative token counts are treated as 0; such
    documents are sampled with their blocks, and a source with no tokens is skipped. Rows of one source with the
    same id, or a null id, are sampled or dropped together. Texts are never truncated for counting or sampling.
    """
    nested_df = nest_original_columns(
        docs,
        source="source",
        draw=f"xxhash64({config.seed}, doc_id)",
        n_tokens=f"greatest(bigint({config.tokens}), 0L)",
    )
    token_counts = materialize(nested_df.drop("original"))
    plan = _with_last_epoch_cutoffs(token_counts, plan_sources(token_counts, config))
    epochs_df = with_columns(
        join_lookup(nested_df, plan, "source", ["draw"]),
        epoch="explode(sequence(0, full_passes))",
    )
    sampled_df = with_columns(epochs_df, place=_epoch_sort_key("epoch")).filter(
        "epoch < full_passes OR place < stop"
    )
    progress = f"(epoch + place / {2**_SORT_KEY_BITS}) / (full_passes + stop / {2**_SORT_KEY_BITS})"
    return restore_original_columns(
        sampled_df,
        n_tokens="n_tokens",
        source_weight="weight",
        epoch="epoch",
        progress=progress,
    )


def plan_sources(token_counts: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute each source's ``weight``, ``blocks``, ``full_passes`` and ``rest`` from ``source`` and ``n_tokens``.

    Only the distinct source sizes are collected to the driver. A corpus of T tokens has at most sqrt(2T) of
    them, regardless of the number of sources.
    """
    sources = materialize(
        token_counts.groupBy("source")
        .agg(*named_columns(tokens="sum(n_tokens)"))
        .filter("tokens > 0")
    )
    sizes, source_counts = (
        column.to_numpy().astype(float)
        for column in sources.groupBy("tokens").count().toArrow()
    )
    exponent = choose_exponent(sizes, source_counts, config)
    weighted_df = with_columns(
        sources,
        weight=f"pow(tokens, {exponent!r}D) / {float(source_counts @ sizes**exponent)!r}D",
    )
    source_budget = f"bigint(round(weight * {_token_budget(sizes, source_counts, exponent, config)!r}D))"
    return with_columns(
        weighted_df,
        budget=f"least({source_budget}, floor(tokens * {float(config.max_epochs)!r}D))",
    ).selectExpr(
        "source",
        "weight",
        f"ceil(tokens / {config.block_tokens}) AS blocks",
        "int(budget DIV tokens) AS full_passes",
        "budget % tokens AS rest",
    )


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixConfig
) -> float:
    """Return the sampling exponent for a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens each.

    Entropy and repetition both decrease as the exponent increases. If the entropy target conflicts with
    ``max_epochs``, the epoch limit takes precedence.
    """
    if len(sizes) < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def within_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -source_counts @ (
            weights * np.log(weights)
        ) <= config.entropy * math.log(source_counts.sum())

    def within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) / sizes).max() * config.budget * (
            source_counts @ sizes
        ) <= config.max_epochs

    entropy_exponent = _bisect_lowest(within_entropy_target)
    return (
        entropy_exponent
        if config.budget is None
        else max(entropy_exponent, _bisect_lowest(within_epoch_limit))
    )


def _token_budget(
    sizes: np.ndarray, source_counts: np.ndarray, exponent: float, config: MixConfig
) -> float:
    if config.budget is not None or not len(sizes):
        return float((config.budget or 0) * (source_counts @ sizes))
    # Temperature sampling upweights the smallest source the most, so it reaches max_epochs first.
    return float(
        config.max_epochs
        * sizes.min() ** (1 - exponent)
        * (source_counts @ sizes**exponent)
    )


def _bisect_lowest(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _epoch_sort_key(epoch: str) -> str:
    """Return SQL for a document's sort key within one epoch of its source."""
    block_hash = f"xxhash64(source, {epoch}, pmod(draw, blocks))"
    block_key = (
        f"shiftrightunsigned({block_hash}, {64 - _SORT_KEY_BITS + _DOCUMENT_BITS})"
    )
    return f"shiftleft({block_key}, {_DOCUMENT_BITS}) | shiftrightunsigned(draw, {64 - _DOCUMENT_BITS})"


def _with_last_epoch_cutoffs(token_counts: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``stop`` to each source: the sort key of the first document in its last epoch that exceeds the budget."""

    def find_cutoff(df: DataFrame, bucket_expr: str) -> DataFrame:
        buckets = df.groupBy("source", "rest", *named_columns(stop=bucket_expr)).agg(
            *named_columns(tokens="sum(n_tokens)")
        )
        remaining_df = with_columns(
            buckets,
            rest=f"rest + tokens - sum(tokens) {over_clause(['source'], 'stop')}",
        )
        return remaining_df.filter("rest >= 0 AND rest < tokens").drop("tokens")

    def with_sort_keys(sources: DataFrame) -> DataFrame:
        return with_columns(
            join_lookup(token_counts, sources, "source", ["draw"]),
            place=_epoch_sort_key("full_passes"),
        )

    key_range = f"shiftright(place, {_SORT_KEY_BITS - _RANGE_BITS})"
    cutoff_ranges = materialize(
        join_null_safe(
            plan.drop("rest"), find_cutoff(with_sort_keys(plan), key_range), "source"
        )
    )
    cutoffs = find_cutoff(
        with_sort_keys(cutoff_ranges).filter(f"{key_range} = stop"), "place"
    ).drop("rest")
    return materialize(
        with_columns(
            join_null_safe(plan, cutoffs, "source"), stop="IF(rest > 0, stop, 0)"
        )
    )
