"""Deduplicate long repeated passages using a sparse suffix array.

A full suffix array has one entry per word (Lee et al., "Deduplicating Training Data Makes Language Models
Better", 2022). This one keeps only the suffixes at minimisers: in every window of ``min_words`` words,
the position of the seed (an n-gram of ``seed_words`` words) with the lowest hash. Identical windows select
the same minimiser, so no repeat is missed. Spark sorts the suffixes, adjacent ones are compared, and their
matches are extended to the left and to the right.

A suffix whose seed occurs once cannot match and is never built. Windows around a hot seed, one too
frequent for a single task, are grouped by their own hashes instead, which finds the same repeats. Duplicate
runs of such windows are matched as a whole, and only the first occurrence is exploded into windows. Words are
compared by 32-bit hashes within groups that share a 64-bit seed hash.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendcast.functions.sql import named_columns, over_clause, with_columns
from spendcast.llm.batches import (
    pack,
    concat_ranges,
    offsets_to_row_indices,
    rolling_hashes,
    run_offsets,
    split_words,
    iter_text_slices,
    unpack,
)
from spendcast.llm.columns import WORD_PATTERN
from spendcast.llm.corpus_counts import (
    BLOCK_BYTES,
    ROW_KEY,
    CountLookup,
    map_with_counts,
)
from spendcast.operators.joins import join_lookup, join_null_safe
from spendcast.sources.sizes import inherit_size_estimate
from spendcast.sources.staging import materialize, stage_and_release

_ENTRY_SCHEMA = """seed BIGINT, doc_id BIGINT, row_key BIGINT, place BIGINT, before BINARY, suffix BINARY,
    stretches ARRAY<BIGINT>"""
_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT, repeated_words BIGINT, removed_words BIGINT,
    removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text STRING"""


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and performance settings for the search. Only ``min_words`` affects the results."""

    min_words: int = 50
    seed_words: int = 10
    crowded_from: int = 1024
    text_block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("a seed must have a word and be shorter than a repeat")

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede the seed in a window."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per input row, keeping only the first occurrence of each repeated passage in ``text``.

    Each text is searched in full regardless of length, including for repeats within the same text.

    ``repeated_words`` counts the words in windows of ``min_words`` that occur at least twice in the corpus.
    ``removed_words`` counts those in windows that also occur earlier: under a smaller ``doc_id``, or
    earlier in the same text. ``removed_spans`` gives their code point offsets in the original text, end
    exclusive. Matching is case-sensitive and ignores whitespace between words. Null texts stay null.

    Rows with the same id and text count as one document and get the same result. Texts that share an id are
    ordered by a hash, and null ids sort first. Other columns are ignored.
    """
    suffixes = map_with_counts(
        docs,
        lambda block: _Minimisers(block, search).seeds,
        functools.partial(_build_sparse_suffixes, search),
        _ENTRY_SCHEMA,
        search.text_block_bytes,
        words_per_key=search.reach // 2 + 1,
    )
    suffix_matches = (
        suffixes.filter("suffix IS NOT NULL")
        .repartition("seed")
        .sortWithinPartitions("seed", "suffix")
        .mapInArrow(
            lambda batches: (
                _extend_matches(search, batch) for batch in _rebatch_by_seed(batches)
            ),
            "doc_id BIGINT, row_key BIGINT, start BIGINT, stop BIGINT, later BOOLEAN",
        )
    )
    matches = _merge_matches(
        suffix_matches.unionByName(
            _match_hot_seeds(suffixes.filter("suffix IS NULL"), search)
        )
    )
    join_keys = ["doc_id", "row_key"]
    matches_by_doc = stage_and_release(
        matches.groupBy(join_keys).agg(
            *named_columns(matches="collect_list(array(start, stop, int(later)))")
        )
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).selectExpr("*", f"{ROW_KEY} AS row_key")
    return join_null_safe(texts, matches_by_doc, join_keys, "left").mapInArrow(
        _remove_matches, _RESULT_SCHEMA
    )


class _Minimisers:
    """Word ``hashes``, minimiser positions (``places``) and seed hashes (``seeds``) for a block's distinct rows."""

    def __init__(self, block: pa.Table, search: RepeatSearchConfig):
        self.rows = block.take(
            np.unique(block["row_key"].to_numpy(), return_index=True)[1]
        )
        words = split_words(self.rows["text"])
        self.offsets = words.offsets
        self.hashes = words.hashes()
        seed_starts = np.arange(len(self.hashes) - search.seed_words + 1)
        seeds = rolling_hashes(self.hashes, seed_starts, search.seed_words)
        # Pack the position into the low bits so the minimum is the leftmost lowest seed. The span doubles each pass.
        window_min = seeds >> 32 << 32 | seed_starts.astype(np.uint64)
        span = 1
        while span <= search.reach:
            step = min(span, search.reach + 1 - span)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        window_starts = concat_ranges(
            self.offsets[:-1],
            (np.diff(self.offsets) - search.min_words + 1).clip(min=0),
        )
        minimiser_positions = (window_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
        run_bounds = run_offsets(minimiser_positions)
        self.places = minimiser_positions[run_bounds[:-1]]
        self.seeds = seeds[self.places]
        self.stretches = window_starts
        self.stretch_counts = np.diff(run_bounds)


def _build_sparse_suffixes(
    search: RepeatSearchConfig, block: pa.Table, counts: CountLookup
) -> pa.Table:
    """Build a suffix and its left context for each repeated seed, or the window hashes if the seed is hot."""
    minimisers = _Minimisers(block, search)
    seed_counts = counts(minimisers.seeds)
    is_hot = seed_counts >= search.crowded_from
    codes = (minimisers.hashes >> 32).astype(np.uint32).clip(min=1)

    def build_entries(
        positions: np.ndarray, seeds: np.ndarray, window_hashes: pa.Array | None = None
    ) -> pa.Table:
        rows = np.searchsorted(minimisers.offsets, positions, side="right") - 1

        def gather_words(relative_offsets: np.ndarray) -> pa.Array:
            if window_hashes is not None:
                return pa.nulls(len(positions), pa.binary())
            indices = positions[:, None] + relative_offsets
            in_bounds = (indices >= minimisers.offsets[rows, None]) & (
                indices < minimisers.offsets[rows + 1, None]
            )
            return pack(
                (codes.take(indices, mode="clip") * in_bounds).ravel(),
                np.arange(len(positions) + 1) * len(relative_offsets),
            )

        return pa.table(
            {
                "seed": seeds.view(np.int64),
                "doc_id": minimisers.rows["doc_id"].take(rows),
                "row_key": minimisers.rows["row_key"].take(rows),
                "place": positions - minimisers.offsets[rows],
                "before": gather_words(-1 - np.arange(search.reach)),
                "suffix": gather_words(np.arange(search.min_words)),
                "stretches": (
                    pa.nulls(len(positions), pa.list_(pa.int64()))
                    if window_hashes is None
                    else window_hashes
                ),
            }
        )

    needs_suffix = (seed_counts > 1) & ~is_hot
    hot_window_starts = minimisers.stretches[
        np.repeat(is_hot, minimisers.stretch_counts)
    ]
    run_bounds = np.append(0, np.cumsum(minimisers.stretch_counts[is_hot])).astype(
        np.int32
    )
    hot_window_hashes = rolling_hashes(
        minimisers.hashes, hot_window_starts, search.min_words
    ).view(np.int64)
    return pa.concat_tables(
        [
            build_entries(
                minimisers.places[needs_suffix], minimisers.seeds[needs_suffix]
            ),
            build_entries(
                hot_window_starts[run_bounds[:-1]],
                minimisers.seeds[is_hot],
                pa.ListArray.from_arrays(run_bounds, hot_window_hashes),
            ),
        ]
    )


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all suffixes with the same seed are in one batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_seed_start = int(run_offsets(batch["seed"].to_numpy())[-2])
        pending = [batch.slice(last_seed_start)]
        if last_seed_start:
            yield batch.slice(0, last_seed_start)
    yield from pending


def _extend_matches(
    search: RepeatSearchConfig, suffixes: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the word ranges around each sorted suffix that are repeated, and those that are later occurrences.

    Two suffixes share their first ``n`` words if every adjacent pair between them does. The same holds for
    their left contexts, which are sorted separately. A window is repeated when both sides match.
    """
    seeds, positions, row_keys = (
        suffixes[name].to_numpy() for name in ("seed", "place", "row_key")
    )
    left_words, right_words = (
        unpack(suffixes[name], np.uint32)[0].reshape(len(seeds), -1)
        for name in ("before", "suffix")
    )
    left_order = np.lexsort((*left_words.T[::-1], seeds))
    left_ranks = np.argsort(left_order)
    left_lcp = _common_prefix_lengths(seeds[left_order], left_words[left_order])
    right_lcp = _common_prefix_lengths(seeds, right_words)
    corpus_order = np.lexsort(
        (positions, row_keys, suffixes["doc_id"].fill_null(-(2**63)).to_numpy())
    )

    # For the window starting `shift` words before each suffix: flags[0] marks a repeat, flags[1] a later occurrence.
    flags = np.zeros((2, len(seeds), search.reach + 1), bool)
    for shift in range(search.reach + 1):
        group_keys = np.cumsum(left_lcp < shift)[left_ranks] << 32 | np.cumsum(
            right_lcp < search.min_words - shift
        )
        _, first_indices, group_ids, group_sizes = np.unique(
            group_keys[corpus_order], True, True, True
        )
        flags[:, corpus_order, shift] = group_sizes[group_ids] > 1
        flags[1, corpus_order[first_indices], shift] = False
    is_later, rows = np.nonzero(flags.any(axis=2))
    flags = flags[is_later, rows]
    return pa.record_batch(
        {
            "doc_id": suffixes["doc_id"].take(rows),
            "row_key": row_keys[rows],
            "start": positions[rows] - search.reach + flags[:, ::-1].argmax(axis=1),
            "stop": positions[rows] - flags.argmax(axis=1) + search.min_words,
            "later": is_later.astype(bool),
        }
    )


def _common_prefix_lengths(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Count the leading words each row shares with the previous row. Code 0 is padding and never matches."""
    equal = (
        (words[1:] == words[:-1]) & (words[1:] > 0) & (seeds[1:] == seeds[:-1])[:, None]
    )
    return np.append(0, np.logical_and.accumulate(equal, axis=1).sum(axis=1))


def _match_hot_seeds(entries: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Emit one match per duplicate run of windows, and compare individual windows only for each run's first copy."""
    occurrence = "struct(doc_id, row_key, place)"
    runs = with_columns(entries, run="xxhash64(stretches)")
    aggregates = named_columns(
        copies="count(*)", earliest=f"min({occurrence})", stretches="first(stretches)"
    )
    distinct_runs = materialize(runs.groupBy("run").agg(*aggregates))
    duplicate_runs = inherit_size_estimate(
        distinct_runs.filter("copies > 1").select("run", "earliest"), distinct_runs
    )
    later_matches = (
        join_lookup(runs, duplicate_runs, "run", ["row_key", "place"])
        .filter(f"{occurrence} > earliest")
        .selectExpr(
            "doc_id",
            "row_key",
            "place AS start",
            f"place + size(stretches) + {search.min_words - 1} AS stop",
            "true AS later",
        )
    )
    windows = distinct_runs.selectExpr(
        "earliest.*", "copies", "posexplode(stretches) AS (step, seed)"
    )
    return later_matches.unionByName(
        _match_repeated_windows(with_columns(windows, place="place + step"), search)
    )


def _match_repeated_windows(
    windows: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    occurrence = "struct(doc_id, row_key, place)"
    aggregates = named_columns(uses="sum(copies)", earliest=f"min({occurrence})")
    repeated = windows.groupBy("seed").agg(*aggregates).filter("uses > 1")
    return join_lookup(
        windows, materialize(repeated), "seed", ["row_key", "place"]
    ).selectExpr(
        "doc_id",
        "row_key",
        "place AS start",
        f"place + {search.min_words} AS stop",
        f"{occurrence} > earliest AS later",
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within a text, leaving one row per passage rather than per word."""
    partition_keys = ["doc_id", "row_key", "later"]
    order_by = "start, stop"
    prev_max_stop = f"max(stop) {over_clause(partition_keys, order_by, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    with_passage_starts = with_columns(
        matches.repartition("doc_id", "row_key"),
        opening=f"IF(start <= {prev_max_stop}, NULL, start)",
    )
    passages = with_columns(
        with_passage_starts,
        passage=f"max(opening) {over_clause(partition_keys, order_by)}",
    ).groupBy(*partition_keys, "passage")
    return passages.agg(*named_columns(start="min(start)", stop="max(stop)")).select(
        matches.columns
    )


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        offsets = split_words(batch["text"]).offsets
        matches = batch["matches"].flatten().flatten().to_numpy().reshape(-1, 3)
        match_rows = np.repeat(
            np.arange(len(batch)),
            batch["matches"].value_lengths().fill_null(0).to_numpy(),
        )
        bounds = matches[:, :2] + offsets[match_rows, None]
        repeated_mask = _coverage_mask(bounds, offsets[-1])
        removed_mask = _coverage_mask(bounds[matches[:, 2] > 0], offsets[-1])
        word_rows = offsets_to_row_indices(offsets)
        removed_words = np.bincount(word_rows[removed_mask], minlength=len(batch))
        texts = batch["text"].to_pylist()
        spans = [[]] * len(batch)
        for row in np.flatnonzero(removed_words):
            texts[row], spans[row] = _remove_words(
                texts[row], removed_mask[offsets[row] : offsets[row + 1]]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "repeated_words": np.bincount(
                    word_rows[repeated_mask], minlength=len(batch)
                ),
                "removed_words": removed_words,
                "removed_spans": pa.array(spans, span_type),
                "text": pa.array(texts, pa.string()),
            }
        )


def _coverage_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=length + 1) for endpoints in bounds.T
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _remove_words(
    text: str, removed_mask: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    # The split alternates whitespace and words, so word i spans boundaries[2i] to boundaries[2i + 1].
    boundaries = np.cumsum(list(map(len, re.split(f"({WORD_PATTERN})", text))))
    transitions = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
    starts = boundaries[2 * transitions[::2]].tolist()
    ends = boundaries[2 * transitions[1::2] - 1].tolist()
    return "".join(
        text[end:start] for end, start in zip([0, *ends], [*starts, None])
    ), list(zip(starts, ends))
