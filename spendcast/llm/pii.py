"""Detect and redact PII: generate candidate spans, score them with boosted trees and apply thresholds.

Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are
base spans and are always kept, regardless of score. The model adds spans that rules alone would miss or
confuse with non-PII numbers. It is fitted on a bounded sample and compiled to SQL, so a corpus is scanned
once, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from spendcast.functions.arrays import let, prefix_scan
from spendcast.functions.sql import identifier, literals
from spendcast.llm import boosting
from spendcast.llm.columns import restore_original_columns, nest_original_columns
from spendcast.llm.pii_candidates import KINDS, extract_candidates
from spendcast.llm.pii_examples import generate_synthetic_examples

MAX_TRAINING_CANDIDATES = 100_000
TARGET_PRECISION = 0.95

_SYNTHETIC_SENTENCE_COUNT = 6000
_SEGMENT_CHARS = 512
_ANNOTATION_SCHEMA = "STRUCT<text: STRING, spans: ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>>"
_KIND_NAMES = f"array({literals(KINDS)})"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, a linear calibration of their margin, and a probability threshold for each PII kind."""

    trees: tuple[boosting.Split | float, ...]
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def selects(self, candidate: str) -> str:
        """Return a SQL predicate for whether a candidate's probability meets the threshold for its kind."""
        log_odds = f"{self.slope!r}D * {boosting.margin_sql(self.trees, f'{candidate}.features')} + {self.offset!r}D"
        return f"1 / (1 + exp(-({log_odds}))) >= array({literals(self.thresholds)})[{candidate}.kind]"


def fit_span_model(
    annotated_df: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates, sampled by hash, are collected to the driver. Those from two thirds
    of the texts train the trees. The rest are held out for calibration and for setting each kind's threshold:
    the lowest probability, no less than 0.5, at which the selected spans reach the target ``precision``.
    """
    is_annotated = f"""exists(spans, span -> span.kind = {_KIND_NAMES}[kind] AND span.start = start AND span.end = stop)"""
    candidates_df = annotated_df.selectExpr(
        "spans", "xxhash64(text) AS draw", f"inline({extract_candidates('text')})"
    )
    labelled_df = candidates_df.selectExpr(
        "draw", "start", "stop", "kind", "features", f"{is_annotated} IS TRUE AS label"
    )
    sample = labelled_df.orderBy("draw", "start", "stop", "kind").head(max_candidates)
    text_hashes, _, _, kinds, features, labels = (
        map(np.array, zip(*sample)) if sample else np.empty((6, 0), int)
    )
    held_out = text_hashes % 3 == 0
    if min(len(set(labels[held_out])), len(set(labels[~held_out]))) < 2:
        raise ValueError(
            "too few annotated texts: both true and false proposals are needed"
        )

    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    scores, kinds, labels = (
        boosting.predict_margins(trees, features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, offset = boosting.fit_calibration(scores, labels)
    probabilities = boosting.sigmoid(slope * scores + offset)
    thresholds = (
        _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in range(len(KINDS))
    )
    return SpanModel(trees, slope, offset, tuple(thresholds))


@functools.lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> SpanModel:
    """Return a deterministic default model, fitted on synthetic sentences, for corpora without annotations."""
    return fit_span_model(
        generate_synthetic_annotations(spark, _SYNTHETIC_SENTENCE_COUNT)
    )


def generate_synthetic_annotations(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate annotated synthetic sentences with the schema that ``fit_span_model`` expects."""
    examples = [
        {
            "text": text,
            "spans": [
                {"kind": kind, "start": start, "end": end} for kind, start, end in spans
            ],
        }
        for text, spans in generate_synthetic_examples(count, seed)
    ]
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(examples)), f"ARRAY<{_ANNOTATION_SCHEMA}>"))
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column: an array of ``kind``, ``start``, ``end`` and ``base``, sorted by start.

    Offsets are in code points, end exclusive. A model-added span contained in another span is dropped; base
    spans may overlap. A null text has no spans. Rows are processed independently, so duplicates get the same result.
    """
    selected = f"filter({extract_candidates('text')}, candidate -> candidate.base OR {model.selects('candidate')})"
    spans = let(
        f"""transform(filter(ordered, (span, at) -> NOT span.added OR -span.back > reached[at]), span ->
            struct({_KIND_NAMES}[span.kind] AS kind, span.start, -span.back AS end, NOT span.added AS base))""",
        ordered=f"""sort_array(transform({selected}, span ->
            struct(span.start, -span.stop AS back, NOT span.base AS added, span.kind)))""",
        reached=prefix_scan(
            "transform(ordered, span -> -span.back)", "greatest(carried, number)"
        ),
    )
    # Wrapping in explode() stops the optimiser from inlining the expression into every downstream use of the column.
    return restore_original_columns(
        nest_original_columns(docs, spans=f"explode(array({spans}))"), spans="spans"
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans produce one placeholder. All rows and columns are preserved, and null texts and texts
    without spans are unchanged.
    """
    # Seeking to a code point scans from the start of the string, so text between spans is sliced from short segments.
    segments = (
        f"slice(stretches, first + 1, int(span.start DIV {_SEGMENT_CHARS}) - first + 1)"
    )
    preceding_text = let(
        f"substr(array_join({segments}, ''), int(reached[at] % {_SEGMENT_CHARS}) + 1, int(span.start - reached[at]))",
        first=f"int(reached[at] DIV {_SEGMENT_CHARS})",
    )
    redacted_text = let(
        f"""concat_ws('', transform(spans, (span, at) ->
            IF(span.start < reached[at], '', concat({preceding_text}, '[', upper(span.kind), ']'))),
            substr(text, int(element_at(reached, -1)) + 1))""",
        stretches=f"regexp_extract_all(text, '(?s).{{1,{_SEGMENT_CHARS}}}+', 0)",
        reached=prefix_scan("spans.end", "greatest(carried, number)"),
    )
    detected_df = detect_pii(docs.selectExpr("struct(*) AS document", "text"), model)
    redacted_df = detected_df.selectExpr(
        "document AS original", f"IF(size(spans) = 0, text, {redacted_text}) AS text"
    )
    return restore_original_columns(redacted_df, text="text").select(
        *map(identifier, docs.columns)
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0
