"""A table-based classifier for short names, in which each token votes for its most frequent training label.

Training is two aggregations and prediction is a join, so neither the vocabulary nor the label set
has to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendcast.functions.sql import named_columns
from spendcast.functions.text import words
from spendcast.operators.joins import join_lookup
from spendcast.sources.staging import materialize

# Suppliers abbreviate words to this many letters.
_ABBREVIATION_LENGTH = 4


def fit_word_votes(labelled_df: DataFrame) -> DataFrame:
    """Learn each ``token``'s ``vote`` and ``weight`` from distinct ``(name, label)`` rows.

    The weight is the squared, smoothed fraction of names containing the token that have the voted label. Product
    words score close to 1, while brands and pack sizes, which occur under all labels, get low weights.
    """
    counts = (
        _tokenise(labelled_df)
        .groupBy("token", "label")
        .agg(*named_columns(names="count(*)"))
    )
    top_labels = counts.groupBy("token").agg(
        *named_columns(leader="min(struct(-names AS lag, label))", names="sum(names)")
    )
    return materialize(
        top_labels.selectExpr(
            "token",
            "leader.label AS vote",
            "pow(leader.lag / (names + 1), 2) AS weight",
        )
    )


def predict_labels(names: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence`` (weighted vote share) to distinct rows with a ``name``."""
    label_scores = (
        join_lookup(_tokenise(names), votes, "token", ["name"])
        .repartition("name")
        .groupBy(*names.columns, "vote")
        .agg(*named_columns(weight="sum(CAST(weight AS DECIMAL(18, 17)))"))
    )
    predictions = label_scores.groupBy(*names.columns).agg(
        *named_columns(
            winner="min(struct(-weight AS lag, vote))",
            confidence="double(max(weight)) / double(sum(weight))",
        )
    )
    return predictions.selectExpr(
        *names.columns, "winner.vote AS predicted", "confidence"
    )


def _tokenise(df: DataFrame) -> DataFrame:
    """Explode each name into its words, their abbreviations, and an empty token that votes for the majority label."""
    abbreviations = (
        f"transform(words, word -> concat(left(word, {_ABBREVIATION_LENGTH}), '.'))"
    )
    return df.selectExpr("*", f"{words('name')} AS words").selectExpr(
        *df.columns,
        f"explode(array_distinct(concat(array(''), words, {abbreviations}))) AS token",
    )
