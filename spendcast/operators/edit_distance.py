"""Exact similarity join of names within a Levenshtein distance of two, comparing full strings.

When a known name is split into segments, two edits can affect at most two of them. A name and its misspelling
therefore match on everything outside some pair of segments, and that shared text is hashed into a bucket key.
Hot buckets are not joined directly: the two segments in which their members may differ are split recursively.
Each level halves the unmatched text, so no pair is missed and bucket sizes need no cap.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from spendcast.functions.sql import named_columns
from spendcast.operators.joins import join_lookup, union_results
from spendcast.sources.staging import materialize, materialize_with_metrics

MAX_EDIT_DISTANCE = 2
HOT_BUCKET_MIN_PAIRS = 10_000
_NUM_SEGMENTS = 4


def find_fuzzy_matches(
    query_names: DataFrame,
    known_names: DataFrame,
    hot_bucket_min_pairs: int = HOT_BUCKET_MIN_PAIRS,
) -> DataFrame:
    """Return all ``(name, known_name, distance)`` within two edits. ``name`` must be unique in both inputs."""
    # Expand each query name to every length a matching known name could have. ``rest`` is the unmatched text.
    members = union_results(
        [
            known_names.selectExpr(
                "name", "true AS is_known", "length(name) AS known_length"
            ),
            query_names.selectExpr(
                "name",
                "false AS is_known",
                f"""explode(sequence(greatest(length(name) - {MAX_EDIT_DISTANCE}, 0), length(name) + {MAX_EDIT_DISTANCE}))
                    AS known_length""",
            ),
        ]
    ).selectExpr("*", "name AS rest", "xxhash64(known_length) AS bucket")

    final_buckets = []
    while True:
        bucketed, metrics = materialize_with_metrics(
            _filter_candidate_buckets(
                _split_into_segments(members), hot_bucket_min_pairs
            ),
            crowded="count_if(crowded)",
        )
        final_buckets.append(bucketed.filter("NOT crowded"))
        if not metrics["crowded"]:
            break
        members = bucketed.filter("crowded")

    bucketed = union_results(final_buckets)
    known_lookup = bucketed.filter("is_known").selectExpr(
        "bucket", "name AS known_name"
    )
    return (
        join_lookup(
            bucketed.filter("NOT is_known"), known_lookup, "bucket", ["name"], many=True
        )
        .selectExpr(
            "name",
            "known_name",
            f"levenshtein(name, known_name, {MAX_EDIT_DISTANCE}) AS edits",
        )
        .groupBy("name", "known_name")
        .agg(*named_columns(distance="max(edits)"))
        .filter("distance >= 0")
    )


def _split_into_segments(members: DataFrame) -> DataFrame:
    """Emit one row per member, segment pair ``a < b``, and allocation of the length difference to that pair."""
    segment_pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)"
        for a, b in itertools.combinations(range(_NUM_SEGMENTS), 2)
    )

    def boundary_sql(segment: str) -> str:
        return f"CAST(({segment}) * known_length DIV {_NUM_SEGMENTS} AS INT)"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    # Segment a grows by ``growth`` and segment b by ``extra - growth``; each added or removed character is one edit.
    slack = f"IF(is_known, 0, CAST(({MAX_EDIT_DISTANCE} - abs(extra)) DIV 2 AS INT))"
    growth_range = f"sequence(least(extra, 0) - {slack}, greatest(extra, 0) + {slack})"
    key_parts = ", ".join(
        [
            substring_sql("0", "a_start"),
            substring_sql("a_end", "b_start"),
            "substring(rest, b_end + 1)",
        ]
    )
    return (
        members.selectExpr("*", "length(rest) - known_length AS extra")
        .selectExpr("*", f"explode({growth_range}) AS growth")
        .selectExpr("*", f"inline(array({segment_pairs}))")
        .selectExpr(
            "*",
            f"{boundary_sql('a')} AS a_start",
            f"{boundary_sql('a + 1')} + growth AS a_end",
            f"{boundary_sql('b')} + growth AS b_start",
            f"{boundary_sql('b + 1')} + extra AS b_end",
        )
        .filter("a_start <= a_end AND b_start <= b_end")
        .selectExpr(
            "name",
            "is_known",
            "a_end - a_start + b_end - b_start - extra AS known_length",
            f"concat({substring_sql('a_start', 'a_end')}, {substring_sql('b_start', 'b_end')}) AS rest",
            f"xxhash64(bucket, a, b, {key_parts}) AS bucket",
        )
    )


def _filter_candidate_buckets(
    members: DataFrame, hot_bucket_min_pairs: int
) -> DataFrame:
    """Keep the members of buckets with both known and query names, and flag hot buckets for further splitting.

    Splitting stops once the unmatched text is no longer than the maximum edit distance, because the bucket's
    pairs are then the actual matches.
    """
    bucket_stats = members.groupBy("bucket").agg(
        *named_columns(
            pairs="double(count_if(is_known)) * count_if(NOT is_known)",
            unmatched="max(known_length)",
        )
    )
    candidate_buckets = bucket_stats.filter("pairs > 0").selectExpr(
        "bucket",
        f"pairs >= {hot_bucket_min_pairs} AND unmatched > {MAX_EDIT_DISTANCE} AS crowded",
    )
    return join_lookup(members, materialize(candidate_buckets), "bucket", ["name"])
