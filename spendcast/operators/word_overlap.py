"""Match each name to its most similar candidate by word-level Jaccard similarity.

Joining on common words would pair a name with a large share of all candidates, so pairs come from three
blocking strategies that each generate a bounded number of them: word subsets when both names are short,
shared rare words, and locality-sensitive hashing (LSH) of common words. The first two are exact. LSH
occasionally misses a best match that shares only common words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendcast.concurrency import run_concurrently
from spendcast.functions.arrays import prefix_scan
from spendcast.functions.sql import named_columns, with_columns
from spendcast.functions.text import words
from spendcast.operators.joins import join_lookup
from spendcast.session import get_shuffle_partitions
from spendcast.sources.staging import materialize

MIN_SIMILARITY = 0.5
SHORT_NAME_MAX_WORDS = 8
RARE_WORD_MAX_NAMES = 100

_NUM_TREES = 32
_MAX_BUCKET_CANDIDATES = 32


def find_best_word_match(
    names: DataFrame,
    candidates: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    short_name_max_words: int = SHORT_NAME_MAX_WORDS,
    rare_word_max_names: int = RARE_WORD_MAX_NAMES,
) -> DataFrame:
    """Return ``name``, ``similar_name`` and ``similarity`` for each name whose best match reaches ``min_similarity``.

    Both inputs must hold distinct values of ``name``. Similarity is the Jaccard index of the two word sets.
    LSH runs only for names whose best match so far could still be improved by common words alone.
    """
    all_names = names.selectExpr("name", "false AS is_candidate").unionByName(
        candidates.selectExpr("name", "true AS is_candidate")
    )
    tokenized = materialize(with_columns(all_names, words=words("name"))).filter(
        "size(words) > 0"
    )
    long_min_words = short_name_max_words + 1
    subset_matches, by_rarity = run_concurrently(
        names.sparkSession,
        lambda: _match_by_subset(
            tokenized.filter(f"size(words) < {long_min_words}"), min_similarity
        ),
        lambda: _split_by_rarity(
            tokenized.filter(f"size(words) >= {long_min_words * min_similarity}"),
            rare_word_max_names,
        ),
    )
    query_df = by_rarity.filter("NOT is_candidate")
    candidate_df = by_rarity.filter("is_candidate")
    best_so_far = materialize(
        _select_best_match(
            subset_matches.unionByName(_match_by_rare_word(query_df, candidate_df))
        )
    )

    # Subset matching has already compared short names with all short candidates.
    min_candidate_words = f"greatest(size(common), IF(word_count < {long_min_words}, {long_min_words}, 0))"
    lsh_queries = materialize(
        with_columns(
            query_df, ceiling=f"size(common) / (size(rare) + {min_candidate_words})"
        )
        .join(best_so_far.selectExpr("name", "similarity AS to_beat"), "name", "left")
        .filter(f"ceiling >= {min_similarity}D AND ceiling > coalesce(to_beat, 0)")
    )
    pairs = _find_lsh_candidate_pairs(
        lsh_queries,
        candidate_df.filter(f"size(common) >= {min_similarity} * word_count"),
    )
    best_matches = _select_best_match(best_so_far.unionByName(_score_pairs(pairs)))
    return best_matches.filter(f"similarity >= {min_similarity}D")


def _select_best_match(matches: DataFrame) -> DataFrame:
    best = matches.groupBy("name").agg(
        *named_columns(
            best="min(struct(-similarity AS rank, similar_name, similarity))"
        )
    )
    return best.selectExpr("name", "best.similar_name", "best.similarity")


def _score_pairs(
    pairs: DataFrame, shared: str = "size(array_intersect(words, candidate.words))"
) -> DataFrame:
    return with_columns(pairs, shared=shared).selectExpr(
        "name",
        "candidate.name AS similar_name",
        "shared / (word_count + candidate.word_count - shared) AS similarity",
    )


def _match_by_subset(tokenized: DataFrame, min_similarity: float) -> DataFrame:
    """Join each sufficiently large subset of a name's words to the shortest candidate that contains it.

    A pair is scored as if it shared only that subset, which is exact for the best pair and a lower bound for others.
    """
    subset_words = "filter(words, (word, place) -> bit_get(mask, place) = 1)"
    subsets = (
        with_columns(
            tokenized,
            word_count="size(words)",
            mask="explode(sequence(1, shiftleft(1, size(words)) - 1))",
        )
        .filter(f"bit_count(mask) >= {min_similarity} * word_count")
        .selectExpr("* EXCEPT (words)", f"array_join({subset_words}, ' ') AS subset")
    )
    shortest = (
        subsets.filter("is_candidate")
        .groupBy("subset")
        .agg(*named_columns(candidate="min(struct(word_count, name))"))
    )
    pairs = join_lookup(
        subsets.filter("NOT is_candidate"), materialize(shortest), "subset", ["name"]
    )
    return _score_pairs(pairs, shared="bit_count(mask)")


def _split_by_rarity(tokenized: DataFrame, rare_word_max_names: int) -> DataFrame:
    """Split each name's words into ``rare`` and ``common`` arrays by their document frequency among candidates."""
    tokens = tokenized.selectExpr("name", "is_candidate", "explode(words) AS word")
    doc_freq = (
        tokens.filter("is_candidate")
        .groupBy("word")
        .agg(*named_columns(uses="count(*)"))
    )
    flagged = join_lookup(
        tokens,
        materialize(doc_freq.filter(f"uses > {rare_word_max_names}")),
        "word",
        ["name"],
        "left",
    )
    aggregations = named_columns(
        words="collect_list(word)",
        word_count="int(count(*))",
        rare="collect_list(word) FILTER (WHERE uses IS NULL)",
        common="sort_array(collect_list(word) FILTER (WHERE uses IS NOT NULL))",
    )
    return materialize(flagged.groupBy("name", "is_candidate").agg(*aggregations))


def _match_by_rare_word(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
    inverted_index = candidate_df.selectExpr(
        "explode(rare) AS word", "struct(word_count, name, words) AS candidate"
    )
    probes = query_df.selectExpr("name", "words", "word_count", "explode(rare) AS word")
    return _score_pairs(
        join_lookup(probes, materialize(inverted_index), "word", ["name"])
    )


def _find_lsh_candidate_pairs(
    query_df: DataFrame, candidate_df: DataFrame
) -> DataFrame:
    """Return the distinct pairs that collide in a forest of MinHash tries (Bawa, Condie and Ganesan, "LSH Forest", 2005).

    Each tree applies its own random permutation to the common words, and a name's path is its words in that
    order. An oversized bucket is split on the next word and represented by its shortest member. This bounds
    the number of pairs per name and tree, regardless of the total number of candidates.
    """
    hashes = "sort_array(transform(common, word -> xxhash64(tree, word)))"
    buckets = f"posexplode_outer(slice({prefix_scan(hashes, 'carried ^ number')}, 2, size(common))) AS (depth, bucket)"

    def assign_buckets(df: DataFrame) -> DataFrame:
        per_tree = df.selectExpr(
            "name",
            "word_count",
            "common",
            f"explode(sequence(1, {_NUM_TREES})) AS tree",
        )
        return per_tree.selectExpr("name", "word_count", "tree", buckets)

    if query_df.isEmpty():
        return with_columns(query_df, candidate="struct(word_count, name, words)")
    # Deduplicate candidates by their common words: the shortest scores highest when only those words are shared.
    deduplicated = candidate_df.groupBy("common").agg(
        *named_columns(smallest="min(struct(word_count, name))")
    )
    num_partitions = get_shuffle_partitions(candidate_df.sparkSession)
    bucketed = materialize(
        assign_buckets(
            deduplicated.select("common", "smallest.*").repartition(
                num_partitions, "name"
            )
        )
    )
    sizes = bucketed.groupBy("bucket").agg(
        *named_columns(
            members="count(*)", smallest="min(struct(word_count, name)).name"
        )
    )
    oversized = materialize(
        sizes.filter(f"members > {_MAX_BUCKET_CANDIDATES}").selectExpr(
            "bucket", "smallest AS similar_name"
        )
    )
    leaves = (
        join_lookup(bucketed, oversized, "bucket", ["name"], "left_anti")
        .groupBy("name", "tree")
        .agg(*named_columns(bucket="min_by(bucket, depth)"))
        .selectExpr("bucket", "name AS similar_name")
    )
    hits = join_lookup(
        assign_buckets(query_df.repartition(num_partitions, "name")),
        materialize(oversized.union(leaves)),
        "bucket",
        ["name"],
    )
    pairs = (
        hits.select("name", "similar_name")
        .distinct()
        .join(query_df.select("name", "words", "word_count"), "name")
    )
    candidate_lookup = candidate_df.selectExpr(
        "name AS similar_name", "struct(word_count, name, words) AS candidate"
    )
    return join_lookup(materialize(pairs), candidate_lookup, "similar_name", ["name"])
