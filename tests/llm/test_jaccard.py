"""Test the blocked Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import jaccard, jobs
from spendcast.llm.batches import sizes_to_offsets
from spendcast.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from spendcast.llm.sparse_product import connected_component_roots, overlap_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def brute_force_clusters(rows, threshold_percent=75, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (left, right)
        for left, right in itertools.combinations(range(len(rows)), 2)
        if not shingle_sets[left].isdisjoint(shingle_sets[right])
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_percent * len(shingle_sets[left] | shingle_sets[right])
    ]
    link_counts = Counter(itertools.chain(*edges))
    component_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in find_connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    )


def make_near_duplicates(seed, count, length, max_edits):
    rng = random.Random(seed)
    for _ in range(count):
        words = random_words(seed, length)[: length - rng.randrange(max_edits + 1)]
        for _ in range(rng.randrange(max_edits + 1)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        yield " ".join(words)


def make_edge_case_corpus():
    chain_words = random_words(1, 200)
    threshold_words = random_words(2, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["One two", "one\tTWO ", "one two three", "É a", "é a", "a " * 40, "a " * 9],
        *[" ".join(threshold_words[:length]) for length in (20, 16, 12)],
        *[" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)],
        *[
            " ".join(random_words(3, 50) + random_words(seed, seed % 14))
            for seed in range(10, 50)
        ],
        *make_near_duplicates(4, 90, 70, 4),
        *[" ".join(random_words(seed, 40, vocabulary=2)) for seed in range(40)],
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    return [
        *rows,
        rows[3],
        (None, " ".join(threshold_words)),
        (None, "all alone here"),
        (5, "a second text under one id"),
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoinConfig(block_rows=16), JaccardJoinConfig(3, 50, block_entries=900)],
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    rows = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "block", "node"),
        join,
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, join.percent, join.shingle_words
    )


def test_clusters_match_brute_force_without_link_counts_or_broadcast(shuffling_spark):
    rows = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        create_documents_df(shuffling_spark, rows),
        JaccardJoinConfig(block_rows=8),
        count_links=False,
    )
    assert Counter(map(tuple, clusters_df.collect())) == Counter(
        row[:3] for row in brute_force_clusters(rows).elements()
    )


@pytest.fixture
def tile_counts(monkeypatch):
    counts, original_multiply = [], jaccard._multiply

    def multiply_spy(blocks, tiles, join):
        counts.append(tiles.count())
        return original_multiply(blocks, tiles, join)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    return counts


def test_links_between_template_copies_are_counted_without_tiles(spark, tile_counts):
    copies = [
        (doc_id, " ".join([*random_words(1, 60), f"serial{doc_id}"]))
        for doc_id in range(500)
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, copies), JaccardJoinConfig(block_rows=16)
    )
    assert clusters_df.select("component_id", "n_links").collect() == [(0, 499)] * 500
    assert tile_counts == [0]


def test_link_counting_uses_tiles_only_for_heavily_edited_copies(
    shuffling_spark, tile_counts
):
    rows = list(
        enumerate(
            [
                *make_near_duplicates(1, 400, 200, 2),
                *make_near_duplicates(1, 6, 200, 12),
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        create_documents_df(shuffling_spark, rows), JaccardJoinConfig(block_rows=8)
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)
    assert 0 < sum(tile_counts) < 4 * 400 / 8


def test_no_tiles_between_dissimilar_documents_sharing_a_template(spark, tile_counts):
    template = random_words(1, 100)
    rows = [
        (0, " ".join(template)),
        *(
            (doc_id, " ".join(template + random_words(doc_id, 25)))
            for doc_id in range(2, 322)
        ),
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), JaccardJoinConfig(block_rows=16)
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)
    assert tile_counts == [320 / 16]


def test_positional_filter_prunes_tiles_for_late_prefix_matches(spark, tile_counts):
    template = random_words(1, 100)
    suffix_lengths = {doc_id: 10 if doc_id < 10 else 30 for doc_id in range(2, 330)}
    rows = [
        (doc_id, " ".join(template + random_words(doc_id, length)))
        for doc_id, length in suffix_lengths.items()
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), JaccardJoinConfig(block_rows=16)
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)
    assert tile_counts == [0]


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_largest_partner_is_max_size_meeting_overlap_threshold(spark, percent):
    config = JaccardJoinConfig(percent=percent)
    cases_df = spark.range(1600).selectExpr(
        "id DIV 40 + 1 AS size", "id % 40 + 1 AS overlap"
    )
    for size, overlap, max_size in cases_df.selectExpr(
        "*", config.largest_partner("size", "overlap")
    ).collect():
        assert (
            config.least_overlap(size, max_size)
            <= overlap
            < config.least_overlap(size, max_size + 1)
        )


def test_skewed_shingle_join_emits_each_pair_once_and_spreads_across_partitions(
    shuffling_spark,
):
    postings_df = shuffling_spark.range(900).selectExpr(
        "IF(id < 300, -1, id DIV 2) AS shingle",
        "struct(id AS family, 1 AS parts) AS one",
        "id % 2 = 0 AS early",
    )
    pairs_df = jaccard._join_postings(postings_df, 16).selectExpr(
        "one.family", "other.family", "spark_partition_id()"
    )
    actual = pairs_df.collect()
    expected = [
        *itertools.product(range(300), range(0, 300, 2)),
        *((family_id, family_id - family_id % 2) for family_id in range(300, 900)),
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 4


def test_deduplication_uses_linear_tile_count_and_keeps_one_row_per_cluster(
    spark, tile_counts
):
    copies = [
        (
            doc_id,
            " ".join(
                [f"a{doc_id // 2}", *random_words(1, 300), f"z{(doc_id + 1) // 2}"]
            ),
        )
        for doc_id in range(10, 650)
    ]
    other_rows = [(1, None), (2, None), (3, "twice"), (3, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, copies + other_rows), "component_id"
    )
    deduped_df = drop_near_duplicates(docs_df, JaccardJoinConfig(block_rows=16))
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 10, None]
    )
    assert 0 < sum(tile_counts) < 640 / 16


def test_deduplication_does_not_shuffle_retained_documents(spark):
    deduped_df = drop_near_duplicates(
        create_documents_df(
            spark, [(1, "one text"), (2, "One  text"), (3, "other"), (None, "other")]
        )
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter([1, 3, None])
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplication_returns_same_rows_without_broadcast(shuffling_spark):
    rows = [
        (1, "one text"),
        (2, "One  text"),
        (4, "alone"),
        *[(3, "repeated")] * 300,
        *[(None, "no id")] * 300,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(shuffling_spark, rows), "stays"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        1: 1,
        3: 1,
        4: 1,
        None: 300,
    }


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    actual = jobs.group_similar_documents(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_overlap_counts_match_matmul_for_sparse_columns_and_multiple_dense_panels():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 6000)) < np.linspace(0, 1, 6000) for num_rows in (40, 30)
    )
    sparse = [
        (np.nonzero(matrix)[1] * 7 - 99, sizes_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert np.array_equal(overlap_counts(*sparse), left.astype(int) @ right.T)
    assert np.array_equal(overlap_counts(sparse[0]), left.astype(int) @ left.T)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_component_root_is_minimum_node_id(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert connected_component_roots(src, dst, 20).tolist() == [
        min(component) for component in find_connected_components(20, edges)
    ]
