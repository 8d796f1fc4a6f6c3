"""Exact Jaccard similarity join on word shingles, using blocked multiplication of the document-shingle matrix.

If A is the binary document-shingle matrix, A times its transpose gives all pairwise intersection sizes. Only the
tiles of that product that can contain a link (a pair at or above the threshold) are computed:

1. Drop columns with a single entry, as they contribute to no overlap, then rows with too few entries left to
   reach the threshold. Deduplicate identical rows and record their number of copies.
2. Apply prefix filtering: with columns sorted by ascending frequency, two rows can match only if their prefixes
   intersect (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
3. Bucket rows into families by one prefix column to co-locate near-duplicates, and split each family into blocks
   of bounded size. Apply positional filtering: two families are candidates only if they share a prefix column
   from which both have enough remaining entries for their sizes (Xiao, Wang, Lin and Yu, "Efficient Similarity
   Joins for Near Duplicate Detection", 2008).
4. Skip the tiles within a family that is ``settled``, meaning that size bounds alone decide all its pairs: its
   rows either share too little to match each other, or are so close to one centroid that they must all match.
5. Multiply the two blocks of each tile and discard pairs below the minimum overlap for their sizes. Each task
   emits a link count and one spanning edge per row, never the pairs themselves.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.functions.sql import named_columns, with_columns
from spendcast.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    rolling_hashes,
    limit_arrow_batch_size,
    split_words,
    unpack,
)
from spendcast.llm.columns import restore_original_columns, nest_original_columns
from spendcast.llm.corpus_counts import BLOCK_BYTES, CountLookup, map_with_counts
from spendcast.llm.sparse_product import connected_component_roots, overlap_counts
from spendcast.operators.graphs import find_connected_components
from spendcast.operators.joins import join_lookup
from spendcast.session import get_shuffle_partitions
from spendcast.sources.staging import (
    materialize,
    materialize_with_metrics,
    stage_and_release,
)

_POSTING_PAIRS_PER_TASK = 1 << 24
_MAX_POSTING_TASKS = 1 << 16
_MATRIX_ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "node": pa.string(),
        "columns": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "short_prefix": pa.int32(),
        "family": pa.int64(),
    }
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity settings and block size limits for the join. Block sizes do not affect the results."""

    shingle_words: int = 5
    percent: int = 75
    block_rows: int = 1024
    block_entries: int = 1 << 17
    text_block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be within 1 to 100 percent"
            )

    def least_overlap(self, size, other_size):
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def least_size(self, size):
        """Return the minimum size of a set that can match a set of this size."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size: str, overlap: str) -> str:
        """Return SQL for the maximum size of a set that can match a set of this size with the given overlap."""
        return f"{100 + self.percent} * ({overlap}) DIV {self.percent} - {size}"


def cluster_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` for each input row.

    Each document is represented by its distinct shingles, with A-Z lowercased. A text shorter than the shingle
    width is a single shingle, and long texts are never truncated. ``component_id`` is the smallest id in the
    connected component, and ``n_links`` is the number of other rows that the row matches. A document without words
    has no shingles and no links. Duplicate rows and rows that share an id count as separate documents. A row with
    a null id is matched as usual, but its id is ignored when choosing ``component_id``.

    In a large cluster, links among the rows near the centroid are counted without matrix multiplication, while
    each remaining row is compared with the whole cluster. With ``count_links=False``, rows already connected
    through one block of the cluster are not compared again, regardless of their distance from the centroid.
    """
    rows = map_with_counts(
        docs,
        lambda block: np.concatenate(_shingle_sets(block["text"], join.shingle_words)),
        functools.partial(_build_matrix_rows, join),
        from_arrow_schema(_MATRIX_ROW_SCHEMA),
        join.text_block_bytes,
    )
    candidates = rows.where("node IS NOT NULL")
    first_aggs = {
        name: f"first({name})"
        for name in ("n_shingles", "columns", "prefix", "short_prefix", "family")
    }
    deduplicated = candidates.groupBy("node").agg(
        *named_columns(first_id="min(doc_id)", copies="count(*)", **first_aggs)
    )
    matrix = stage_and_release(
        with_columns(deduplicated, joined_to="string(NULL)", sure_links="copies - 1")
    )
    matrix = _regroup_oversized_families(
        matrix,
        join,
        _find_roots_by_centroid if count_links else _find_roots_by_first_blocks,
    )
    blocks = _group_into_blocks(matrix, join)
    edges = _multiply(blocks, _candidate_tiles(blocks, join), join)
    members = candidates.select("doc_id", "n_shingles", "node")
    singletons = rows.where("node IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    clusters = (
        join_lookup(members, _label_components(matrix, edges), "node", ["doc_id"])
        .select(singletons.columns)
        .union(singletons)
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all its columns.

    Rows with the same id and text are deduplicated, with ties broken by their other columns. Rows with a null id
    are always kept. Only dropped or duplicate ids are looked up, and texts are compared only for duplicate ids.
    """
    clusters = cluster_near_duplicates(
        docs.where("doc_id IS NOT NULL"), join, count_links=False
    )
    id_stats = clusters.groupBy("doc_id").agg(
        *named_columns(stays="bool_or(doc_id = component_id)", uses="count(*)")
    )
    affected_ids, metrics = materialize_with_metrics(
        id_stats.where("NOT stays OR uses > 1"), repeated="count_if(stays)"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return restore_original_columns(
            join_lookup(
                nest_original_columns(docs, doc_id="doc_id"),
                ids.select("doc_id"),
                "doc_id",
                ["doc_id"],
                how,
            )
        )

    unaffected_docs = filter_by_ids(affected_ids, "anti")
    if not metrics["repeated"]:
        return unaffected_docs
    duplicate_id_docs = nest_original_columns(
        filter_by_ids(affected_ids.where("stays"), "semi"), doc_id="doc_id", text="text"
    )
    deduplicated = duplicate_id_docs.groupBy("doc_id", "text").agg(
        *named_columns(original="min_by(original, string(original))")
    )
    return unaffected_docs.union(restore_original_columns(deduplicated))


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = rolling_hashes(
        words.hashes(),
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(lengths.clip(max=width), counts),
    )
    shingle_sets = []
    for start, stop in itertools.pairwise(sizes_to_offsets(counts).tolist()):
        shingles = np.sort(hashes[start:stop])
        duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
        shingle_sets.append(
            np.delete(shingles, duplicate_indices)
            if len(duplicate_indices)
            else shingles
        )
    return shingle_sets


def _build_matrix_rows(
    join: JaccardJoinConfig, block: pa.Table, counts: CountLookup
) -> pa.Table:
    """Build one row per document. Match candidates also get their shared columns and a row hash, ``node``."""
    shingle_sets = _shingle_sets(block["text"], join.shingle_words)
    offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
    # Round counts up to powers of two so that near-duplicates sort their common columns in the same hash order.
    log_frequencies = np.ceil(np.log2(counts(np.concatenate(shingle_sets)))).astype(
        np.int8
    )
    shared_counts = np.diff(sizes_to_offsets(log_frequencies > 0)[offsets]).tolist()
    rows = []
    for doc_id, shingles, start, n_shared in zip(
        block["doc_id"].to_pylist(), shingle_sets, offsets.tolist(), shared_counts
    ):
        size = len(shingles)
        rows.append({"doc_id": doc_id, "n_shingles": size})
        if not size or n_shared < join.least_size(size):
            continue
        order = np.argsort(log_frequencies[start : start + size], kind="stable")[
            size - n_shared :
        ]
        columns = shingles[order].view(np.int64)
        prefix_frequencies = log_frequencies[
            start + order[: n_shared - join.least_size(size) + 1]
        ]
        short_prefix = max(n_shared - join.least_overlap(size, size) + 1, 0)
        family = int(
            columns[np.searchsorted(prefix_frequencies, prefix_frequencies[-1])]
        )
        # Sets that differ only in unique shingles have the same links, so they share a node if they match each other.
        rows[-1].update(
            node=xxhash.xxh3_128_hexdigest(
                columns if short_prefix else shingles, seed=size
            ),
            columns=columns.tobytes(),
            prefix=columns[: len(prefix_frequencies)],
            short_prefix=short_prefix,
            # Every matching pair includes a row with a short prefix, so rows without one go in separate families.
            family=family if short_prefix else ~family,
        )
    return pa.Table.from_pylist(rows, _MATRIX_ROW_SCHEMA)


def _find_oversized_families(matrix: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the families that exceed one block, with their ``documents`` count and required number of ``parts``."""
    load_factor = f"greatest(count(*) / {join.block_rows}, sum(n_shingles) / {join.block_entries})"
    size_aggs = named_columns(
        parts=f"int(least(ceil({load_factor}), count(*)))", documents="sum(copies)"
    )
    return matrix.groupBy("family").agg(*size_aggs).where("parts > 1")


def _group_into_blocks(matrix: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Hash-partition each family into blocks and stage one row per block, with its matrix rows and prefixes."""
    with_part_counts = join_lookup(
        matrix,
        materialize(_find_oversized_families(matrix, join)),
        "family",
        ["node"],
        "left",
    )
    partitioned = with_columns(
        with_part_counts.fillna({"parts": 1}), part="int(pmod(xxhash64(node), parts))"
    )
    blocks = partitioned.groupBy(
        "family",
        "part",
        "parts",
        *named_columns(settled="joined_to IS NOT NULL OR short_prefix = 0"),
    ).agg(
        *named_columns(
            rows="collect_list(struct(node, n_shingles, copies, columns))",
            prefixes="collect_list(struct(n_shingles, length(columns) DIV 8 AS entries, prefix))",
        )
    )
    return stage_and_release(blocks)


def _regroup_oversized_families(
    matrix: DataFrame,
    join: JaccardJoinConfig,
    find_roots: Callable[[DataFrame, JaccardJoinConfig], DataFrame],
) -> DataFrame:
    """Move rows that ``find_roots`` finds connected into settled families, setting ``joined_to`` to their root.

    Their ``sure_links`` counts are only valid if all rows with the same root match each other.
    """
    oversized, metrics = materialize_with_metrics(
        _find_oversized_families(matrix, join), families="count(*)"
    )
    if not metrics["families"]:
        return matrix
    blocks = _group_into_blocks(
        join_lookup(matrix, oversized, "family", ["node"], "semi"), join
    )
    roots = materialize(with_columns(find_roots(blocks, join), family="xxhash64(root)"))
    # Groups that fit in one block keep their family, since many tiny families would produce many tiny tiles.
    large_groups = materialize(
        _find_oversized_families(
            roots.join(matrix.select("node", "n_shingles", "copies"), "node"), join
        )
    )
    assignments = join_lookup(roots, large_groups, "family", ["node"]).select(
        "node", "root", "documents"
    )
    regrouped = with_columns(
        matrix.join(assignments, "node", "left"),
        family="nvl2(root, xxhash64(root), family)",
        joined_to="root",
        sure_links="coalesce(documents, copies) - 1",
    )
    return stage_and_release(regrouped.select(matrix.columns))


def _find_roots_by_first_blocks(
    blocks: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Find the ``root`` of each ``node`` using only links that involve the first block of a family.

    Each first block is multiplied with the rest of its family and with the first blocks of its candidate families.
    """
    remaining_blocks = blocks.where("part > 0 AND NOT settled")
    intra_family = remaining_blocks.selectExpr(
        "family", "family AS other_family", "part AS other_part"
    )
    inter_family = _candidate_family_pairs(blocks, join).selectExpr(
        "family", "other_family", "0 AS other_part"
    )
    edges = _multiply(
        blocks, with_columns(intra_family.union(inter_family), part="0"), join
    )
    return find_connected_components(edges).withColumnRenamed("name", "node")


def _find_roots_by_centroid(blocks: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each ``node`` that is guaranteed to match all other nodes with the same ``root``.

    A centroid consists of the columns present in most rows of a family's first block. Each family uses the centroid
    of the largest among itself and its candidate families. Rows containing a and b of a centroid's c columns share
    at least a + b - c. So all rows for which 2a - c reaches the minimum overlap for their own size match each
    other, for any choice of centroid.
    """

    @arrow_udf("BINARY")
    def compute_centroids(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_majority_columns(block.values).tobytes() for block in rows], pa.binary()
        )

    @arrow_udf("ARRAY<STRING>")
    def find_nearby_nodes(rows: pa.Array, centroids: pa.Array) -> pa.Array:
        nodes = [
            _nodes_near_centroid(join, block.values, centroid.as_py())
            for block, centroid in zip(rows, centroids)
        ]
        return pa.array(nodes, pa.list_(pa.string()))

    pairs = _candidate_family_pairs(blocks, join)
    symmetric_pairs = pairs.union(
        pairs.select("other_family", "other_parts", "family", "parts")
    )
    candidates = symmetric_pairs.union(
        blocks.select("family", "parts", "family", "parts")
    )
    leaders = materialize(
        candidates.groupBy("family").agg(
            *named_columns(leader="max(struct(other_parts, other_family)).other_family")
        )
    )
    centroids = materialize(
        blocks.where("part = 0").select(
            *named_columns(leader="family"), compute_centroids("rows").alias("centre")
        )
    )
    with_centroids = join_lookup(
        blocks,
        materialize(join_lookup(leaders, centroids, "leader", ["family"])),
        "family",
        ["part"],
    )
    # The '+' prefix sorts roots before all nodes, which speeds up the connected components search.
    return with_centroids.select(
        explode(find_nearby_nodes("rows", "centre")).alias("node"),
        *named_columns(root="concat('+', leader)"),
    )


def _majority_columns(rows: pa.StructArray) -> np.ndarray:
    columns, row_counts = np.unique(
        unpack(rows.field("columns"), np.int64)[0], return_counts=True
    )
    return columns[2 * row_counts > len(rows)]


def _nodes_near_centroid(
    join: JaccardJoinConfig, rows: pa.StructArray, packed_centroid: bytes
) -> list[str]:
    columns, offsets = unpack(rows.field("columns"), np.int64)
    centroid = np.frombuffer(packed_centroid, np.int64)
    sizes = rows.field("n_shingles").to_numpy()
    overlaps = np.diff(sizes_to_offsets(np.isin(columns, centroid))[offsets])
    return (
        rows.field("node")
        .filter(2 * overlaps - len(centroid) >= join.least_overlap(sizes, sizes))
        .to_pylist()
    )


def _candidate_family_pairs(blocks: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the distinct pairs of families that may contain a link, with their part counts.

    The overlap of two rows is bounded by the entries each has remaining at their first common column. So each
    prefix column has a ``reach``: the maximum size of a set that the row can match from that position. For the
    smaller of two matching rows, that column is ``early``, meaning its reach is at least the row's own size.
    """
    reach_expr = join.largest_partner("n_shingles", "entries - place")
    prefix_entries = (
        blocks.selectExpr("struct(family, parts) AS one", "inline(prefixes)")
        .selectExpr(
            "one", "n_shingles", "entries", "posexplode(prefix) AS (place, shingle)"
        )
        .select("shingle", "one", "n_shingles", *named_columns(reach=reach_expr))
    )
    bounds = named_columns(
        smallest="min(n_shingles)",
        reach="max(reach)",
        early="bool_or(reach >= n_shingles)",
    )
    return (
        _join_postings(
            stage_and_release(prefix_entries.groupBy("shingle", "one").agg(*bounds)),
            join.block_rows,
        )
        .where("one <> other AND other_smallest <= reach AND smallest <= other_reach")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .distinct()
        .selectExpr(
            "one.*", "other.family AS other_family", "other.parts AS other_parts"
        )
    )


def _join_postings(postings: DataFrame, bucket_size: int) -> DataFrame:
    """Join each posting to every ``early`` posting of the same shingle.

    To handle skew, shingles that occur in more than ``bucket_size`` families are salted on both sides into buckets
    of about that size. Each pair of buckets is a separate join key, so no single task has to pair all postings of
    a hot shingle.
    """
    posting_counts = postings.groupBy("shingle").agg(
        *named_columns(holders="count(*)", early_holders="count_if(early)")
    )
    hot_shingles, metrics = materialize_with_metrics(
        posting_counts.where(f"holders > {bucket_size} AND early_holders > 0"),
        pairs="sum(double(holders) * early_holders)",
    )
    right_aliases = {
        "one": "other",
        "smallest": "other_smallest",
        "reach": "other_reach",
    }
    if not metrics["pairs"]:
        return postings.join(
            postings.where("early").withColumnsRenamed(right_aliases).hint("merge"),
            "shingle",
        )

    def num_buckets_expr(count_col: str) -> str:
        return f"coalesce(ceil({count_col} / {bucket_size}), 1)"

    def salt_expr(count_col: str) -> str:
        return f"pmod(xxhash64(one.family), {num_buckets_expr(count_col)})"

    def explode_salts_expr(count_col: str) -> str:
        return f"explode(sequence(0, {num_buckets_expr(count_col)} - 1))"

    with_counts = join_lookup(postings, hot_shingles, "shingle", ["one"], "left")
    left = with_columns(
        with_counts,
        strip=salt_expr("holders"),
        other_strip=explode_salts_expr("early_holders"),
    )
    right = with_columns(
        with_counts.where("early"),
        strip=explode_salts_expr("holders"),
        other_strip=salt_expr("early_holders"),
    )
    # Cost depends on the number of output pairs rather than shuffle bytes, so AQE cannot size the partitions.
    required_tasks = min(
        int(metrics["pairs"]) // _POSTING_PAIRS_PER_TASK, _MAX_POSTING_TASKS
    )
    num_partitions = max(required_tasks, get_shuffle_partitions(postings.sparkSession))
    join_keys = ["shingle", "strip", "other_strip"]
    right = right.withColumnsRenamed(right_aliases).repartition(
        num_partitions, *join_keys
    )
    return left.repartition(num_partitions, *join_keys).join(
        right.hint("merge"), join_keys
    )


def _candidate_tiles(blocks: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the distinct off-diagonal block pairs that may contain a link."""
    inter_family = with_columns(
        _candidate_family_pairs(blocks, join), part="explode(sequence(0, parts - 1))"
    ).selectExpr(
        "family",
        "part",
        "other_family",
        "explode(sequence(0, other_parts - 1)) AS other_part",
    )
    intra_family = blocks.where("part > 0 AND NOT settled").selectExpr(
        "family",
        "part",
        "family AS other_family",
        "explode(sequence(0, part - 1)) AS other_part",
    )
    return inter_family.unionByName(intra_family)


def _multiply(
    blocks: DataFrame, tiles: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Compute the given tiles and the diagonal tiles, returning edges with the ``links`` count of their source."""
    other_blocks = blocks.selectExpr(
        "family AS other_family", "part AS other_part", "rows AS other_rows"
    )
    block_pairs = (
        tiles.join(blocks.select("family", "part", "rows"), ["family", "part"])
        .join(other_blocks, ["other_family", "other_part"])
        .select("rows", "other_rows")
        .unionByName(
            blocks.where("size(rows) > 1 AND NOT settled").select("rows"),
            allowMissingColumns=True,
        )
    )

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if edge_batches := [
                _tile_edges(join, *pair)
                for pair in zip(batch["rows"], batch["other_rows"])
            ]:
                yield pa.concat_batches(edge_batches)
            release_memory()

    with limit_arrow_batch_size(block_pairs.sparkSession):
        return stage_and_release(
            block_pairs.mapInArrow(
                multiply_tiles, "source STRING, target STRING, links BIGINT"
            )
        )


def _tile_edges(
    join: JaccardJoinConfig, block: pa.ListScalar, other_block: pa.ListScalar
) -> pa.RecordBatch:
    sides = [side.values for side in (block, other_block) if side.is_valid]
    sizes, copies = (
        [side.field(name).to_numpy() for side in sides]
        for name in ("n_shingles", "copies")
    )
    overlaps = overlap_counts(
        *(unpack(side.field("columns"), np.int64) for side in sides)
    )
    is_match = overlaps >= join.least_overlap(sizes[0][:, None], sizes[-1])
    left, right = np.nonzero(is_match if other_block.is_valid else np.triu(is_match, 1))
    right = right + len(sides[0]) * other_block.is_valid

    nodes = pa.concat_arrays([side.field("node") for side in sides])
    copies = np.concatenate(copies)
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    # Point each edge at the smallest node in its component to speed up the global connected components search.
    order = pc.sort_indices(nodes).to_numpy()
    ranks = np.argsort(order)
    targets = nodes.take(
        order[connected_component_roots(ranks[left], ranks[right], len(nodes))[ranks]]
    )
    return pa.record_batch(
        {"source": nodes, "target": targets, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _label_components(matrix: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` and the ``n_links`` of each of its copies."""
    known_edges = matrix.where("joined_to IS NOT NULL").select("node", "joined_to")
    roots = find_connected_components(
        edges.select("source", "target").union(known_edges)
    ).withColumnRenamed("name", "node")
    link_counts = edges.groupBy(*named_columns(node="source")).agg(
        *named_columns(links="sum(links)")
    )
    nodes = materialize(
        matrix.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "coalesce(root, node) AS root",
            "sure_links + coalesce(links, 0) AS n_links",
        )
    )
    component_ids = materialize(
        nodes.groupBy("root").agg(*named_columns(component_id="min(first_id)"))
    )
    return materialize(
        join_lookup(nodes, component_ids, "root", ["node"]).select(
            "node", "component_id", "n_links"
        )
    )
