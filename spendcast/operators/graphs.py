"""Chain resolution and connected components on the graph of renames.

Both operators need a number of iterations that is logarithmic in the chain length. Each iteration is
materialized to shared storage, so an executor failure costs one iteration and query plans stay short.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from spendcast.functions.sql import named_columns
from spendcast.operators.joins import join_lookup
from spendcast.sources.sizes import inherit_size_estimate
from spendcast.sources.staging import materialize, materialize_with_metrics


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links from every ``source`` while the current name has exactly one ``target`` other than itself.

    Returns ``name``, ``status``, ``final_name`` and ``hops``. The status is ``ambiguous`` if the path ends
    at a name with several targets, ``ring`` if it enters a cycle, and ``resolved`` otherwise.

    Uses pointer jumping: each iteration extends every pending path with the path of the name it has
    reached, doubling its length. The pending path closest to a terminal node always completes, so if an
    iteration completes none, only cycles remain.
    """
    target_bounds = links.groupBy("source").agg(
        *named_columns(target="min(target)", other="max(target)")
    )
    paths = target_bounds.selectExpr(
        "source AS name",
        "CASE WHEN target <> other THEN 'ambiguous' WHEN target = source THEN 'resolved' END AS status",
        "IF(target <> other, source, target) AS reached",
        "CAST(target = other AND target <> source AS BIGINT) AS hops",
    )
    prev_pending_count = None
    while True:
        paths, metrics = materialize_with_metrics(
            paths, open="count_if(status IS NULL)"
        )
        if metrics["open"] in (0, prev_pending_count):
            break
        prev_pending_count = metrics["open"]
        next_paths = paths.selectExpr(
            "name AS reached", "struct(status, reached, hops) AS onward"
        )
        extended_paths = join_lookup(
            paths.filter("status IS NULL"), next_paths, "reached", ["name"], "left"
        ).selectExpr(
            "name",
            "IF(onward IS NULL, 'resolved', onward.status) AS status",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
        )
        paths = paths.filter("status IS NOT NULL").unionByName(extended_paths)
    return paths.selectExpr(
        "name",
        "coalesce(status, 'ring') AS status",
        "IF(status IS NULL, NULL, reached) AS final_name",
        "CAST(IF(status IS NULL, NULL, hops) AS INT) AS hops",
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map every ``name`` to the ``root`` of its connected component, treating links as undirected.

    This is the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges are redirected to smaller names until each component is a star. The
    edge count never grows, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(
        links.filter("source <> target")
        .selectExpr("greatest(source, target) AS high", "least(source, target) AS low")
        .distinct()
    )
    unchanged_steps = 0
    for step in itertools.cycle([_small_star, _large_star]):
        distinct_edges = (
            step(edges).groupBy("high", "low").agg(*named_columns(moved="max(moved)"))
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges, moves="count_if(moved)"
        )
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    self_loops = links.selectExpr("explode(array(source, target)) AS name").selectExpr(
        "name", "name AS root"
    )
    return (
        self_loops.unionByName(edges.selectExpr("high AS name", "low AS root"))
        .groupBy("name")
        .agg(*named_columns(root="min(root)"))
    )


def _find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    """Return each node's minimum neighbour. The materialized edges bound the result size, so sizing it needs no job."""
    return inherit_size_estimate(
        edges.groupBy("high")
        .agg(*named_columns(lowest="min(low)"))
        .withColumnRenamed("high", key),
        edges,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the ``low`` endpoint of each edge with that node's minimum neighbour."""
    return join_lookup(
        edges, _find_min_neighbours(edges, "low"), "low", ["high"], "left"
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return join_lookup(
        edges, _find_min_neighbours(edges, "high"), "high", ["low"]
    ).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )
