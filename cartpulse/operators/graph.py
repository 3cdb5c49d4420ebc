"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is materialized to truncate lineage, so plans stay short and losing an executor costs at
most one pass. Joins on a node use a skew-aware lookup, since one node can have most of the edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cartpulse.operators.joins import SkewedKey, fits_broadcast
from cartpulse.session import estimate_task_count
from cartpulse.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
    drop_scratch_tables,
)

_STEPS_PER_PASS = 5

# Each pruning pass only tracks fringe nodes: those with a degree below this multiple of k.
_FRINGE_FACTOR = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative error of ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``share``, which sums to 1 per source. A dangling node
    distributes its score evenly over all nodes. Edges are shuffled once and reused by every step.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    edges = materialize(edges.select("source", "target", "share"))
    sources = edges.select(
        col("source").alias("node"), lit(False).alias("dangling")
    ).distinct()
    nodes, metrics = materialize_with_metrics(
        nodes.join(sources, "node", "left").fillna({"dangling": True}),
        mass=F.count("*"),
        dangling_mass=count_if("dangling"),
    )
    node_count = metrics["mass"]
    scores = nodes.select("node", lit(1.0).alias("score"))
    if node_count == 0:
        return scores

    # A self-loop with a null share keeps each node in every step and preserves its previous score.
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), "dangling"
    )
    all_edges = edges.unionByName(self_loops, allowMissingColumns=True)
    source_key = SkewedKey(
        edges, "source", estimate_task_count(edges.sparkSession, all_edges.count())
    )
    with source_key.lookups(all_edges) as join_edges:
        return _iterate_until_converged(scores, metrics, join_edges, damping, tolerance)


def _iterate_until_converged(
    scores: DataFrame,
    metrics: dict[str, float],
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate from scores of 1 until convergence. ``join_edges`` joins each source to its edges."""
    node_count = metrics["mass"]
    score = col("score")
    is_self_loop = col("share").isNull()

    # If a step changes every score by at most e * (base + score / horizon), then the relative error
    # from the fixed point is at most 2e, or 3e once the scores are normalized to sum to 1.
    horizon = 1 / (1 - damping) + math.log(node_count / (1 - damping)) / -math.log(
        damping
    )
    while True:
        previous_scores = scores
        base = (
            1 - damping + damping * metrics["dangling_mass"] / metrics["mass"]
        ) / node_count
        scores = scores.select("node", (score / metrics["mass"]).alias("score"))
        if 3 * metrics.get("movement", math.inf) <= tolerance:
            return scores
        for _ in range(_STEPS_PER_PASS):
            contributions = join_edges(
                scores.select(col("node").alias("source"), score)
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(
                F.sum(coalesce(damping * score * col("share"), lit(base))).alias(
                    "score"
                ),
                F.max(when(is_self_loop, score)).alias("previous"),
                F.max("dangling").alias("dangling"),
            )
        scores, metrics = materialize_with_metrics(
            scores,
            mass=F.sum(score),
            dangling_mass=F.sum(when(col("dangling"), score).otherwise(0.0)),
            movement=F.max(F.abs(score - col("previous")) / (base + score / horizon)),
        )
        drop_scratch_tables(previous_scores)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``label``: a node id shared by its whole component.

    ``edges`` has ``source`` and ``target`` and is undirected. Uses randomized contraction
    (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with the lowest hash
    among itself and its neighbors. Each pass removes a constant fraction of the nodes, so even a
    long chain takes a logarithmic number of passes. The first pass compares raw ids, so any
    component that is a star centered on its lowest id is resolved immediately.
    """
    return materialize_result(lambda: _label_components_by_contraction(edges))


def _label_components_by_contraction(edges: DataFrame) -> DataFrame:
    edges = materialize(edges.select("source", "target"))
    mappings = []
    for seed in count():
        endpoints = edges.select(explode(array("source", "target")).alias("node"), "*")
        min_endpoint = least(
            *(_node_priority(col(column), seed) for column in edges.columns)
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min(min_endpoint)["id"].alias("label"))
        )
        mappings.append(mapping)
        relabeled = previous_edges = edges
        for column in edges.columns:
            relabeled = SkewedKey(edges, column).lookup(
                relabeled, mapping.withColumnRenamed("node", column)
            )
            relabeled = relabeled.withColumn(column, col("label")).drop("label")
        edges, edge_count = materialize_with_count(
            relabeled.where(col("source") != col("target"))
            .select(least("source", "target"), greatest("source", "target"))
            .toDF("source", "target")
            .distinct()
        )
        drop_scratch_tables(previous_edges)
        if edge_count == 0:
            break

    # Resolve large label mappings in reverse order so that each is shuffled only once.
    later_mappings: list[DataFrame] = []
    for mapping in reversed(mappings[1:]):
        if fits_broadcast(mapping):
            later_mappings = [mapping, *later_mappings]
        else:
            later_mappings = [materialize(_propagate_labels(mapping, later_mappings))]
    return _propagate_labels(mappings[0], later_mappings)


def _node_priority(node: Column, seed: int) -> Column:
    rank = xxhash64(node, lit(seed)) if seed else node
    return struct(rank.alias("rank"), node.alias("id"))


def _propagate_labels(labels: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Apply each label mapping in order, leaving unmatched labels unchanged."""
    label_key = SkewedKey(labels, "label")
    for mapping in mappings:
        joined = label_key.lookup(labels, mapping.toDF("label", "merged_into"), "left")
        labels = joined.select("node", coalesce("merged_into", "label").alias("label"))
    return labels


def compute_bipartite_core(
    edges: DataFrame, left: str, right: str, k: int
) -> dict[str, DataFrame]:
    """Compute the k-core: the largest subgraph in which every node has degree at least ``k``.

    ``edges`` holds distinct pairs of the columns ``left`` and ``right``. The result maps each of
    these column names to that side's nodes, with their ``core_degree`` and original ``degree``.

    Each pass prunes several layers of low-degree nodes and materializes the remaining edges.
    """
    edges = original = materialize(edges.select(left, right))
    keys = {side: SkewedKey(original, side) for side in (left, right)}
    while True:
        degrees = {
            side: materialize(_degrees(edges, side, "core_degree")) for side in keys
        }
        if all(
            nodes.where(col("core_degree") < k).isEmpty() for nodes in degrees.values()
        ):
            return {
                s: degrees[s].join(_degrees(original, s, "degree"), s) for s in keys
            }
        flagged_edges = edges
        for side, nodes in degrees.items():
            fringe = nodes.where(col("core_degree") < _FRINGE_FACTOR * k)
            flagged_edges = keys[side].lookup(
                flagged_edges, fringe.toDF(side, f"fringe_{side}"), "left"
            )
        previous, edges = edges, materialize(
            _prune_low_degree_nodes(flagged_edges, left, right, k)
        )
        drop_scratch_tables(
            *degrees.values(), *([] if previous is original else [previous])
        )


def _degrees(edges: DataFrame, side: str, output_col: str) -> DataFrame:
    return edges.groupBy(side).agg(F.count("*").alias(output_col))


def _prune_low_degree_nodes(
    flagged_edges: DataFrame, left: str, right: str, k: int
) -> DataFrame:
    """Remove the edges of fringe nodes with degree below ``k``, alternating between sides.

    Only edges with a fringe endpoint are shuffled. Fringe nodes have few edges, and the edges of
    other nodes are not grouped together, so every window partition stays small.
    """
    is_interior = {side: isnull(f"fringe_{side}") for side in (left, right)}
    is_interior_edge = is_interior[left] & is_interior[right]
    fringe_edges = flagged_edges.where(~is_interior_edge)
    for side, other_side in [(left, right), (right, left)] * _STEPS_PER_PASS:
        node_window = Window.partitionBy(side, when(is_interior[side], col(other_side)))
        with_degree = fringe_edges.withColumn("_links", F.count("*").over(node_window))
        fringe_edges = with_degree.where(is_interior[side] | (col("_links") >= k))
    return (
        flagged_edges.where(is_interior_edge)
        .select(left, right)
        .union(fringe_edges.select(left, right))
    )
