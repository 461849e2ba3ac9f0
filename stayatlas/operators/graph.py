"""Iterative graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Each iteration ends in a reliable checkpoint. Algorithms run to convergence with no iteration cap.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.operators.joins import MAX_BROADCAST_ROWS, skew_join
from stayatlas.sources.scratch import materialize

_LEVELS_BETWEEN_PRUNINGS = 4
_CYCLE_STEPS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID (a long) in its ``component``.

    Nodes with no edge to another node are omitted. Each task finds the components within its
    partition, the graph is contracted, and this repeats until no edges remain. Representatives are
    chosen at random so that each iteration removes a constant fraction of nodes, even on a long
    chain.
    """
    mappings = []
    while True:
        edges = materialize(
            edges.where("source != target").select("source", "target").distinct()
        )
        if mappings and edges.isEmpty():
            break
        undirected_edges = edges.union(edges.select("target", "source")).hint(
            "rebalance", "source"
        )
        candidates = undirected_edges.mapInArrow(
            partial(_find_local_representatives, seed=len(mappings)),
            "node long, leader long, priority long",
        )
        representative = F.min_by("leader", "priority").alias("leader")
        mappings.append(materialize(candidates.groupBy("node").agg(representative)))
        edges = _relabel(
            _relabel(edges, "source", mappings[-1]), "target", mappings[-1]
        )
    final_mapping = reduce(
        lambda acc, mapping: _relabel(mapping, "leader", acc), reversed(mappings)
    )
    component_ids = final_mapping.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return skew_join(final_mapping, component_ids, "leader").select("node", "component")


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("renamed")
    )
    joined = skew_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest random priority in its per-partition component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    hashes = endpoints * (random.Random(seed).getrandbits(63) | 1)
    priority, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, (src, dst) = endpoints[first_indices], inverse.reshape(2, -1)
    root = label_components(len(nodes), src, dst)
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[root], "priority": priority[root]}
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with its component's minimum node ID, in memory."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def breadth_first_search(
    edges: DataFrame, roots: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return each reachable ``node`` with its ``depth`` and minimum ``parent`` one level up.

    Edges into visited nodes are pruned along the way, so later levels scan less data. Each
    frontier is counted and broadcast if it is small, which avoids shuffling the edges.
    """
    frontier = roots.distinct().withColumn(
        "parent", F.lit(None).cast(roots.schema["node"].dataType)
    )
    levels = []
    while True:
        frontier = materialize(frontier.withColumn("depth", F.lit(len(levels))))
        levels.append(frontier)
        frontier_size = frontier.count()
        if not frontier_size:
            return _union_all(levels).select("node", "depth", "parent")
        can_broadcast = frontier_size <= max_broadcast_rows
        frontier_nodes = frontier.select("node").hint(
            "broadcast" if can_broadcast else "merge"
        )
        edges = skew_join(edges, frontier_nodes.toDF("target"), "target", "left_anti")
        if not can_broadcast or len(levels) % _LEVELS_BETWEEN_PRUNINGS == 0:
            edges = materialize(edges)
        out_edges = skew_join(
            edges, frontier_nodes.toDF("source"), "source", "left_semi"
        )
        frontier = out_edges.groupBy(F.col("target").alias("node")).agg(
            F.min("source").alias("parent")
        )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to keep the query plan shallow."""
    middle = len(dfs) // 2
    return (
        _union_all(dfs[:middle]).union(_union_all(dfs[middle:])) if middle else dfs[0]
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute in_links, out_links and ``importance`` (PageRank scaled to mean 1) per ``node``.

    Edges must be distinct, with no self-loops. The job solves rank = 1 + damping * inflow;
    redistributing the rank of dangling nodes would only scale that solution. Once an iteration
    changes no rank by more than r, every rank is within a factor of 1 +/- r of the solution, so
    ``tolerance`` is a guaranteed bound on each node's relative error.
    """
    edges = materialize(edges)
    endpoints = _union_all(
        [
            nodes.select("node", F.lit(0).alias("in"), F.lit(0).alias("out")),
            edges.select("target", F.lit(1), F.lit(0)),
            edges.select("source", F.lit(0), F.lit(1)),
        ]
    )
    degrees = materialize(
        endpoints.groupBy("node").agg(
            F.sum("in").alias("in_links"), F.sum("out").alias("out_links")
        )
    )
    # A zero-weight self-loop keeps every node in the aggregation without an outer join.
    weighted_edges = materialize(
        skew_join(edges.withColumnRenamed("source", "node"), degrees, "node")
        .select("node", "target", (damping / F.col("out_links")).alias("share"))
        .union(degrees.select("node", "node", F.lit(0.0)))
        .hint("rebalance", "node")
    )
    aggregates = (
        F.expr("1 + sum(share * rank) AS rank"),
        F.expr("max(if(node = target, kept, NULL)) AS kept"),
    )

    def iterate(initial_ranks: DataFrame, num_iterations: int) -> DataFrame:
        """Run PageRank iterations, preserving the initial ranks in the ``kept`` column."""
        state = initial_ranks.selectExpr("node", "rank", "rank AS kept")
        for _ in range(num_iterations):
            inflows = (
                weighted_edges.join(state.hint("shuffle_hash"), "node")
                .groupBy("target")
                .agg(*aggregates)
            )
            state = inflows.withColumnRenamed("target", "node")
        return state

    ranks = degrees.select("node", F.lit(1.0).alias("rank"))
    decay = damping**_CYCLE_STEPS
    while True:
        # Ranks in short closed cycles converge slowest; extrapolating over full cycle periods
        # cancels that error (Haveliwala et al., 2003).
        iterated = iterate(iterate(ranks, _CYCLE_STEPS), _CYCLE_STEPS)
        extrapolated_rank = (F.col("rank") - decay * F.col("kept")) / (1 - decay)
        ranks = materialize(iterate(iterated.withColumn("rank", extrapolated_rank), 1))
        max_delta, mean_rank = ranks.selectExpr(
            "max(abs(rank - kept))", "avg(rank)"
        ).first()
        if max_delta is None or max_delta <= tolerance / (2 + tolerance):
            scaled = ranks.select(
                "node", (F.col("rank") / (mean_rank or 1)).alias("importance")
            )
            return degrees.join(scaled, "node")
