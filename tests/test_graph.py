"""Test graph algorithms on difficult topologies: long chains, hubs and cycles."""

from random import Random

import numpy as np
import pytest

from stayatlas.operators.graph import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from tests.support.compare import assert_same_rows

EDGE_SCHEMA = "source long, target long"


def test_connected_components_span_partitions(spark, as_if_large):
    chain = list(range(3000))
    hub = list(range(5000, 7000))
    shuffled = Random(5).sample(range(-900, -100), 800)
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled, shuffled[1:]),
        *((6000, n) for n in hub),
    ]
    edges += [(2**62, -(2**62)), (2**62, -(2**62)), (9999, 9999)]
    expected = [
        {"node": node, "component": min_node}
        for component in (chain, hub, shuffled, [2**62, -(2**62)])
        for min_node in [min(component)]
        for node in component
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)), expected
    )


@pytest.mark.parametrize("most_broadcast", [1, 1000])
def test_breadth_first_search(spark, most_broadcast):
    edges = [
        (0, 0),
        (0, 2),
        (1, 2),
        (1, 0),
        (2, 3),
        (2, 4),
        (4, 5),
        (3, 5),
        (5, 2),
        (5, 6),
        (9, 6),
    ]
    roots = spark.createDataFrame([(1,), (0,), (0,)], "node long")
    visited = breadth_first_search(
        spark.createDataFrame(edges * 2, EDGE_SCHEMA), roots, most_broadcast
    )
    assert sorted(map(tuple, visited.collect())) == [
        *((0, 0, None), (1, 0, None), (2, 1, 0)),
        *((3, 2, 2), (4, 2, 2), (5, 3, 3), (6, 4, 5)),
    ]


def test_page_rank_is_within_tolerance_for_hub_linked_to_chain(spark):
    num_nodes = 400
    edges = [(n, 20) for n in range(40, 390)] + [(n, n - 1) for n in range(1, 21)]
    edges += [(0, 4), (30, 31)]
    out_degree = np.bincount([source for source, _ in edges], minlength=num_nodes)
    transition_matrix = np.tile((out_degree == 0) / num_nodes, (num_nodes, 1))
    for source, target in edges:
        transition_matrix[target, source] = 1 / out_degree[source]
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix, np.full(num_nodes, 0.15)
    )
    ranks = page_rank(
        spark.range(num_nodes).toDF("node"), spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert [row.importance for row in sorted(ranks.collect())] == pytest.approx(
        expected, rel=0.01
    )
