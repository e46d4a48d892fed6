import random
from functools import cache
from unittest.mock import Mock

import pytest

from tarnhouse.operators import graphs
from tarnhouse.operators.graphs import (
    BOUNDS_PER_CORE,
    longest_paths,
    shortest_hops,
    find_reachable_nodes,
)
from tests.comparison import assert_rows

EDGES_SCHEMA = "source int, target int"


def make_random_graph(seed):
    """Generate random forward edges, plus a duplicate edge and a few fixed cycles."""
    rng = random.Random(seed)
    edges = [(n, n + rng.choice([1, 1, 2, 3, 5])) for n in rng.choices(range(30), k=45)]
    return [
        *edges,
        edges[0],
        (28, 26),
        (26, 28),
        (40, 41),
        (41, 42),
        (42, 40),
        (42, 43),
    ]


def compute_bfs_distances(edges):
    distances = {}
    frontier, distance = set(edges), 1
    while frontier:
        distances |= dict.fromkeys(frontier, distance)
        frontier = {(a, d) for a, b in frontier for c, d in edges if b == c} - set(
            distances
        )
        distance += 1
    return distances


@pytest.mark.parametrize("seed", range(2))
def test_shortest_hops_match_bfs(frame, seed):
    edges = make_random_graph(seed)
    expected = [
        (a, b, hops) for (a, b), hops in compute_bfs_distances(edges).items() if a != b
    ]
    assert_rows(shortest_hops(frame(EDGES_SCHEMA, *edges)), *expected)


def test_reachable_nodes_match_bfs(frame):
    edges = make_random_graph(0)
    origins = (0, 3, 20, 40, 99)
    expected = {(a, b) for a, b in compute_bfs_distances(edges) if a in origins} | {
        (a, a) for a in origins
    }
    assert_rows(
        find_reachable_nodes(
            frame("node int", *zip(origins)), frame(EDGES_SCHEMA, *edges)
        ),
        *expected
    )


@pytest.mark.parametrize("room", [BOUNDS_PER_CORE, 0])
@pytest.mark.parametrize("seed", range(2))
def test_longest_paths_match_recursive_reference(frame, monkeypatch, seed, room):
    monkeypatch.setattr(graphs, "BOUNDS_PER_CORE", room)
    edges = make_random_graph(seed)
    weights = {node: (node * 7 % 5, 1) for node in range(45)}
    distances = compute_bfs_distances(edges)
    reachable_from_cycle = {b for a, b in distances if (a, a) in distances}

    @cache
    def max_path_weight(node, index):
        upstream_weights = (max_path_weight(a, index) for a, b in edges if b == node)
        return (
            None
            if node in reachable_from_cycle
            else weights[node][index] + max(upstream_weights, default=0)
        )

    nodes = frame(
        "node int, cost int, depth int", *((n, *w) for n, w in weights.items())
    )
    result = longest_paths(nodes, frame(EDGES_SCHEMA, *edges), ["cost", "depth"])
    assert_rows(
        result,
        *(
            (node, max_path_weight(node, 0), max_path_weight(node, 1))
            for node in weights
        )
    )


def test_path_operators_scale_to_long_chains(spark):
    nodes = spark.range(3000).selectExpr("id AS node", "1 AS depth")
    edges = spark.range(2999).selectExpr("id AS source", "id + 1 AS target")
    assert (
        longest_paths(nodes, edges, ["depth"]).filter("depth = node + 1").count()
        == 3000
    )
    hops = shortest_hops(edges.filter("target < 300"))
    assert (
        hops.filter("hops = target - source").count() == hops.count() == 300 * 299 // 2
    )


def test_longest_paths_converge_quickly_with_two_predecessors_per_node(
    spark, monkeypatch
):
    substitute_spy = Mock(wraps=graphs._substitute)
    monkeypatch.setattr(graphs, "_substitute", substitute_spy)
    nodes = spark.range(120).selectExpr("id AS node", "1 AS depth")
    edges = nodes.selectExpr(
        "explode(array(node - 1, node - 2)) AS source", "node AS target"
    )
    depths = longest_paths(nodes, edges.filter("source >= 0"), ["depth"])
    assert depths.filter("depth = node + 1").count() == 120
    assert substitute_spy.call_count == 7
