import random

import pytest

from starclean.operators.graphs import (
    connected_components,
    resolve_chains,
    follow_leaders,
)
from tests import brute_force
from tests.compare import collect_sorted_rows


def generate_random_edges(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "empty": [],
    "leader found late": [(1, 2), (2, 3), (3, 5), (4, 5)],
    "chain": [(node, node + 1) for node in range(9_000)],
    "braid": [(node, node + step) for node in range(3_000) for step in (1, 4, 9)],
    "many braids": [
        (node, node + 20 * step) for node in range(4_000) for step in (1, 4)
    ],
    "hub comes last": [(node, 100) for node in range(40)],
    "sparse": generate_random_edges(1, 300, 250),
    "dense": generate_random_edges(2, 80, 600),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_follow_leaders(frame, edges):
    undirected_edges = {frozenset(edge) for edge in edges}
    leader_by_node = brute_force.assign_leaders(
        {node for edge in edges for node in edge},
        lambda a, b: {a, b} in undirected_edges,
    )
    expected = sorted(
        (node, leader) for node, leader in leader_by_node.items() if node != leader
    )
    assert (
        collect_sorted_rows(follow_leaders(frame(edges, a="bigint", b="bigint")))
        == expected
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(frame, edges):
    components = brute_force.components(edges)
    expected = sorted(
        (node, root) for root, *members in map(sorted, components) for node in members
    )
    assert (
        collect_sorted_rows(
            connected_components(frame(edges, a="bigint", b="bigint")).frame
        )
        == expected
    )


def test_resolve_chains_handles_long_chains_and_cycles(frame):
    long_chain = [("type", node, node + 1) for node in range(100, 400)]
    cycles = [
        ("type", 1, 1),
        ("type", 2, 3),
        ("type", 3, 4),
        ("type", 4, 2),
        ("type", 5, 2),
        ("type", 6, 5),
    ]
    mapping_df = frame(
        [*long_chain, *cycles, ("location", 2, 100)],
        dim_name="string",
        old_id="bigint",
        new_id="bigint",
    )
    assert collect_sorted_rows(
        resolve_chains(mapping_df, within=["dim_name"]).frame
    ) == [
        ("location", 2, 100, 1, False),
        *(("type", node, None, None, True) for node in range(1, 7)),
        *(("type", node, 400, 400 - node, False) for node in range(100, 400)),
    ]
