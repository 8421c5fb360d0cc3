"""Connected components and hierarchy roots, checked against pure Python implementations."""

from random import Random

import pytest

from starlot.operators.graphs import find_hierarchy_roots, find_connected_components
from tests.support import collect_multiset, create_df


def generate_shuffled_chain(length: int) -> list[tuple[int, int]]:
    nodes = Random(length).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


def generate_random_edges(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = Random(num_nodes)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (2, None), (3, 4), (4, 3)],
        generate_shuffled_chain(100) + [(999, spoke) for spoke in range(500, 900)],
        generate_random_edges(300, 200),
    ],
    ids=["none", "loops and repeats", "chain and hub", "random"],
)
def test_connected_components_are_labelled_with_min_node(spark, links):
    components = {}
    for edge in (edge for edge in links if None not in edge):
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_multiset(
        find_connected_components(create_df(spark, "a int, b int", links))
    ) == collect_multiset(expected)


def test_hierarchy_resolves_chains_to_root_and_cycles_to_null(spark):
    parents = {0: None, 200: 404, 201: 200, 300: 300, 301: 300}
    parents |= {node: node - 1 for node in range(1, 130)}
    parents |= {310: 311, 311: 312, 312: 310, 313: 312, 314: 313}
    parents |= {node: 7 for node in range(500, 900)}

    def find_root_and_depth(node: int) -> tuple:
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_hierarchy_roots(
        create_df(spark, "dealer int, owner int", parents.items())
    )
    assert collect_multiset(roots_df) == collect_multiset(
        (node, *find_root_and_depth(node)) for node in parents
    )
