"""Compare chain resolution and connected components with naive Python implementations."""

import random

import pytest

from tests.support import assert_same_rows
from tieout.operators.links import find_connected_components, resolve_successor_chains


@pytest.fixture(scope="module")
def successors() -> dict[int, int]:
    """Build a shuffled 300-node chain, a hub, a self-loop, a tailed 4-cycle and a random graph."""
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    return {
        **dict(zip(chain, chain[1:])),
        **dict.fromkeys(range(2000, 2100), chain[150]),
        **{-1: -1, -2: -3, -3: -4, -4: -5, -5: -2, -6: -2, 2**63 - 1: -(2**63)},
        **{node: rng.randrange(100) for node in range(80)},
    }


def test_chains_resolve_to_terminal_nodes(frame, successors):
    def traverse_chain(start: int) -> tuple:
        visited, node = set(), start
        while node in successors and node not in visited:
            visited.add(node)
            node = successors[node]
        return (
            (start, None, None) if node in successors else (start, node, len(visited))
        )

    actual = resolve_successor_chains(
        frame("id long, next_id long", *successors.items())
    )
    assert_same_rows(actual, map(traverse_chain, successors))


def test_connected_components_are_labeled_by_min_id(frame, successors):
    edges = [*successors.items(), (2000, 5), (5, 2000), (5, 2000), (7, 9000)]
    components: dict[int, set[int]] = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    actual = find_connected_components(frame("old long, new long", *edges))
    assert_same_rows(
        actual, [(node, min(component)) for node, component in components.items()]
    )
