"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

import pytest

from starkeep.llm.components import connected_components


def union_find(edges: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest reachable node of every node that has a neighbour."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for a, b in edges if a != b for node in (a, b)}


@pytest.mark.parametrize("count", [0, 120, 260])
def test_components_equal_union_find(spark, count):
    """Random edges with loops and repeats, and one long chain."""
    draw = random.Random(count)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(count)]
    edges += [(i, i + 1) for i in range(1000, 1060 if count else 1000)] + edges[:5]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {row.node: row.component for row in found.collect()} == union_find(edges)
