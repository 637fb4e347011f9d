"""Test graph searches with custom depth limits against brute-force enumeration on a dense synthetic graph."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from ledgerloom.graph.distances import compute_hop_distances
from ledgerloom.graph.model import Graph
from ledgerloom.graph.paths import find_paths
from ledgerloom.sources.tables import ADDRESS_REQUESTS
from tests.comparing import rows

ADDRESSES = ["hub"] * 6 + [f"a{i}" for i in range(12)]
ADDRESS_PAIRS = [
    (start, end)
    for start in ("hub", "a0", "a1", "unknown")
    for end in sorted(set(ADDRESSES))
]


def generate_edges() -> list[tuple[str, str]]:
    rng = Random(4)
    edges = []
    for tx_index in range(16):
        edges += [
            (f"addr:{rng.choice(ADDRESSES)}", f"tx:{tx_index}")
            for _ in range(rng.randint(1, 2))
        ]
        edges += [
            (f"tx:{tx_index}", f"addr:{rng.choice(ADDRESSES)}")
            for _ in range(rng.randint(1, 3))
        ]
    return edges


def find_simple_paths(max_steps: int) -> dict[int, list[list[str]]]:
    successors = defaultdict(set)
    for src, dst in generate_edges():
        successors[src].add(dst)

    def dfs(path, end_vid):
        if path[-1] == end_vid:
            yield path
        elif len(path) <= max_steps:
            for vertex in successors[path[-1]] - set(path):
                yield from dfs([*path, vertex], end_vid)

    return {
        request_id: list(dfs([f"addr:{start}"], f"addr:{end}"))
        for request_id, (start, end) in enumerate(ADDRESS_PAIRS)
    }


@pytest.fixture
def searched(warehouse):
    edges = [
        {"src": src, "dst": dst, "edge_rank": rank}
        for rank, (src, dst) in enumerate(generate_edges())
    ]
    store = warehouse(
        input_to_tx=[edge for edge in edges if edge["src"].startswith("addr:")],
        tx_to_output=[edge for edge in edges if edge["src"].startswith("tx:")],
        address_requests=[
            dict(zip(ADDRESS_REQUESTS.columns, (request_id, *pair)))
            for request_id, pair in enumerate(ADDRESS_PAIRS)
        ],
    )
    return Graph.read(store), store.read(ADDRESS_REQUESTS)


@pytest.mark.parametrize(
    ("max_steps", "shortest_only"), [(3, False), (10, False), (8, True)]
)
def test_find_paths_matches_brute_force(searched, max_steps, shortest_only):
    expected = [
        (request_id, path)
        for request_id, paths in find_simple_paths(max_steps).items()
        for path in paths
        if len(path) > 1 and (not shortest_only or len(path) == min(map(len, paths)))
    ]
    assert max(len(path) for _, path in expected) >= max_steps - 1
    assert rows(find_paths(*searched, max_steps, shortest_only)) == sorted(expected)


@pytest.mark.parametrize("max_hops", [1, 3])
def test_bidirectional_distance_search_respects_odd_hop_limit(searched, max_hops):
    expected = [
        (request_id, min((len(path) // 2 for path in paths), default=None))
        for request_id, paths in find_simple_paths(2 * max_hops).items()
    ]
    assert rows(compute_hop_distances(*searched, max_hops)) == expected
