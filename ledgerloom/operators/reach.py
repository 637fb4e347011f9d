"""Multi-source breadth-first search."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import ScratchScope, materialize

# Maps a frontier to edges (``src``, ``dst``) that include at least all outgoing edges of each frontier ``vertex``.
TraversalStep = Callable[[DataFrame], DataFrame]


def follow_edges(frontier: DataFrame, step: TraversalStep) -> DataFrame:
    """Advance one step: the frontier's ``vertex`` becomes ``parent``, and each edge's ``dst`` is the new ``vertex``.

    Edge columns other than ``src`` and ``dst`` are additional join keys against the frontier. High-degree vertices
    are fully expanded: either the frontier is small enough to broadcast, or its outgoing edges are shuffled
    and adaptive query execution splits the skewed partitions.
    """
    edges = step(frontier)
    extra_keys = [name for name in edges.columns if name not in ("src", "dst")]
    renamed_edges = edges.selectExpr("src AS parent", "dst AS vertex", *extra_keys)
    return lookup_join(
        renamed_edges,
        frontier.withColumnRenamed("vertex", "parent"),
        ["parent", *extra_keys],
    )


def expand_frontier(
    scratch: ScratchScope,
    frontier: DataFrame,
    hop_steps: Sequence[TraversalStep],
    visited: DataFrame,
) -> DataFrame:
    """Apply ``hop_steps`` in order and write the resulting rows that are not in ``visited`` to ``scratch``."""
    with ScratchScope() as step_scratch, step_scratch.adopting():
        for step in hop_steps[:-1]:
            frontier = step_scratch.write(
                follow_edges(frontier, step).drop("parent").distinct()
            )
        neighbors = follow_edges(frontier, hop_steps[-1]).drop("parent").distinct()
        return scratch.write(neighbors.join(visited, visited.columns, "left_anti"))


def find_reachable_vertices(
    origins: DataFrame, hop_steps: Sequence[TraversalStep], max_hops: int
) -> DataFrame:
    """Return every ``vertex`` within ``max_hops`` of each ``origin``, with its minimum ``hops`` (0 for the origin)."""
    if max_hops < 0:
        raise ValueError("the number of hops cannot be negative")
    with ScratchScope() as scratch:
        layers = [
            origins.select("origin").distinct().selectExpr("origin", "origin AS vertex")
        ]
        while len(layers) <= max_hops and not layers[-1].isEmpty():
            layers.append(
                expand_frontier(
                    scratch, layers[-1], hop_steps, visited=union_all(*layers)
                )
            )
        return materialize(
            union_all(
                *(
                    layer.selectExpr("*", f"{hops} AS hops")
                    for hops, layer in enumerate(layers)
                )
            )
        )
