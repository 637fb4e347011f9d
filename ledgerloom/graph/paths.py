"""Path enumeration between two addresses.

A bidirectional search runs to half the maximum length from each endpoint, storing edges rather than paths. Paths are
then extended along those edges, outwards from the vertices where the two searches meet. Every partial path can
therefore reach both endpoints and is pruned only if it forms a cycle, which avoids a combinatorial explosion over a
hub's unrelated branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import (
    TOTAL_RECEIVED_EXPR,
    TOTAL_SPENT_EXPR,
    total_or_zero,
)
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.ids import address_vid, tx_vid, strip_vid_prefix
from ledgerloom.graph.model import Graph
from ledgerloom.graph.traversal import build_search_endpoints, build_bidirectional_hop
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import (
    LookupFilter,
    broadcast_if_small,
    skew_join,
    tiled_join,
)
from ledgerloom.operators.reach import TraversalStep, follow_edges
from ledgerloom.sources.scratch import ScratchScope, materialize
from ledgerloom.sources.stored import VersionedRows

MAX_STEPS = 6
PATH_STRING_EXPR = "array_join(vids, '>') AS path"


def find_paths(
    graph: Graph,
    requests: DataFrame,
    max_steps: int = MAX_STEPS,
    shortest_only: bool = False,
) -> DataFrame:
    """Return every simple path from each request's ``address`` to its ``to_address`` as a ``vids`` array.

    A step is one edge, so a hop is two steps. Parallel edges do not produce duplicate paths.
    """
    if max_steps < 2:
        raise ValueError("a path between two addresses has at least two steps")
    with ScratchScope() as scratch:
        with scratch.adopting():
            paths = _search_bidirectional(
                scratch,
                graph,
                build_search_endpoints(requests).filter("source <> target"),
                max_steps // 2,
                shortest_only,
            )
        return materialize(
            paths.selectExpr(
                "request_id", "concat(array(source), vids, array(target)) AS vids"
            )
        )


def _search_bidirectional(
    scratch: ScratchScope,
    graph: Graph,
    endpoints: DataFrame,
    max_depth: int,
    shortest_only: bool,
) -> DataFrame:
    """Return the intermediate ``vids`` of each path, excluding its ``source`` and ``target``."""
    layers = _expand_search_layers(
        scratch,
        endpoints.select("forward", "origin"),
        build_bidirectional_hop(graph),
        max_depth,
    )
    midpoints = scratch.write(
        _find_meeting_vertices(endpoints, union_all(*layers.values()))
    )
    if shortest_only:
        min_steps = midpoints.groupBy("request_id").agg(
            *aliased_columns(step="min(step)")
        )
        midpoints = midpoints.join(
            broadcast_if_small(scratch.write(min_steps)), ["request_id", "step"]
        )
    midpoints = midpoints.selectExpr(
        "step", "request_id", "source", "target", "array(vertex) AS vids"
    )

    paths = midpoints.filter(f"step = {max_depth}").drop("step")
    for step in range(max_depth, 1, -1):
        for forward in (True, False):
            paths = _extend_paths(scratch.write(paths), layers[step], forward)
        paths = paths.union(midpoints.filter(f"step = {step - 1}").drop("step"))
    return paths


def _expand_search_layers(
    scratch: ScratchScope, origins: DataFrame, hop: list[TraversalStep], max_depth: int
) -> dict[int, DataFrame]:
    """Map each ``step`` to the distinct (``parent``, ``vertex``) edges that each search can traverse at that step."""
    frontier = origins.selectExpr("*", "origin AS vertex")
    layers = {}
    for step in range(1, max_depth + 1):
        edges = follow_edges(frontier.distinct(), hop[(step - 1) % 2]).filter(
            "vertex <> origin"
        )
        layers[step] = scratch.write(edges.distinct()).selectExpr(
            "*", f"{step} AS step"
        )
        frontier = layers[step].drop("parent", "step")
    return layers


def _find_meeting_vertices(endpoints: DataFrame, search_edges: DataFrame) -> DataFrame:
    """Return the vertices that a request's forward and backward searches both reach at the same ``step``."""
    return (
        search_edges.join(broadcast_if_small(endpoints), ["forward", "origin"])
        .filter("vertex NOT IN (source, target)")
        .groupBy("request_id", "source", "target", "step", "vertex")
        .agg(*aliased_columns(is_middle="bool_or(forward) AND bool_or(NOT forward)"))
        .filter("is_middle")
        .drop("is_middle")
    )


def _extend_paths(paths: DataFrame, layer: DataFrame, forward: bool) -> DataFrame:
    """Extend each path by one vertex, towards the source if ``forward`` and towards the target otherwise."""
    if forward:
        endpoint = "source"
        outer_vertex = "element_at(vids, 1)"
        extended_vids = "array_prepend(vids, parent)"
    else:
        endpoint = "target"
        outer_vertex = "element_at(vids, -1)"
        extended_vids = "array_append(vids, parent)"
    parent_edges = layer.filter(f"forward = {forward}").selectExpr(
        f"origin AS {endpoint}", "vertex", "parent"
    )
    # Hubs make this a skewed many-to-many join, so use tiling to spread the work across tasks.
    candidates = tiled_join(
        paths.selectExpr("*", f"{outer_vertex} AS vertex"),
        parent_edges,
        [endpoint, "vertex"],
    )
    acyclic = candidates.filter(
        "parent NOT IN (source, target) AND NOT array_contains(vids, parent)"
    )
    return acyclic.selectExpr(
        "request_id", "source", "target", f"{extended_vids} AS vids"
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """Format each path as a string and add its step count."""
    return paths.selectExpr(
        "request_id", PATH_STRING_EXPR, "size(vids) - 1 AS step_count"
    )


def get_path_transactions(
    paths: DataFrame, graph: Graph, ledger: VersionedRows
) -> DataFrame:
    """Return one row per transaction on each path, with its block time and the exact amounts spent and received.

    Only the vertices and ledger rows of those transactions are looked up.
    """
    hops = materialize(
        paths.selectExpr(
            "*", "explode(sequence(1, CAST(size(vids) DIV 2 AS INT))) AS hop"
        ).selectExpr(
            "request_id",
            PATH_STRING_EXPR,
            "hop",
            "vids[2 * hop - 2] AS from_vid",
            "vids[2 * hop - 1] AS tx_vid",
            "vids[2 * hop] AS to_vid",
        )
    )
    vertices = graph.vertices_at(hops.selectExpr("tx_vid AS vertex"))
    block_info = vertices.selectExpr("vid AS tx_vid", "block_height", "block_time")
    amounts = (
        ledger.narrowed(
            LookupFilter(
                hops.selectExpr(f"{strip_vid_prefix('tx_vid')} AS txid"), "txid"
            ).passing
        )
        .current()
        .groupBy(*aliased_columns(tx_vid=tx_vid("txid"), vid=address_vid("address")))
        .agg(*aliased_columns(spent=TOTAL_SPENT_EXPR, received=TOTAL_RECEIVED_EXPR))
    )
    spent = amounts.selectExpr("tx_vid", "vid AS from_vid", "spent")
    received = amounts.selectExpr("tx_vid", "vid AS to_vid", "received")
    enriched_hops = skew_join(
        hops.join(block_info, "tx_vid", "left"), spent, ["tx_vid", "from_vid"], "left"
    )
    return skew_join(enriched_hops, received, ["tx_vid", "to_vid"], "left").selectExpr(
        *hops.columns,
        "block_height",
        "block_time",
        f"{total_or_zero('spent')} AS spent",
        f"{total_or_zero('received')} AS received",
    )
