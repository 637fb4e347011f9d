"""Shortest hop distances between pairs of addresses.

Each request runs a bidirectional breadth-first search, one hop at a time, until the searches meet or a frontier is
empty. Only the smaller frontier is expanded (both on a tie), which defers the large frontiers that hubs produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.graph.model import Graph
from ledgerloom.graph.traversal import build_search_endpoints, build_bidirectional_hop
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.reach import expand_frontier
from ledgerloom.sources.scratch import ScratchScope, materialize, materialized

_VISITED_KEY = ("request_id", "forward", "vertex")
_IS_FRONTIER = "hops = IF(forward, hops_ahead, hops_behind)"


def compute_hop_distances(
    graph: Graph, requests: DataFrame, max_hops: int = 6
) -> DataFrame:
    """Return the minimum hop count from each request's ``address`` to its ``to_address``, or null beyond ``max_hops``."""
    with ScratchScope() as scratch:
        hop = build_bidirectional_hop(graph)
        endpoints = build_search_endpoints(requests).selectExpr(
            "request_id", "forward", "origin AS vertex", "0 AS hops"
        )
        visited = scratch.write(endpoints.distinct())
        depths = visited.selectExpr(
            "request_id", "0 AS hops_ahead", "0 AS hops_behind"
        ).distinct()
        results = []
        while True:
            progress = scratch.write(
                _get_search_progress(
                    visited.join(broadcast_if_small(depths), "request_id"), max_hops
                )
            )
            results.append(progress.filter("is_settled"))
            pending = progress.filter("NOT is_settled")
            if pending.isEmpty():
                hops_expr = f"IF(met <= {max_hops:d}, met, NULL) AS hops"
                return materialize(
                    union_all(*results).selectExpr("request_id", hops_expr)
                )

            to_expand = visited.join(broadcast_if_small(pending), "request_id").filter(
                f"{_IS_FRONTIER} AND IF(forward, ahead <= behind, behind <= ahead)"
            )
            with materialized(
                to_expand.selectExpr(*_VISITED_KEY, "hops + 1 AS hops")
            ) as frontier:
                visited = visited.unionByName(
                    expand_frontier(
                        scratch, frontier, hop, visited.select(*_VISITED_KEY)
                    )
                )
            depths = pending.select(
                "request_id",
                *aliased_columns(hops_ahead="hops_ahead + int(ahead <= behind)"),
                *aliased_columns(hops_behind="hops_behind + int(behind <= ahead)"),
            )


def _get_search_progress(visited: DataFrame, max_hops: int) -> DataFrame:
    """Return each request's distance if its searches have ``met``, its frontier sizes and whether it is finished."""
    group_columns = ("request_id", "hops_ahead", "hops_behind")
    vertex_stats = visited.groupBy(*group_columns, "vertex").agg(
        *aliased_columns(
            through="min(IF(forward, hops, NULL)) + min(IF(forward, NULL, hops))",
            ahead=f"count_if({_IS_FRONTIER} AND forward)",
            behind=f"count_if({_IS_FRONTIER} AND NOT forward)",
        )
    )
    request_stats = vertex_stats.groupBy(*group_columns).agg(
        *aliased_columns(met="min(through)", ahead="sum(ahead)", behind="sum(behind)")
    )
    is_settled = f"met IS NOT NULL OR least(ahead, behind) = 0 OR hops_ahead + hops_behind >= {max_hops:d}"
    return request_stats.selectExpr("*", f"{is_settled} AS is_settled")
