"""Connected components by local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions"
(2018). In each iteration, every vertex merges into the vertex with the lowest random priority within two hops. A star
of any size contracts in one iteration, and a long chain needs at most a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import ScratchScope, materialize


def connected_components(
    memberships: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign each ``member`` a ``component`` ID, shared by all members connected to it through groups.

    ``memberships`` has the columns ``member`` and ``group_id``. The result also has ``groups``, which counts
    each group at exactly one of its members. Rows that differ in ``partition_cols`` belong to separate graphs,
    which are all contracted in the same iterations; component IDs are unique across graphs.
    """
    # Assign and materialize numeric vertex IDs once, so that iterations shuffle integers instead of long member IDs.
    members = memberships.select(*partition_cols, "member").distinct()
    members = materialize(
        members.selectExpr("*", "monotonically_increasing_id() AS vertex")
    )
    vertex_groups = skew_join(memberships, members, [*partition_cols, "member"]).select(
        *partition_cols, "vertex", "group_id"
    )

    # Model each group as a star around its lowest vertex, so that n members need O(n) edges instead of O(n^2).
    anchors = vertex_groups.groupBy(*partition_cols, "group_id").agg(
        *aliased_columns(anchor="min(vertex)")
    )
    star_edges = materialize(
        skew_join(vertex_groups, anchors, [*partition_cols, "group_id"])
        .groupBy("anchor", "vertex")
        .agg(
            *aliased_columns(
                groups="count(DISTINCT IF(vertex = anchor, group_id, NULL))"
            )
        )
    )
    edges = star_edges.filter("anchor < vertex").selectExpr(
        "anchor AS low", "vertex AS high"
    )
    return (
        members.join(label_components(edges), "vertex", "left")
        .join(star_edges.filter("anchor = vertex"), "vertex", "left")
        .selectExpr(
            *partition_cols,
            "member",
            "coalesce(component, vertex) AS component",
            "coalesce(groups, 0) AS groups",
        )
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label every ``vertex`` in ``edges`` with its ``component``, identified by one of the component's vertices.

    Each edge connects the integer vertex IDs ``low`` and ``high``. The edges are scanned several times, so they
    should be materialized.
    """
    with ScratchScope() as scratch:
        merge_maps: list[DataFrame] = []
        while not edges.isEmpty():
            merge_map = scratch.write(_merge_neighbors(edges, seed=len(merge_maps)))
            contracted_edges = scratch.write(_contract_edges(edges, merge_map))
            if merge_maps:
                scratch.release(edges)
            merge_maps.append(merge_map)
            edges = contracted_edges

        labels = edges.selectExpr("low AS vertex", "high AS component").limit(0)
        for merge_map in reversed(merge_maps):
            labeled = skew_join(
                merge_map,
                labels.withColumnRenamed("vertex", "merged"),
                ["merged"],
                "left",
            )
            labels = labeled.selectExpr(
                "vertex", "coalesce(component, merged) AS component"
            )
        return materialize(labels)


def _merge_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-priority vertex within two hops. Priorities are hashes, so retries are stable."""
    min_priority_agg = aliased_columns(
        merged=f"min_by(merged, xxhash64({seed}, merged))"
    )
    min_endpoint = f"IF(xxhash64({seed}, low) < xxhash64({seed}, high), low, high)"
    endpoints = edges.selectExpr(
        "explode(array(low, high)) AS neighbor", f"{min_endpoint} AS merged"
    )
    directed_edges = edges.selectExpr(
        "stack(2, low, high, high, low) AS (vertex, neighbor)"
    )
    return (
        skew_join(
            directed_edges,
            endpoints.groupBy("neighbor").agg(*min_priority_agg),
            ["neighbor"],
        )
        .groupBy("vertex")
        .agg(*min_priority_agg)
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Remap edges to the merged vertices, dropping self-loops and duplicates."""
    for endpoint in ("low", "high"):
        edges = skew_join(
            edges,
            merge_map.selectExpr(f"vertex AS {endpoint}", f"merged AS new_{endpoint}"),
            [endpoint],
        )
    ordered_edges = edges.selectExpr(
        "least(new_low, new_high) AS low", "greatest(new_low, new_high) AS high"
    )
    return ordered_edges.filter("low < high").distinct()
