"""Compute roots, depths and maximum subtree weights in a forest by pointer jumping.

After iteration k, every node either points to its ancestor 2**k levels up or has resolved its root, so a chain of a
million edges takes twenty iterations. Resolved nodes drop out of the join, so no root becomes a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import ScratchScope, materialize


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, its ``depth`` and the maximum weight in its subtree (``heaviest``).

    ``nodes`` has one row per ``node``, with a ``weight`` of any orderable type and a ``parent`` that is another node
    or null. The parent links must be acyclic.
    """
    initial_cols = aliased_columns(
        ancestor="parent",
        root="IF(parent IS NULL, node, NULL)",
        depth="IF(parent IS NULL, 0L, 1L)",
        heaviest="weight",
    )
    merge_aggs = aliased_columns(
        **{name: f"max({name})" for name in ("ancestor", "root", "depth", "heaviest")}
    )
    with ScratchScope() as scratch:
        state = scratch.write(nodes.select("node", *initial_cols))
        while not (unresolved := state.filter("ancestor IS NOT NULL")).isEmpty():
            ancestors = state.selectExpr(
                "node AS ancestor", "struct(ancestor, root, depth) AS above"
            )
            jumped = skew_join(unresolved, ancestors, ["ancestor"]).selectExpr(
                "node",
                "above.ancestor",
                "above.root",
                "depth + above.depth AS depth",
                "heaviest",
            )
            propagated_weights = unresolved.selectExpr("ancestor AS node", "heaviest")
            resolved = state.filter("ancestor IS NULL")
            state = scratch.write(
                union_all(resolved, jumped, propagated_weights)
                .groupBy("node")
                .agg(*merge_aggs)
            )
            scratch.keep_only(state)
        return materialize(state.drop("ancestor"))
