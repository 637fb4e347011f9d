"""Chain reconstruction from the parent links of stored headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.forests import resolve_roots
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import materialize


def assign_chain_segments(headers: DataFrame) -> DataFrame:
    """Assign each current header to a *segment*: a root header and all its descendants.

    A header's parent is the header at a lower height referenced by its ``previousblockhash``; a header with no
    parent is a root. A segment's tip is its highest header, with ties broken by latest version. A header is
    ``stale`` unless it is the tip or an ancestor of the tip.
    """
    weight_expr = "struct(height, revision, ingest_seq, hash) AS weight"
    blocks = materialize(
        headers.selectExpr("hash AS node", "height", "previousblockhash", weight_expr)
    )
    parents = blocks.filter("node <> ''").selectExpr(
        "node AS previousblockhash", "height AS parent_height"
    )
    linked = skew_join(blocks, parents, ["previousblockhash"], "left")
    resolved = resolve_roots(
        linked.selectExpr(
            "node",
            "IF(parent_height < height, previousblockhash, NULL) AS parent",
            "weight",
        )
    )
    tips = resolved.filter("depth = 0").selectExpr("root", "heaviest.hash AS tip_hash")
    return skew_join(resolved.join(blocks, "node"), tips, ["root"]).select(
        *aliased_columns(
            block_hash="node",
            height="height",
            root_hash="root",
            tip_hash="tip_hash",
            depth="depth",
        ),
        *aliased_columns(
            stale="heaviest.hash <> tip_hash", parent_hash="previousblockhash"
        ),
    )


def find_chain_breaks(segments: DataFrame) -> DataFrame:
    """Return each segment's root with its unresolved ``parent_hash`` and the segment's tip."""
    return segments.filter("depth = 0").select(
        "height", "root_hash", "parent_hash", "tip_hash"
    )
