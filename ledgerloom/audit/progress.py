"""Report the sync progress of the node, store and graph, and the remaining load backlog.

The header, transaction and ledger DataFrames passed in must contain current rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.graph.model import Graph
from ledgerloom.graph.projection import build_expected_records
from ledgerloom.ledger.blocks import get_latest_headers
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.tables import EDGE_KEY


def get_sync_state(
    replies: DataFrame, headers: DataFrame, transactions: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Return one row with the node, store and graph tips, the lags between them, and the height a repair must start at."""
    heights = (
        union_all(
            get_latest_headers(headers).select("height", "ntx"),
            transactions.selectExpr("block_height AS height", "true AS is_tx"),
        )
        .groupBy("height")
        .agg(*aliased_columns(ntx="max(ntx)", stored="count(is_tx)"))
        .filter("ntx IS NOT NULL")
        .selectExpr(
            "height", "IF(ntx > 0 AND ntx = stored, NULL, height) AS incomplete_height"
        )
    )
    return union_all(
        heights,
        headers.select("block_month"),
        replies.selectExpr("height AS node_height"),
        vertices.selectExpr("block_height AS graph_height"),
    ).agg(
        *aliased_columns(
            node_tip="max(node_height)",
            store_tip="max(height)",
            store_month="max(block_month)",
            graph_tip="max(graph_height)",
            store_lag="max(node_height) - max(height)",
            graph_lag="max(height) - max(graph_height)",
            first_incomplete_height="coalesce(min(incomplete_height), max(height) + 1, 0)",
        )
    )


def incomplete_blocks(headers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return blocks whose ``ntx`` is not positive or differs from the transaction count for their height and month."""
    group_keys = aliased_columns(height="block_height", block_month="transaction_month")
    tx_counts = transactions.groupBy(*group_keys).agg(
        *aliased_columns(stored="count(*)")
    )
    return (
        headers.join(tx_counts, ["height", "block_month"], "left")
        .selectExpr(
            "hash AS block_hash",
            "height",
            "ntx AS expected",
            "coalesce(stored, 0) AS existing",
        )
        .selectExpr("*", "expected - existing AS missing")
        .filter("expected <= 0 OR missing <> 0")
    )


def find_graph_gaps(transactions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the heights with transactions whose txid has no matching vertex."""
    loaded_txids = (
        vertices.select("txid").distinct().selectExpr("txid", "true AS is_loaded")
    )
    return (
        transactions.join(loaded_txids, "txid", "left")
        .groupBy("block_height")
        .agg(*aliased_columns(expected="count(*)", present="count(is_loaded)"))
        .selectExpr(
            "*",
            "expected - present AS missing",
            "IF(present = 0, 'absent', 'partial') AS state",
        )
        .filter("missing > 0")
    )


def get_graph_backlog(
    transactions: DataFrame, ledger: DataFrame, graph: Graph
) -> DataFrame:
    """Return the expected vertices and edges that are missing from the graph, each at its lowest height."""
    key_cols = [*EDGE_KEY, "kind"]
    expected_records = first_per_key(
        build_expected_records(transactions, ledger), key_cols, ["block_height"]
    )
    return expected_records.join(graph.records(), key_cols, "left_anti").selectExpr(
        "kind", "txid", "coalesce(address, '') AS address", "edge_rank", "block_height"
    )
