"""Rebuilding the flat tables and the graph from nested blocks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.audit.graph import compare_row_counts
from ledgerloom.functions.ids import MAX_ID_BYTES
from ledgerloom.graph.model import Graph, union_edges
from ledgerloom.graph.projection import (
    build_distinct_edges,
    overlong_ids,
    transaction_vertices,
)
from ledgerloom.ledger.unfold import flatten_blocks
from ledgerloom.session import run_concurrently
from ledgerloom.sources.tables import (
    DOWNSTREAM_TABLES,
    GRAPH_TABLES,
    INPUT_EDGES,
    INT,
    LEDGER,
    NESTED_BLOCKS,
    NESTED_PAYMENTS,
    TEXT,
    TRANSACTIONS,
    TX_VERTICES,
    Table,
    struct,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

OVERLONG_IDS = Table("overlong_vertex_ids", struct(vid=TEXT, bytes=INT), ("vid",))


class CountMismatchError(RuntimeError):
    """Raised when the row counts of the written graph do not match its source tables."""


@dataclass(frozen=True)
class GraphBuildResult:
    """A newly written graph, its row counts by kind, and the ids that are too long for a graph database."""

    graph: Graph
    rows: dict[str, int]
    overlong_ids: DataFrame


def rebuild_downstream(store: Warehouse, target: Warehouse) -> None:
    """Overwrite the target's transactions, inputs, outputs and ledger by flattening all nested blocks."""

    def rebuild_table(table: Table) -> None:
        blocks = store.read(NESTED_PAYMENTS if table == LEDGER else NESTED_BLOCKS)
        target.replace(table, flatten_blocks(blocks, table))

    run_concurrently(store.spark, rebuild_table, DOWNSTREAM_TABLES)


def rebuild_graph(warehouse: Warehouse) -> GraphBuildResult:
    """Rebuild a warehouse's graph from its current rows, then validate row counts and report overlong ids."""
    transactions = warehouse.current(TRANSACTIONS)
    ledger = warehouse.current(LEDGER)

    def rebuild_table(table: Table) -> None:
        df = (
            transaction_vertices(transactions)
            if table == TX_VERTICES
            else build_distinct_edges(ledger, table)
        )
        warehouse.replace(table, df)

    run_concurrently(warehouse.spark, rebuild_table, GRAPH_TABLES)
    graph = Graph.read(warehouse)
    counts = compare_row_counts(transactions, ledger, graph, is_due="true").collect()
    if any(row.difference for row in counts):
        raise CountMismatchError(
            ", ".join(
                f"{row.kind}: {row.graph_rows} of {row.source_rows}" for row in counts
            )
        )

    warehouse.replace(OVERLONG_IDS, overlong_ids(graph.records()))
    overlong = warehouse.read(OVERLONG_IDS)
    if not overlong.isEmpty():
        logger.warning(
            "some vertex ids exceed %d bytes; see the table %s",
            MAX_ID_BYTES,
            OVERLONG_IDS.name,
        )
    return GraphBuildResult(
        graph, {row.kind: row.graph_rows for row in counts}, overlong
    )


def blocks_to_graph(store: Warehouse, target: Warehouse) -> GraphBuildResult:
    """Rebuild the flat tables and the ledger from the store's nested blocks, then build the graph from them."""
    rebuild_downstream(store, target)
    return rebuild_graph(target)


def get_edges_with_height(graph: Graph) -> DataFrame:
    """Return every edge with the block height of its transaction vertex."""
    return (
        union_edges(graph.inputs, graph.outputs)
        .selectExpr("*", f"IF(edge_type = '{INPUT_EDGES.name}', dst, src) AS vid")
        .join(graph.vertices.select("vid", "block_height"), "vid", "left")
        .selectExpr(
            "edge_type",
            "src",
            "dst",
            "edge_rank",
            "utxo_txid",
            "utxo_vout",
            "value",
            "block_height",
        )
    )
