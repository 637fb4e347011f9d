"""Audit queries for the warehouse at ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audit import graph as graph_checks
from ledgerloom.audit import node, node_job, progress
from ledgerloom.audit import store as store_checks
from ledgerloom.audit.checks import CheckEvaluator, count_results_by_code
from ledgerloom.audit.graph_job import GraphAudit
from ledgerloom.audit.node_job import NodeAudit
from ledgerloom.functions.expressions import at_most
from ledgerloom.graph.model import Graph, get_graph_tip
from ledgerloom.sources.tables import (
    HEADERS,
    LEDGER,
    NODE_REPLIES,
    STORE_TABLES,
    TRANSACTIONS,
    TX_VERTICES,
)
from ledgerloom.sources.warehouse import Warehouse


def verify_sync_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Return a status for each node block, based on the first stage at which the store differs from it.

    The ``verify-sync`` command adds height ranges, sampling, strict mode, fail-fast and a JSON report.
    """
    audit = NodeAudit(Warehouse(spark, root), node_job.FULL_COMPARISON)
    return node.summarize_block_results(audit.blocks, audit.run())


def sync_check_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count the passes, warnings and failures for each check of the store against the node."""
    audit = NodeAudit(Warehouse(spark, root), node_job.FULL_COMPARISON)
    return count_results_by_code(audit.run(CheckEvaluator(keep_passed=True)))


def verify_block_fields(spark: SparkSession, root: str) -> DataFrame:
    """Return the header fields that differ between the store and the node.

    The ``verify-sync --checks headers`` command also counts check results by code.
    """
    findings_df = NodeAudit(Warehouse(spark, root), node_job.HEADER_COMPARISON).run()
    return findings_df.selectExpr("height", "code", "header_rows", "detail")


def verify_transaction_fields(spark: SparkSession, root: str) -> DataFrame:
    """Return the node's transactions that are missing or mismatched in the store.

    The ``verify-sync --checks transactions`` command also counts check results by code and supports strict mode.
    """
    findings_df = NodeAudit(
        Warehouse(spark, root), node_job.TRANSACTION_COMPARISON
    ).run()
    return findings_df.selectExpr("height", "txid", "code", "status AS severity")


def verify_output_fields(spark: SparkSession, root: str) -> DataFrame:
    """Return the transaction inputs and outputs that differ between the store and the node.

    The ``verify-sync --checks contents`` command also counts check results by code and supports strict mode.
    """
    findings_df = NodeAudit(Warehouse(spark, root), node_job.CONTENT_COMPARISON).run()
    return findings_df.selectExpr("height", "txid", "n", "code", "status AS severity")


def verify_block_sums(spark: SparkSession, root: str) -> DataFrame:
    """Compare each stored block's paid and spent totals with the node's.

    The ``verify-sums`` command accepts a height range and supports strict mode.
    """
    return NodeAudit(Warehouse(spark, root), node_job.BLOCK_SUM_COMPARISON).run()


def verify_unfold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the stored row counts of the five tables at each height.

    The ``verify-counts`` command checks a single height or a range, in which every height must be stored.
    """
    return store_checks.unfold_counts(*map(Warehouse(spark, root).read, STORE_TABLES))


def validate_block_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Count stored rows whose block hash equals their transaction hash or matches no block."""
    return store_checks.check_block_hashes(
        *map(Warehouse(spark, root).read, (HEADERS, TRANSACTIONS, LEDGER))
    )


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return transactions whose block hash matches no stored block, with the likely cause."""
    return store_checks.find_orphan_transactions(
        *map(Warehouse(spark, root).read, (HEADERS, TRANSACTIONS))
    )


def reconcile_balances(spark: SparkSession, root: str) -> DataFrame:
    """Return addresses whose balance differs from the sum of their unspent coins."""
    return store_checks.find_unreconciled_balances(
        Warehouse(spark, root).current(LEDGER)
    )


def sync_state(spark: SparkSession, root: str) -> DataFrame:
    """Return one row with the node, store and graph tips and the lowest height that needs repair."""
    store = Warehouse(spark, root)
    return progress.get_sync_state(
        store.read(NODE_REPLIES),
        store.current(HEADERS),
        store.current(TRANSACTIONS),
        store.read(TX_VERTICES),
    )


def incomplete_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Return stored blocks that are missing transactions and must be reloaded."""
    return progress.incomplete_blocks(
        *map(Warehouse(spark, root).current, (HEADERS, TRANSACTIONS))
    )


def graph_sync_gap(spark: SparkSession, root: str) -> DataFrame:
    """Return heights whose transactions are partially or entirely missing from the graph."""
    store = Warehouse(spark, root)
    return progress.find_graph_gaps(
        store.current(TRANSACTIONS), store.read(TX_VERTICES)
    )


def graph_load_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Return the backlog of vertices and edges not yet loaded into the graph."""
    store = Warehouse(spark, root)
    return progress.get_graph_backlog(
        store.current(TRANSACTIONS), store.current(LEDGER), Graph.read(store)
    )


def verify_tx_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Return transaction vertices that are missing, unexpected or inconsistent with the store."""
    store = Warehouse(spark, root)
    return graph_checks.find_vertex_mismatches(
        store.current(TRANSACTIONS), store.read(TX_VERTICES)
    )


def verify_tx_edges(spark: SparkSession, root: str) -> DataFrame:
    """Return edges whose occurrence counts differ between the ledger and the graph."""
    store = Warehouse(spark, root)
    return graph_checks.find_edge_mismatches(store.current(LEDGER), Graph.read(store))


def verify_spend_chains(spark: SparkSession, root: str) -> DataFrame:
    """Return the ledger's create-then-spend chains that cannot be traversed in the graph."""
    store = Warehouse(spark, root)
    return graph_checks.find_broken_chains(store.current(LEDGER), Graph.read(store))


def verify_graph_counts(spark: SparkSession, root: str) -> DataFrame:
    """Compare the graph's row counts with the store's, up to the graph's highest block."""
    store = Warehouse(spark, root)
    graph = Graph.read(store)
    height_filter = at_most("block_height", get_graph_tip(graph.vertices))
    return graph_checks.compare_row_counts(
        store.current(TRANSACTIONS), store.current(LEDGER), graph, height_filter
    )


def verify_graph_months(spark: SparkSession, root: str) -> DataFrame:
    """Count the graph's vertices, edge sets and spend chains that match the store, per month.

    The ``verify-graph`` command also lists source counts and failed checks, for a single month or a sample.
    """
    store = Warehouse(spark, root)
    audit = GraphAudit(store, Graph.read(store))
    return audit.statuses(audit.results())
