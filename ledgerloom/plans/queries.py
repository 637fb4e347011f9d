"""The batch jobs exposed as read-only queries over the warehouse at ``root``.

Each writes to the shared scratch folder and returns its output. To persist the output, call the job
itself, or its command, with a target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph.index import open_graph, rebuild_index
from ledgerloom.graph.neighbors import aggregate_payees
from ledgerloom.ledger.blocks import compute_table_totals
from ledgerloom.ledger.listings import LEDGER_LISTING_COLUMNS
from ledgerloom.ledger.unfold import block_metric_exprs
from ledgerloom.plans import (
    backfill,
    block_sync,
    graph_exchange,
    graph_repair,
    graph_sync,
    ledger_upkeep,
    rebuild,
    rollback,
    store_repair,
)
from ledgerloom.plans.graph_bulk import BulkGraphStore
from ledgerloom.sources.graph_csv import CsvExportStore
from ledgerloom.sources.scratch import create_scratch_folder
from ledgerloom.sources.tables import (
    DOWNSTREAM_TABLES,
    EDGE_KEY,
    GRAPH_TABLES,
    LEDGER,
    LOOKUP_REQUESTS,
    NESTED_PAYMENTS,
    NODE_REPLIES,
)
from ledgerloom.sources.warehouse import Warehouse


def parse_block_documents(spark: SparkSession, root: str) -> DataFrame:
    """Return every node reply, parsed into a nested block or rejected, with its header fields and metrics."""
    parsed = block_sync.normalise_replies(
        Warehouse(spark, root).read(NODE_REPLIES), Warehouse.scratch(spark)
    )
    return parsed.selectExpr("*", "block.tx").selectExpr(
        "fetch_seq",
        "height",
        "reason IS NULL AS usable",
        "block.hash AS block_hash",
        "block.time AS block_time",
        "block.target",
        "block.previousblockhash",
        "block.nextblockhash",
        *block_metric_exprs("tx_count", "input_count", "output_count", "witness_items"),
        *block_metric_exprs("output_value", "prevout_value", "fee_value"),
    )


def sync_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Return the heights that a sync loads on top of the store, with the rows written for each."""
    return block_sync.sync_blocks(
        Warehouse(spark, root), Warehouse.scratch(spark)
    ).synced


def rebuild_downstream_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four flat tables from the nested blocks and return their monthly totals."""
    target = Warehouse.scratch(spark)
    rebuild.rebuild_downstream(Warehouse(spark, root), target)
    return compute_table_totals(
        {table: target.current(table) for table in DOWNSTREAM_TABLES}
    )


def blocks_to_graph(spark: SparkSession, root: str) -> DataFrame:
    """Run the full pipeline from nested blocks to graph and return the graph's edges."""
    build = rebuild.blocks_to_graph(Warehouse(spark, root), Warehouse.scratch(spark))
    return rebuild.get_edges_with_height(build.graph)


def merge_blocks_into_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Merge the nested blocks into the ledger and return whether each key's row was added, replaced or kept."""
    store = Warehouse(spark, root)
    merge_results = ledger_upkeep.merge_blocks(
        store.read(NESTED_PAYMENTS), store, Warehouse.scratch(spark)
    )
    return merge_results.selectExpr(
        *LEDGER.sorted_by,
        "outcome",
        "block_hash",
        "block_height",
        "value_delta",
        "revision",
        "ingest_seq",
    )


def compact_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return the ledger compacted to one row per key, with the number of stored versions of each."""
    compacted = ledger_upkeep.compact_ledger(
        Warehouse(spark, root), Warehouse.scratch(spark)
    )
    return compacted.selectExpr(*LEDGER_LISTING_COLUMNS, "versions")


def sync_graph(spark: SparkSession, root: str) -> DataFrame:
    """Return the wide edges that bring a copy of the graph up to date with the store."""
    return graph_sync.sync_graph(
        Warehouse(spark, root), Warehouse.scratch(spark)
    ).edges.selectExpr(
        "edge_type",
        *EDGE_KEY,
        "direction",
        "txid",
        "hash",
        "block_hash",
        "block_height",
        "block_time",
        "utxo_txid",
        "utxo_vout",
        "source_index",
        "value",
        "value_delta",
        "revision",
    )


def upsert_tx_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the vertices of all current transactions and return the graph's vertices."""
    return graph_sync.merge_vertices(Warehouse(spark, root), Warehouse.scratch(spark))


def upsert_edges(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the edges of the entire current ledger and return the graph's edges."""
    merged = graph_sync.merge_edges(Warehouse(spark, root), Warehouse.scratch(spark))
    return merged.selectExpr(
        "edge_type", *EDGE_KEY, "utxo_txid", "utxo_vout", "value", "outcome"
    )


def export_graph_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export all months as CSV files for a graph loader and return the records read back from them."""
    export_store = CsvExportStore(spark, create_scratch_folder(spark).path)
    graph_exchange.export_csv(Warehouse(spark, root), export_store)
    return graph_exchange.read_exported_records(export_store)


def bulk_rebuild_graph(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the entire graph as validated bulk files and return its monthly totals."""
    bulk_store = BulkGraphStore(spark, create_scratch_folder(spark).path)
    build = bulk_store.rebuild(Warehouse(spark, root))
    if build.failure:
        raise rebuild.CountMismatchError(f"month {build.failed_month}: {build.failure}")
    return bulk_store.monthly_totals(build)


def rebuild_graph_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the graph's six lookup indexes and return the entry totals per key, read back from their files."""
    return rebuild_index(Warehouse(spark, root), Warehouse.scratch(spark)).key_totals()


def repair_store(spark: SparkSession, root: str) -> DataFrame:
    """Reload each height that fails its audit and return row counts and amounts per table, before and after."""
    return store_repair.repair_store(
        Warehouse(spark, root), Warehouse.scratch(spark)
    ).changes


def roll_back_stale_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Roll back stale blocks and return each stored block's chain position and its totals after the rollback."""
    return rollback.roll_back_stale_blocks(
        Warehouse(spark, root), Warehouse.scratch(spark)
    ).blocks


def backfill_prevouts(spark: SparkSession, root: str) -> DataFrame:
    """Return each stored or pending input after backfilling it from the output that it spends."""
    return backfill.backfill_prevouts(Warehouse(spark, root), Warehouse.scratch(spark))


def repair_graph(spark: SparkSession, root: str) -> DataFrame:
    """Return the vertices and edges that were added, corrected or removed to reconcile the graph with the store."""
    return graph_repair.repair_graph(
        Warehouse(spark, root), Warehouse.scratch(spark)
    ).repairs


def indexed_payees_after_repair(spark: SparkSession, root: str) -> DataFrame:
    """Return the payees of each request's transactions in the repaired graph, using the index built before the repair."""
    store = Warehouse(spark, root)
    target = Warehouse.scratch(spark)
    target.adopt(store, GRAPH_TABLES)
    rebuild_index(target, target)
    graph_repair.repair_graph(store, target)
    return aggregate_payees(open_graph(target), store.read(LOOKUP_REQUESTS))
