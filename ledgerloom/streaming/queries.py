"""Run-once wrappers that expose the streaming jobs as read-only queries on the warehouse at ``root``.

Each processes all available data, writes its tables to the shared scratch directory, and returns the final
state. To stream continuously, call the job itself, or its command, with a target.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph.model import Graph
from ledgerloom.graph.summaries import compute_vertex_degrees
from ledgerloom.ledger.blocks import compute_table_totals
from ledgerloom.plans.rollback import roll_back_stale_blocks
from ledgerloom.sources.tables import (
    LEDGER,
    NESTED_BLOCKS,
    NESTED_PAYMENTS,
    NODE_REPLIES,
    STORE_TABLES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import blocks, graph, views
from ledgerloom.streaming.runner import StreamRunner


def _create_run_once_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(Warehouse.scratch(spark), once=True)


def _materialize_view(view: Table, spark: SparkSession, root: str) -> DataFrame:
    runner = _create_run_once_runner(spark)
    views.track(view, Warehouse(spark, root), runner)
    return runner.target.read(view, missing_ok=True)


def _stream_through_rollback(
    follow: Callable[[Warehouse, StreamRunner], None], spark: SparkSession, root: str
) -> Warehouse:
    """Stream a copy of the store, roll back its stale blocks, resume the stream, and return the target warehouse."""
    store = Warehouse.scratch(spark)
    runner = _create_run_once_runner(spark)
    store.adopt(Warehouse(spark, root), STORE_TABLES)
    follow(store, runner)
    roll_back_stale_blocks(store, store)
    follow(store, runner)
    return runner.target


def stream_sync_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Stream all node replies into the five store tables and return their monthly totals."""
    runner = _create_run_once_runner(spark)
    blocks.follow_node(Warehouse(spark, root).stream(NODE_REPLIES), runner)
    return compute_table_totals(
        {table: runner.target.current(table) for table in STORE_TABLES}
    )


def catch_up_and_follow(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a copy of the store from its tip, stream new node replies, and return the added blocks."""
    return blocks.backfill_and_stream(
        Warehouse(spark, root), _create_run_once_runner(spark)
    ).stored_blocks()


def stream_address_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stream all nested blocks into the flat tables and return the current ledger."""
    runner = _create_run_once_runner(spark)
    blocks.follow_blocks(Warehouse(spark, root).stream(NESTED_BLOCKS), runner)
    return runner.target.current(LEDGER).selectExpr(
        *LEDGER.sorted_by,
        "block_hash",
        "block_height",
        "utxo_txid",
        "utxo_vout",
        "value_delta",
        "revision",
    )


def stream_block_checks(spark: SparkSession, root: str) -> DataFrame:
    """Audit each nested block as it arrives and return the findings."""
    runner = _create_run_once_runner(spark)
    blocks.check_blocks(Warehouse(spark, root).stream(NESTED_PAYMENTS), runner)
    return runner.target.read(blocks.BLOCK_FINDINGS, missing_ok=True)


def stream_sync_graph(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger into a graph and return each transaction's degrees and values."""
    runner = _create_run_once_runner(spark)
    graph.follow_ledger_into_graph(Warehouse(spark, root), runner)
    return compute_vertex_degrees(Graph.read(runner.target, missing_ok=True))


def stream_new_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger and return the block in which each address first appeared."""
    runner = _create_run_once_runner(spark)
    views.track_first_appearances(Warehouse(spark, root), runner)
    return runner.target.read(views.FIRST_APPEARANCES, missing_ok=True)


def stream_address_balances(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger and return the address balances."""
    return _materialize_view(views.BALANCES, spark, root)


def stream_block_activity(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger and return the activity per block height."""
    return _materialize_view(views.BLOCK_ACTIVITY, spark, root)


def stream_unspent_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger and return the unspent outputs (UTXOs)."""
    return _materialize_view(views.UNSPENT_COINS, spark, root)


def stream_balances_through_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Return the streamed balances after rolling back stale blocks that the stream had already processed."""
    target = _stream_through_rollback(partial(views.track, views.BALANCES), spark, root)
    return target.read(views.BALANCES, missing_ok=True)


def stream_graph_through_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Return each transaction's degrees and values after rolling back stale blocks already streamed into the graph."""
    target = _stream_through_rollback(graph.follow_ledger_into_graph, spark, root)
    return compute_vertex_degrees(Graph.read(target, missing_ok=True))
