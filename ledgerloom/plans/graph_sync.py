"""Sync a graph with the store, either incrementally from its tip or by merging all current rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import at_most
from ledgerloom.functions.ranges import ALL_HEIGHTS, HeightRange
from ledgerloom.graph import projection
from ledgerloom.graph.model import get_graph_tip, union_edges
from ledgerloom.operators.frames import collect_scalar, union_all
from ledgerloom.operators.joins import bloom_prefilter
from ledgerloom.operators.versions import LATEST_FIRST_ORDER, first_per_key, upsert_rows
from ledgerloom.session import run_concurrently
from ledgerloom.sources.tables import (
    ADDRESS_VERTICES,
    EDGE_TABLES,
    HEADERS,
    LEDGER,
    SKIPPED_LEDGER_ROWS,
    TEXT,
    TRANSACTIONS,
    TX_VERTICES,
    WIDE_EDGE_TABLES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSyncResult:
    """A sync's height range, written edges, skipped ledger rows, and row counts per table."""

    start: int
    stop: int | None
    edges: DataFrame
    skipped: DataFrame
    written: dict[str, int]


def copy_missing_graph_tables(store: Warehouse, target: Warehouse) -> None:
    """Copy the store's graph tables to the target, skipping any that already exist there."""
    tables = (TX_VERTICES, ADDRESS_VERTICES, *WIDE_EDGE_TABLES)
    target.adopt(store, [table for table in tables if store.has(table)])


def get_resume_height(store: Warehouse, vertices: DataFrame) -> int:
    """Return the graph's tip, or tip + 1 if the graph has all of the store's transactions at that height."""
    tip = get_graph_tip(vertices)
    if tip is None:
        return 0
    tip_filter = f"block_height = {tip:d}"
    expected = store.current(TRANSACTIONS, tip_filter).select("txid")
    loaded = bloom_prefilter(
        vertices, "txid", store.read(TRANSACTIONS).filter(tip_filter)
    )
    is_complete = collect_scalar(
        expected.join(loaded, "txid", "left"), "bool_and(vid IS NOT NULL)"
    )
    return tip + 1 if is_complete else tip


def sync_graph(
    store: Warehouse, target: Warehouse, heights: HeightRange = ALL_HEIGHTS
) -> GraphSyncResult:
    """Upsert vertices and wide edges for the ledger rows between the graph's tip and the store's tip.

    The target may be the store itself; otherwise it is initialized as a copy of the store's graph. Transaction
    vertices are written last and atomically, so the resume height only advances once all other writes have succeeded.
    """
    copy_missing_graph_tables(store, target)
    start, stop = heights.start, heights.stop
    if start is None:
        start = get_resume_height(store, target.read(TX_VERTICES, missing_ok=True))
    if stop is None:
        stop = collect_scalar(store.read(HEADERS), "max(height)")
    ledger = store.read(LEDGER).filter(
        f"block_height >= {start:d} AND {at_most('block_height', stop)}"
    )
    loadable = projection.get_loadable_rows(ledger)

    edges = projection.build_wide_edges(ledger)
    dedup_order = [*LATEST_FIRST_ORDER, "source_index DESC", "direction DESC"]
    updates = {
        table: first_per_key(
            edges.filter(f"edge_type = '{table.name}'"), table.key, dedup_order
        )
        for table in WIDE_EDGE_TABLES
    }
    updates[ADDRESS_VERTICES] = projection.build_address_vertices(loadable)
    updates[SKIPPED_LEDGER_ROWS] = projection.get_skipped_rows(ledger).distinct()
    written = target.upsert_all(updates)
    written[TX_VERTICES] = target.upsert(
        TX_VERTICES, projection.build_ledger_transaction_vertices(loadable)
    )

    table_flags = union_all(
        *(rows.selectExpr(f"true AS {table.name}") for table, rows in written.items())
    )
    counts = (
        table_flags.selectExpr(
            *(f"count({name}) AS {name}" for name in table_flags.columns)
        )
        .first()
        .asDict()
    )
    logger.info("graph sync of heights %s to %s wrote %s", start, stop, counts)
    written_edges = union_edges(*(written[table] for table in WIDE_EDGE_TABLES))
    return GraphSyncResult(
        start, stop, written_edges, written[SKIPPED_LEDGER_ROWS], counts
    )


def merge_vertices(store: Warehouse, target: Warehouse) -> DataFrame:
    """Upsert the vertices of all current transactions into the stored vertices and write the result to the target.

    Each row's ``outcome`` is ``added``, ``changed``, ``same``, or ``untouched`` if it has no matching transaction.
    """
    target.recover(TX_VERTICES)
    incoming = projection.transaction_vertices(store.current(TRANSACTIONS))
    merged = upsert_rows(
        store.read(TX_VERTICES), incoming, TX_VERTICES.key, "NOT incoming <=> stored"
    )
    relabelled = merged.replace(
        {"replaced": "changed", "kept": "same"}, subset=["outcome"]
    )
    return _replace_with_outcome(target, TX_VERTICES, relabelled)


def merge_edges(store: Warehouse, target: Warehouse) -> DataFrame:
    """Upsert the current ledger's edges into both stored edge tables and write the results to the target.

    Each row's ``outcome`` is ``added``, ``replaced``, or ``untouched`` if it has no matching ledger row. The entire
    row is replaced, so only untouched edges keep their values in the extra columns of the wide schema.
    """
    target.recover(*EDGE_TABLES)
    ledger = store.current(LEDGER)

    def merge_edge_table(tables: tuple[Table, Table]) -> DataFrame:
        narrow_table, wide_table = tables
        stored = store.read(wide_table)
        incoming = union_all(
            stored.limit(0), projection.build_distinct_edges(ledger, narrow_table)
        )
        return _replace_with_outcome(
            target, wide_table, upsert_rows(stored, incoming, wide_table.key)
        )

    return union_edges(
        *run_concurrently(
            store.spark, merge_edge_table, zip(EDGE_TABLES, WIDE_EDGE_TABLES)
        )
    )


def _replace_with_outcome(
    target: Warehouse, table: Table, merged: DataFrame
) -> DataFrame:
    table_with_outcome = table.with_columns(outcome=TEXT)
    target.replace(table_with_outcome, merged)
    return target.read(table_with_outcome)
