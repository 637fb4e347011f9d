"""Incrementally sync the graph with the ledger.

The job is stateless: every vertex and edge is written with the precedence of its ledger row, so
out-of-order and duplicate rows do not affect the result.

A deleted row's precedence would permanently override competing rows. A transaction that has ever had a row deleted is
therefore recomputed on every change: its vertex and edges are rebuilt from its remaining rows and written without a
precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.functions.expressions import struct_expr
from ledgerloom.functions.ids import tx_vid
from ledgerloom.graph.projection import (
    build_address_vertices,
    get_loadable_rows,
    get_skipped_rows,
    build_wide_edges,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import LookupFilter, lookup_join, lookup_anti_join
from ledgerloom.operators.versions import first_per_key, sifted_first_per_key
from ledgerloom.session import sortable_splits
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    ADDRESS_VERTICES,
    LEDGER,
    REMOVED_LEDGER_ROWS,
    SKIPPED_LEDGER_ROWS,
    TX_VERTICES,
    WIDE_EDGE_TABLES,
    Table,
)
from ledgerloom.sources.warehouse import FILES_PER_BATCH, Warehouse
from ledgerloom.streaming.runner import StreamRunner


def follow_ledger_into_graph(
    store: Warehouse, follower: StreamRunner, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Upsert address vertices, transaction vertices and wide edges, and record skipped rows.

    A late-arriving stale row cannot overwrite a newer one, and records derived only from deleted rows are deleted too.
    A batch reads the stored ledger only for transactions that have had a row deleted.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        if store.has(REMOVED_LEDGER_ROWS):
            txids = materialize(
                store.read(REMOVED_LEDGER_ROWS)
                .select("txid")
                .intersect(batch.select("txid"))
            )
            if not txids.isEmpty():
                follower.target.upsert_all(_recompute_graph_upserts(store, txids))
                batch = lookup_anti_join(batch, txids, ["txid"])
        follower.target.upsert_all(_build_graph_upserts(batch))

    with sortable_splits(store.spark):
        follower.start(
            "graph", store.stream_with_removals(LEDGER, files_per_batch), write_batch
        )


def _build_graph_upserts(ledger: DataFrame) -> dict[Table, DataFrame]:
    """Build the upserts for each graph table from ledger rows, deduplicated by key."""
    ledger = ledger.select(*LEDGER.columns)
    loadable = get_loadable_rows(ledger)
    edges = build_wide_edges(_with_precedence(ledger, value="value"))
    edges_by_table = {
        table: edges.filter(f"edge_type = '{table.name}'") for table in WIDE_EDGE_TABLES
    }
    vertices = _with_precedence(loadable, value=f"CAST(0 AS {AMOUNT_TYPE})").selectExpr(
        "*", f"{tx_vid('txid')} AS vid"
    )

    updates = {
        table: sifted_first_per_key(df, table.key, ["precedence DESC"])
        for table, df in edges_by_table.items()
    }
    updates[TX_VERTICES] = first_per_key(vertices, TX_VERTICES.key, ["precedence DESC"])
    updates[ADDRESS_VERTICES] = build_address_vertices(loadable)
    updates[SKIPPED_LEDGER_ROWS] = first_per_key(
        get_skipped_rows(ledger), SKIPPED_LEDGER_ROWS.key, ["block_height"]
    )
    return updates


def _recompute_graph_upserts(
    store: Warehouse, txids: DataFrame
) -> dict[Table, DataFrame]:
    """Rebuild the upserts for these transactions, marking keys derived only from deleted rows as ``removed``."""
    txid_filter = LookupFilter(txids, "txid")
    ledger = store.read(LEDGER)
    stored, removed = (
        materialize(lookup_join(txid_filter.passing(df), txids, ["txid"]))
        for df in (ledger, store.read(REMOVED_LEDGER_ROWS))
    )
    live_upserts = _build_graph_upserts(stored)
    removed_upserts = _build_graph_upserts(removed)
    # Keep an address vertex as long as any transaction still references it.
    address_rows = LookupFilter(removed, "address").passing(ledger)
    live_upserts[ADDRESS_VERTICES] = build_address_vertices(
        get_loadable_rows(union_all(stored, address_rows))
    )

    def merge_tombstones(table: Table) -> DataFrame:
        live_rows = live_upserts[table].selectExpr(*table.columns, "false AS removed")
        tombstones = removed_upserts[table].selectExpr(*table.key, "true AS removed")
        return first_per_key(union_all(live_rows, tombstones), table.key, ["removed"])

    return {table: merge_tombstones(table) for table in live_upserts}


def _with_precedence(ledger: DataFrame, value: str) -> DataFrame:
    """Add a ``precedence`` struct that orders by version, ``value`` and block height, with a row hash as tiebreaker."""
    fields = dict(
        revision="revision",
        ingest_seq="ingest_seq",
        value=value,
        block_height="block_height",
    )
    return ledger.selectExpr(
        "*", f"{struct_expr(**fields, row_hash='xxhash64(*)')} AS precedence"
    )
