"""Project warehouse rows into graph vertices and edges.

Bulk loads and audits use the *strict* filter of ``build_ledger_edges``. Continuous loading uses the *lenient*
filter of ``build_wide_edges``, which matches the direction case-insensitively and reports skipped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import IS_CREDIT, IS_DEBIT
from ledgerloom.functions.expressions import (
    case_when_label,
    is_empty,
    aliased_columns,
    all_non_empty,
)
from ledgerloom.functions.ids import MAX_ID_BYTES, address_vid, tx_vid
from ledgerloom.graph.model import union_graph_records
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.versions import LATEST_FIRST_ORDER, first_per_key
from ledgerloom.sources.tables import (
    INPUT_EDGES,
    OUTPUT_EDGES,
    SKIPPED_LEDGER_ROWS,
    TX_VERTICES,
    Table,
)

PRODUCES_EDGE = f"{all_non_empty('address', 'txid')} AND ({IS_CREDIT} OR {IS_DEBIT} AND {all_non_empty('utxo_txid')})"
SKIP_REASON = case_when_label(
    empty_address=is_empty("address"),
    empty_txid=is_empty("txid"),
    unknown_direction="lower(direction) NOT IN ('input', 'output')",
)


def _edge_key_exprs(is_input: str) -> dict[str, str]:
    """Return SQL expressions for an edge's type, endpoints and rank. The rank distinguishes parallel edges."""
    address_vid_expr = address_vid("address")
    tx_vid_expr = tx_vid("txid")
    return {
        "edge_type": f"IF({is_input}, '{INPUT_EDGES.name}', '{OUTPUT_EDGES.name}')",
        "src": f"IF({is_input}, {address_vid_expr}, {tx_vid_expr})",
        "dst": f"IF({is_input}, {tx_vid_expr}, {address_vid_expr})",
        "edge_rank": f"IF({is_input}, source_index, utxo_vout)",
        "input_index": f"IF({is_input}, source_index, NULL)",
    }


def transaction_vertices(transactions: DataFrame) -> DataFrame:
    """Build a vertex, including ``block_month``, for each transaction with a non-empty txid."""
    return transactions.filter(all_non_empty("txid")).selectExpr(
        f"{tx_vid('txid')} AS vid",
        *TX_VERTICES.properties,
        "transaction_month AS block_month",
    )


def build_ledger_edges(ledger: DataFrame, credit_coin: str = "txid") -> DataFrame:
    """Build an edge for each credit and debit that has both endpoints. Debits also require a ``utxo_txid``.

    Output edges take their ``utxo_txid`` from the column named by ``credit_coin``; in a valid credit, ``txid``
    and ``utxo_txid`` are equal. ``value`` keeps its exact precision until the edge is stored.
    """
    return ledger.filter(PRODUCES_EDGE).select(
        *aliased_columns(
            **_edge_key_exprs(IS_DEBIT),
            utxo_txid=f"IF({IS_DEBIT}, utxo_txid, {credit_coin})",
            block_month="address_month",
        ),
        "txid",
        "utxo_vout",
        "value",
        "address",
        "source_index",
        "block_height",
    )


def resolve_edge_conflicts(ledger: DataFrame, table: Table) -> DataFrame:
    """Build one table's edges for storage, deduplicating output edges by key (highest ``source_index`` wins)."""
    edges = build_ledger_edges(
        ledger.filter(IS_DEBIT if table.name == INPUT_EDGES.name else IS_CREDIT)
    )
    if table.name == OUTPUT_EDGES.name:
        edges = first_per_key(edges, table.key, ["source_index DESC"])
    return edges.withColumn("value", edges["value"].cast("double"))


def build_distinct_edges(ledger: DataFrame, table: Table) -> DataFrame:
    """Build the rows of one edge table, projected to its schema."""
    return resolve_edge_conflicts(ledger, table).selectExpr(*table.columns)


def build_expected_records(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build all vertices and edges expected from the source tables, one per source row, labelled by ``kind``."""
    return union_graph_records(
        transaction_vertices(transactions), build_ledger_edges(ledger)
    )


def get_loadable_rows(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that continuous loading accepts."""
    return ledger.filter(f"{SKIP_REASON} IS NULL")


def get_skipped_rows(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that continuous loading skips, with a ``reason`` column."""
    skipped_df = ledger.selectExpr("*", f"{SKIP_REASON} AS reason").filter(
        "reason IS NOT NULL"
    )
    return skipped_df.selectExpr(*SKIPPED_LEDGER_ROWS.columns)


def build_wide_edges(ledger: DataFrame) -> DataFrame:
    """Build an edge for each loadable row, keeping all ledger columns and casting amounts to double."""
    key_exprs = (
        f"{expression} AS {name}"
        for name, expression in _edge_key_exprs("lower(direction) = 'input'").items()
    )
    return get_loadable_rows(ledger).selectExpr(
        *key_exprs,
        "* EXCEPT (value, value_delta)",
        "CAST(value AS DOUBLE) AS value",
        "CAST(value_delta AS DOUBLE) AS value_delta",
    )


def build_address_vertices(ledger: DataFrame) -> DataFrame:
    """Build a vertex for each distinct address in the ledger."""
    addresses = ledger.filter(all_non_empty("address")).select("address").distinct()
    return addresses.selectExpr(f"{address_vid('address')} AS vid", "address")


def build_ledger_transaction_vertices(ledger: DataFrame) -> DataFrame:
    """Build a vertex for each transaction in the ledger, taking properties from its first row in load order."""
    order_by = [
        "block_height",
        "direction",
        "source_index",
        "address",
        *LATEST_FIRST_ORDER,
    ]
    first_rows = first_per_key(
        ledger.filter(all_non_empty("address", "txid")), ["txid"], order_by
    )
    return first_rows.selectExpr(f"{tx_vid('txid')} AS vid", *TX_VERTICES.properties)


def ledger_vertices(ledger: DataFrame) -> DataFrame:
    """Build address and transaction vertices from the ledger alone, labelled by ``kind``."""
    return union_all(
        build_address_vertices(ledger).selectExpr(
            "vid", "'address' AS kind", "address"
        ),
        build_ledger_transaction_vertices(ledger).selectExpr("'tx' AS kind", "*"),
    )


def overlong_ids(records: DataFrame, max_bytes: int = MAX_ID_BYTES) -> DataFrame:
    """Return vertex and endpoint IDs over ``max_bytes``, which a graph database with fixed-width IDs would reject."""
    ids = records.selectExpr("explode(array(src, dst)) AS vid").selectExpr(
        "vid", "octet_length(vid) AS bytes"
    )
    return ids.filter(f"bytes > {max_bytes:d}").distinct()
