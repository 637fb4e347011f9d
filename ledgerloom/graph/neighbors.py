"""Single-step and single-hop queries for the edges and addresses adjacent to a transaction or address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.ids import address_vid, tx_vid
from ledgerloom.graph.model import Graph, union_edges
from ledgerloom.operators.joins import lookup_join, tiled_join
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    EDGE_KEY,
    EDGE_TABLES,
    INPUT_EDGES,
    OUTPUT_EDGES,
    Table,
)


def fetch_edges(
    graph: Graph, table: Table, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join a file-backed DataFrame to the edges in ``table``. The first join key must be ``src`` or ``dst``."""
    return lookup_join(
        graph.edges_at(
            table, join_keys[0], lookup_df.selectExpr(f"{join_keys[0]} AS vertex")
        ),
        lookup_df,
        join_keys,
    )


def get_incident_edges(
    graph: Graph, ids: DataFrame, reverse: bool = False
) -> DataFrame:
    """Return the outgoing edges of both types for each ``vid``, or the incoming edges if ``reverse`` is set."""
    endpoint = "dst" if reverse else "src"
    lookup_df = materialize(ids.selectExpr(f"vid AS {endpoint}").distinct())
    return union_edges(
        *(
            fetch_edges(graph, table, lookup_df, [endpoint]).select(*table.columns)
            for table in EDGE_TABLES
        )
    )


def transaction_neighborhoods(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the input and output edges of each request's ``txid``."""
    requested_txs = requests.selectExpr("request_id", f"{tx_vid('txid')} AS vid")
    block_info = graph.vertices_at(requested_txs.selectExpr("vid AS vertex")).select(
        "vid", "block_height", "block_time"
    )
    enriched_txs = materialize(requested_txs.join(block_info, "vid", "left"))

    def fetch_side(
        side: str, table: Table, tx_column: str, address_column: str
    ) -> DataFrame:
        return fetch_edges(
            graph, table, enriched_txs.withColumnRenamed("vid", tx_column), [tx_column]
        ).selectExpr(
            "request_id",
            f"'{side}' AS side",
            f"{address_column} AS address_vid",
            "edge_rank",
            "utxo_txid",
            "utxo_vout",
            "value",
            "block_height",
            "block_time",
        )

    return fetch_side("input", INPUT_EDGES, "dst", "src").union(
        fetch_side("output", OUTPUT_EDGES, "src", "dst")
    )


def funding_edges(graph: Graph, requests: DataFrame) -> DataFrame:
    """Match each input of a requested transaction to the output edge that created its UTXO, if it is in the graph."""
    spends = fetch_edges(
        graph,
        INPUT_EDGES,
        requests.selectExpr("request_id", f"{tx_vid('txid')} AS dst"),
        ["dst"],
    )
    funding_keys = spends.select(
        "request_id",
        *aliased_columns(
            input_rank="edge_rank",
            spent="value",
            src=tx_vid("utxo_txid"),
            dst="src",
            edge_rank="utxo_vout",
        ),
    )
    return fetch_edges(graph, OUTPUT_EDGES, materialize(funding_keys), EDGE_KEY).select(
        "request_id",
        "input_rank",
        *aliased_columns(
            address_vid="dst",
            funding_vid="src",
            output_rank="edge_rank",
            paid="value",
            spent="spent",
        ),
    )


def aggregate_payees(graph: Graph, requests: DataFrame) -> DataFrame:
    """Find the transactions whose properties match each request and aggregate their outputs by receiving address."""
    matched = materialize(
        graph.find_vertices(requests).selectExpr("request_id", "vid AS src")
    )
    aggregations = aliased_columns(
        tx_count="count(DISTINCT src)",
        edge_count="count(*)",
        received_value="coalesce(sum(value), 0)",
    )
    payments = fetch_edges(graph, OUTPUT_EDGES, matched, ["src"])
    return payments.groupBy("request_id", *aliased_columns(address_vid="dst")).agg(
        *aggregations
    )


def one_hop(graph: Graph, addresses: DataFrame) -> DataFrame:
    """Return the output edges of every transaction that has one of the given addresses as an input."""
    start_vertices = addresses.selectExpr(
        "address", f"{address_vid('address')} AS src"
    ).distinct()
    spending_txs = (
        fetch_edges(graph, INPUT_EDGES, start_vertices, ["src"])
        .selectExpr("address", "dst AS src")
        .distinct()
    )
    return fetch_edges(
        graph, OUTPUT_EDGES, materialize(spending_txs), ["src"]
    ).selectExpr(
        "address", "src AS tx_vid", "dst AS neighbor_vid", "edge_rank", "value"
    )


def address_links(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each (sender, receiver) pair of different addresses linked by a transaction, with the value received.

    Both sides are first reduced to one row per transaction and address, so the join produces no duplicate
    links. The tiled join spreads transactions with many inputs and outputs across multiple tasks.
    """
    senders = inputs.selectExpr("dst AS tx_vid", "src AS from_vid").distinct()
    receivers = outputs.groupBy(*aliased_columns(tx_vid="src", to_vid="dst")).agg(
        *aliased_columns(value="sum(value)")
    )
    return (
        tiled_join(senders, receivers, ["tx_vid"])
        .filter("from_vid <> to_vid")
        .groupBy("from_vid", "to_vid")
        .agg(
            *aliased_columns(
                tx_count="count(*)", received_value="coalesce(sum(value), 0)"
            )
        )
    )
