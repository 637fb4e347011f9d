"""Multi-hop graph traversal and neighborhood queries.

A *hop* goes from an input address through a transaction to one of its output addresses. Traversals ignore
time ordering and expand high-degree vertices in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import IS_CREDIT, IS_DEBIT, total_or_zero
from ledgerloom.functions.expressions import (
    aliased_columns,
    all_non_empty,
    struct_expr,
    inline_structs,
)
from ledgerloom.functions.ids import address_vid, strip_vid_prefix
from ledgerloom.graph.model import Graph
from ledgerloom.ledger.balances import compute_received_totals
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import LookupFilter, broadcast_if_small, skew_join
from ledgerloom.operators.ranking import add_row_numbers, top_n_rows
from ledgerloom.operators.reach import TraversalStep, find_reachable_vertices
from ledgerloom.sources.scratch import materialize, materialized
from ledgerloom.sources.stored import VersionedRows
from ledgerloom.sources.tables import INPUT_EDGES, OUTPUT_EDGES, Table

# 2**9 HyperLogLog registers give a standard error of 4.6% using at most half a kilobyte per vertex.
NEIGHBORHOOD_SKETCH_BITS = 9


def build_bidirectional_hop(graph: Graph) -> list[TraversalStep]:
    """Build the two steps of a hop. The frontier's ``forward`` column selects forward or reverse traversal."""

    def build_step(forward_table: Table, backward_table: Table) -> TraversalStep:
        forward_step = graph.step(forward_table)
        backward_step = graph.step(backward_table, reverse=True)
        return lambda frontier: union_all(
            forward_step(frontier.filter("forward")).selectExpr("true AS forward", "*"),
            backward_step(frontier.filter("NOT forward")).selectExpr(
                "false AS forward", "*"
            ),
        )

    return [
        build_step(INPUT_EDGES, OUTPUT_EDGES),
        build_step(OUTPUT_EDGES, INPUT_EDGES),
    ]


def build_search_endpoints(requests: DataFrame) -> DataFrame:
    """Expand each request with both addresses into two searches: forward from ``source``, backward from ``target``."""
    search_structs = [
        struct_expr(forward="true", origin="source"),
        struct_expr(forward="false", origin="target"),
    ]
    return (
        requests.filter("address IS NOT NULL AND to_address IS NOT NULL")
        .select(
            "request_id",
            *aliased_columns(
                source=address_vid("address"), target=address_vid("to_address")
            ),
        )
        .selectExpr("*", inline_structs(search_structs))
    )


def find_neighborhoods(
    graph: Graph, start_addresses: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Join each row of ``start_addresses`` to every ``neighbor_vid`` reachable from its ``address``, with ``hops``.

    Each start address is included as its own neighbor at 0 hops.
    """
    origins = start_addresses.filter("address IS NOT NULL").selectExpr(
        "*", f"{address_vid('address')} AS origin"
    )
    reachable_df = find_reachable_vertices(
        origins, [graph.step(INPUT_EDGES), graph.step(OUTPUT_EDGES)], max_hops
    )
    joined_df = skew_join(
        reachable_df, broadcast_if_small(origins.distinct()), ["origin"]
    )
    return joined_df.selectExpr(
        *start_addresses.columns, "vertex AS neighbor_vid", "hops"
    )


def rank_by_received(neighbors: DataFrame, ledger: VersionedRows) -> DataFrame:
    """Rank each address's neighbors by total amount received. Only the neighbors' ledger rows are shuffled."""
    neighbors = materialize(neighbors)
    neighbor_filter = LookupFilter(
        neighbors.selectExpr(f"{strip_vid_prefix('neighbor_vid')} AS address"),
        "address",
    )
    address_totals = compute_received_totals(
        ledger.narrowed(neighbor_filter.passing).current()
    )
    neighbor_totals = address_totals.selectExpr(
        f"{address_vid('address')} AS neighbor_vid", "total_received"
    )
    enriched_df = neighbors.join(neighbor_totals, "neighbor_vid", "left").selectExpr(
        *neighbors.columns, f"{total_or_zero('total_received')} AS total_received"
    )
    order_by = ["total_received DESC", "neighbor_vid"]
    return add_row_numbers(
        enriched_df,
        ["address"],
        order_by,
        keep=["neighbor_vid", "hops", "total_received"],
    )


def find_high_value_neighborhoods(
    graph: Graph, ledger: DataFrame, top_n: int = 10, max_hops: int = 3
) -> DataFrame:
    """Find the neighborhoods of the ``top_n`` addresses that received the largest single outputs."""
    receivers = compute_received_totals(ledger.filter(all_non_empty("address"))).select(
        "address", "largest_output"
    )
    top_receivers = top_n_rows(
        receivers, ["largest_output DESC", "address"], top_n
    ).drop("place")
    return find_neighborhoods(graph, materialize(top_receivers), max_hops)


def find_utxo_descendants(
    ledger: VersionedRows, requests: DataFrame, max_generations: int = 6
) -> DataFrame:
    """Find the transactions that spend each requested transaction's outputs, directly or transitively.

    The traversal follows UTXOs, not addresses. Each descendant's credits are reported in full, without
    attributing any share of them to the requested transaction.
    """
    debits = ledger.current().filter(
        f"{IS_DEBIT} AND {all_non_empty('txid', 'utxo_txid')}"
    )
    origins = requests.filter("txid IS NOT NULL").selectExpr(
        "request_id", "txid AS origin"
    )
    with materialized(
        debits.selectExpr("utxo_txid AS src", "txid AS dst")
    ) as spend_edges:
        descendants = find_reachable_vertices(
            origins, [lambda _frontier: spend_edges], max_generations
        ).filter("hops > 0")
    credit_totals = (
        ledger.narrowed(
            LookupFilter(descendants.selectExpr("vertex AS txid"), "txid").passing
        )
        .current()
        .filter(IS_CREDIT)
        .groupBy(*aliased_columns(vertex="txid"))
        .agg(*aliased_columns(credit_count="count(*)", credit_value="sum(value)"))
    )
    return (
        descendants.join(credit_totals, "vertex", "left")
        .join(broadcast_if_small(origins), "origin")
        .select(
            "request_id",
            *aliased_columns(
                txid="vertex",
                generation="hops",
                credit_count="coalesce(credit_count, 0)",
                credit_value=total_or_zero("credit_value"),
            ),
        )
    )


def estimate_neighborhood_sizes(
    inputs: DataFrame, outputs: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Estimate each spending address's neighborhood size, including itself, for 1 to ``max_hops`` hops.

    Implements HyperANF (Boldi, Rosa and Vigna, 2011): each vertex keeps a HyperLogLog sketch of its reachable
    set and merges in the sketches of its successors, so a hop costs one sketch per edge regardless of
    neighborhood size.
    """
    input_edges = materialize(
        inputs.selectExpr("src AS address_vid", "dst AS tx_vid").distinct()
    )
    output_edges = outputs.selectExpr("src AS tx_vid", "dst AS address_vid")
    sketch_agg = aliased_columns(
        sketch=f"hll_sketch_agg(address_vid, {NEIGHBORHOOD_SKETCH_BITS})"
    )
    union_agg = aliased_columns(sketch="hll_union_agg(sketch)")

    address_sketches = input_edges.groupBy("address_vid").agg(*sketch_agg)
    tx_sketches = output_edges.groupBy("tx_vid").agg(*sketch_agg)
    estimates = []
    for hops in range(1, max_hops + 1):
        successor_sketches = skew_join(input_edges, tx_sketches, ["tx_vid"]).drop(
            "tx_vid"
        )
        address_sketches = materialize(
            union_all(address_sketches, successor_sketches)
            .groupBy("address_vid")
            .agg(*union_agg)
        )
        estimates.append(
            address_sketches.selectExpr(
                "address_vid", f"{hops} AS hops", "hll_sketch_estimate(sketch) AS size"
            )
        )
        tx_sketches = (
            skew_join(output_edges, address_sketches, ["address_vid"])
            .groupBy("tx_vid")
            .agg(*union_agg)
        )

    running_max_expr = "max(size) OVER (PARTITION BY address_vid ORDER BY hops)"
    return union_all(*estimates).selectExpr(
        "address_vid", "hops", f"{running_max_expr} AS estimated_addresses"
    )
