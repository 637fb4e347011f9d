"""Graph queries over the warehouse at ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ranges import FIRST_MONTH, MonthRange
from ledgerloom.graph import (
    clusters,
    distances,
    investigation,
    neighbors,
    paths,
    projection,
    summaries,
    traversal,
)
from ledgerloom.graph.index import open_graph
from ledgerloom.graph.model import Graph
from ledgerloom.sources.tables import (
    ADDRESS_REQUESTS,
    INPUT_EDGES,
    LEDGER,
    LOOKUP_REQUESTS,
    OUTPUT_EDGES,
    TRANSACTIONS,
)
from ledgerloom.sources.warehouse import Warehouse

REPORTED_MONTHS = MonthRange(FIRST_MONTH, 202312)


def _read_edges(store: Warehouse) -> tuple[DataFrame, DataFrame]:
    return store.read(INPUT_EDGES), store.read(OUTPUT_EDGES)


def ledger_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Build address and transaction vertices from the stored ledger alone."""
    return projection.ledger_vertices(Warehouse(spark, root).read(LEDGER))


def month_counts(
    spark: SparkSession, root: str, months: MonthRange = REPORTED_MONTHS
) -> DataFrame:
    """Count the vertices and edges expected from the source tables per month, including empty months.

    The ``month-counts`` command accepts any month range and appends the totals.
    """
    store = Warehouse(spark, root)
    return summaries.source_counts(
        store.current(TRANSACTIONS), store.current(LEDGER), months
    )


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count the graph's vertices, edges and edge endpoints."""
    return summaries.compute_graph_totals(Graph.read(Warehouse(spark, root)))


def graph_tip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return transaction and address counts for the highest block in the graph."""
    return summaries.summarize_tip_block(Graph.read(Warehouse(spark, root)))


def explain_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each block in the graph by address counts, ledger activity and downstream spending."""
    store = Warehouse(spark, root)
    return summaries.explain_graph_blocks(Graph.read(store), store.current(LEDGER))


def one_hop_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Return the outputs of the transactions that have a requested address as an input."""
    store = Warehouse(spark, root)
    return neighbors.one_hop(open_graph(store), store.read(ADDRESS_REQUESTS))


def address_links(spark: SparkSession, root: str) -> DataFrame:
    """Project the whole graph to direct address-to-address links."""
    return neighbors.address_links(*_read_edges(Warehouse(spark, root)))


def transaction_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Return the input and output addresses of each requested transaction."""
    store = Warehouse(spark, root)
    return neighbors.transaction_neighborhoods(
        open_graph(store), store.read(LOOKUP_REQUESTS)
    )


def funding_edges(spark: SparkSession, root: str) -> DataFrame:
    """Find the output edges that created the UTXOs spent by each requested transaction."""
    store = Warehouse(spark, root)
    return neighbors.funding_edges(open_graph(store), store.read(LOOKUP_REQUESTS))


def lookup_then_expand(spark: SparkSession, root: str) -> DataFrame:
    """Return the output addresses of the transaction vertices matched by each lookup request."""
    store = Warehouse(spark, root)
    return neighbors.aggregate_payees(open_graph(store), store.read(LOOKUP_REQUESTS))


def address_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Find the addresses within three hops of each requested address, excluding the address itself."""
    store = Warehouse(spark, root)
    start_addresses = store.read(ADDRESS_REQUESTS).select("address")
    return traversal.find_neighborhoods(open_graph(store), start_addresses).filter(
        "hops > 0"
    )


def rank_neighbors_by_received(spark: SparkSession, root: str) -> DataFrame:
    """Rank the addresses within three hops of each requested address by total amount received."""
    return traversal.rank_by_received(
        address_neighborhoods(spark, root), Warehouse(spark, root).stored(LEDGER)
    )


def expand_high_value_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Find the three-hop neighborhoods of the ten addresses that received the largest outputs."""
    store = Warehouse(spark, root)
    return traversal.find_high_value_neighborhoods(
        open_graph(store), store.current(LEDGER)
    )


def hop_distances(spark: SparkSession, root: str) -> DataFrame:
    """Compute the distance, up to six hops, from each request's source address to its target address."""
    store = Warehouse(spark, root)
    return distances.compute_hop_distances(
        open_graph(store), store.read(ADDRESS_REQUESTS)
    )


def approx_neighborhood_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each spending address's one-, two- and three-hop neighborhood sizes, to predict traversal cost."""
    return traversal.estimate_neighborhood_sizes(*_read_edges(Warehouse(spark, root)))


def trace_coin_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Find the descendants of each requested transaction by following UTXO spends for up to six generations."""
    store = Warehouse(spark, root)
    return traversal.find_utxo_descendants(
        store.stored(LEDGER), store.read(LOOKUP_REQUESTS)
    )


def shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Find all shortest paths of at most six steps between the two addresses of each request."""
    store = Warehouse(spark, root)
    paths_df = paths.find_paths(
        open_graph(store), store.read(ADDRESS_REQUESTS), shortest_only=True
    )
    return paths.format_paths(paths_df)


def all_paths(spark: SparkSession, root: str) -> DataFrame:
    """Find all cycle-free paths of at most six steps between the two addresses of each request."""
    store = Warehouse(spark, root)
    return paths.format_paths(
        paths.find_paths(open_graph(store), store.read(ADDRESS_REQUESTS))
    )


def trace_fund_paths(spark: SparkSession, root: str) -> DataFrame:
    """Return the transactions on each request's shortest paths, with timestamps and exact amounts."""
    store = Warehouse(spark, root)
    graph = open_graph(store)
    paths_df = paths.find_paths(graph, store.read(ADDRESS_REQUESTS), shortest_only=True)
    return paths.get_path_transactions(paths_df, graph, store.stored(LEDGER))


def transaction_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Assign each address to its connected component in the graph."""
    return clusters.transaction_clusters(*_read_edges(Warehouse(spark, root)))


def co_spend_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster spending addresses that are inputs to the same transaction, directly or transitively."""
    return clusters.co_spend_clusters(Warehouse(spark, root).read(INPUT_EDGES))


def cluster_balances(spark: SparkSession, root: str) -> DataFrame:
    """Compute the exact amount received, amount spent and balance of each co-spend cluster."""
    store = Warehouse(spark, root)
    return clusters.compute_co_spend_balances(
        store.read(INPUT_EDGES), store.current(LEDGER)
    )


def requested_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the addresses connected by the transaction vertices that each lookup request matches."""
    store = Warehouse(spark, root)
    return clusters.cluster_by_request(open_graph(store), store.read(LOOKUP_REQUESTS))


def investigate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Find connected addresses in each lookup request's ledger rows, with exact amounts, times and balances."""
    store = Warehouse(spark, root)
    return investigation.investigate(store.stored(LEDGER), store.read(LOOKUP_REQUESTS))
