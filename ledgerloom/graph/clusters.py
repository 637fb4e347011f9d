"""Address clustering by connected components. Each cluster is identified by its minimum address id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import (
    BALANCE_EXPR,
    TOTAL_RECEIVED_EXPR,
    TOTAL_SPENT_EXPR,
)
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.ids import address_vid
from ledgerloom.graph.model import Graph
from ledgerloom.graph.neighbors import fetch_edges
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import INPUT_EDGES, OUTPUT_EDGES

_CLUSTER_AGGS = dict(cluster_id="min(member)", cluster_addresses="count(member)")


def label_clusters(memberships: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Run ``connected_components`` and label each ``member`` with its cluster's id, member count and group count."""
    labels = materialize(connected_components(memberships, within))
    clusters = labels.groupBy("component").agg(
        *aliased_columns(**_CLUSTER_AGGS, cluster_txs="sum(groups)")
    )
    return skew_join(labels, clusters, ["component"]).select(
        *within, "member", *_CLUSTER_AGGS, "cluster_txs"
    )


def _get_spender_memberships(
    inputs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    return inputs.selectExpr(*within, "src AS member", "dst AS group_id")


def transaction_clusters(
    inputs: DataFrame, outputs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Assign each address to a cluster, linking addresses that share a transaction as either input or output."""
    memberships = _get_spender_memberships(inputs, within).union(
        outputs.selectExpr(*within, "dst AS member", "src AS group_id")
    )
    return label_clusters(memberships, within).withColumnRenamed(
        "member", "address_vid"
    )


def cluster_by_request(graph: Graph, requests: DataFrame) -> DataFrame:
    """Cluster addresses separately for each lookup request, using only the transactions it matches."""
    matched = materialize(graph.find_vertices(requests).select("request_id", "vid"))
    inputs = fetch_edges(
        graph, INPUT_EDGES, matched.withColumnRenamed("vid", "dst"), ["dst"]
    )
    outputs = fetch_edges(
        graph, OUTPUT_EDGES, matched.withColumnRenamed("vid", "src"), ["src"]
    )
    edges = (
        materialize(df.select("request_id", "src", "dst")) for df in (inputs, outputs)
    )
    return transaction_clusters(*edges, within=["request_id"])


def co_spend_clusters(inputs: DataFrame) -> DataFrame:
    """Assign each spending address to a cluster, linking addresses that are inputs to the same transaction."""
    return (
        label_clusters(_get_spender_memberships(inputs))
        .withColumnRenamed("member", "address_vid")
        .drop("cluster_txs")
    )


def compute_co_spend_balances(inputs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate the current ledger by co-spend cluster. Intra-cluster transfers count as both spent and received."""
    labels = materialize(connected_components(_get_spender_memberships(inputs)))
    ledger_rows = ledger.selectExpr(
        f"{address_vid('address')} AS member",
        "txid",
        "direction",
        "value",
        "value_delta",
    )
    totals = (
        union_all(
            labels.select("component"), skew_join(ledger_rows, labels, ["member"])
        )
        .groupBy("component")
        .agg(
            *aliased_columns(
                received=TOTAL_RECEIVED_EXPR,
                spent=TOTAL_SPENT_EXPR,
                balance=BALANCE_EXPR,
                tx_count="count(DISTINCT txid)",
            )
        )
    )
    clusters = labels.groupBy("component").agg(*aliased_columns(**_CLUSTER_AGGS))
    return clusters.join(totals, "component").drop("component")
