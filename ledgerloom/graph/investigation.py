"""End-to-end investigation per request: filter the ledger, cluster the matching addresses and compute exact amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import (
    IS_CREDIT,
    IS_DEBIT,
    TOTAL_RECEIVED_EXPR,
    TOTAL_SPENT_EXPR,
)
from ledgerloom.functions.expressions import aliased_columns, all_non_empty
from ledgerloom.graph.clusters import label_clusters
from ledgerloom.ledger.balances import balances
from ledgerloom.ledger.lookups import match_current_rows
from ledgerloom.operators.joins import LookupFilter, broadcast_if_small, skew_join
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stored import VersionedRows
from ledgerloom.sources.tables import LOOKUP_REQUESTS

_LINKS_ADDRESS_TO_TX = (
    f"({IS_CREDIT} OR {IS_DEBIT}) AND {all_non_empty('address', 'txid')}"
)
_ADDRESS_AGGS = dict(
    received=TOTAL_RECEIVED_EXPR,
    spent=TOTAL_SPENT_EXPR,
    first_time="min(block_time)",
    last_time="max(block_time)",
)


def investigate(ledger: VersionedRows, requests: DataFrame) -> DataFrame:
    """Return one row per lookup request and address, based on the current credits and debits the request matches.

    Each request's rows form a separate graph in which every row links its address to its transaction, so clusters only
    reflect connectivity within that request. Connected components are computed for all requests together, regardless
    of their number or overlap, and identical requests are deduplicated. ``received``, ``spent`` and the times cover
    only the matched rows; ``balance`` covers the whole ledger.
    """
    request_criteria = requests.selectExpr(
        "request_id AS asker",
        f"struct({', '.join(LOOKUP_REQUESTS.properties)}) AS question",
    )
    unique_requests = materialize(
        request_criteria.groupBy("question").agg(
            *aliased_columns(request_id="min(asker)")
        )
    )
    matched = materialize(
        match_current_rows(
            ledger.narrowed(lambda df: df.filter(_LINKS_ADDRESS_TO_TX)),
            unique_requests.select("request_id", "question.*"),
            ["address", "direction", "txid", "value", "block_time"],
        )
    )
    memberships = matched.selectExpr(
        "request_id", "address AS member", "txid AS group_id"
    )
    clusters = label_clusters(memberships, within=["request_id"])
    address_stats = matched.groupBy("request_id", "address").agg(
        *aliased_columns(**_ADDRESS_AGGS)
    )
    results = address_stats.join(
        clusters.withColumnRenamed("member", "address"), ["request_id", "address"]
    )
    results = skew_join(
        results,
        balances(ledger.narrowed(LookupFilter(matched, "address").passing).current()),
        ["address"],
    )

    request_id_mapping = materialize(
        skew_join(
            request_criteria, broadcast_if_small(unique_requests), ["question"]
        ).drop("question")
    )
    return skew_join(
        results, broadcast_if_small(request_id_mapping), ["request_id"]
    ).selectExpr(
        "asker AS request_id",
        "address",
        "cluster_id",
        "cluster_addresses",
        *_ADDRESS_AGGS,
        "balance",
    )
