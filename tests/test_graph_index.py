"""Test that the indexed graph returns the same results as the unindexed graph while scanning far fewer files."""

from __future__ import annotations

import random
import shutil
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.graph import queries
from ledgerloom.graph.index import IndexedGraph, open_graph, rebuild_index
from ledgerloom.graph.model import Graph
from ledgerloom.graph.neighbors import get_incident_edges
from ledgerloom.graph.traversal import find_neighborhoods
from ledgerloom.operators import joins
from ledgerloom.operators.frames import empty_frame, union_all
from ledgerloom.session import run_concurrently
from ledgerloom.sources import upserts
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    INPUT_EDGES,
    LOOKUP_REQUESTS,
    OUTPUT_EDGES,
    PRECEDENCE_SCHEMA,
    TX_VERTICES,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.statements import get_query_sql
from tests.chain import graph_rows, make_valid_chain, make_store_rows
from tests.comparing import assert_matches_sql, column, measured, rows

TRANSACTIONS, BUCKETS = 20_000, 16


@pytest.fixture(scope="module")
def line(spark, tmp_path_factory):
    """Return a warehouse with an indexed path graph in which each address pays the next."""
    store = Warehouse(spark, str(tmp_path_factory.mktemp("line")))
    base_df = spark.range(TRANSACTIONS).selectExpr(
        "id",
        "'t' || id AS txid",
        "'w' AS hash",
        "'b' || id DIV 10 AS block_hash",
        "id DIV 10 AS block_height",
        "id AS block_time",
        "0L AS edge_rank",
        "0L AS input_index",
        "'t' AS utxo_txid",
        "0L AS utxo_vout",
        "1.5D AS value",
    )
    store.replace(TX_VERTICES, base_df.selectExpr("*", "'tx:' || txid AS vid"))
    store.replace(
        INPUT_EDGES,
        base_df.selectExpr("*", "'addr:a' || id AS src", "'tx:' || txid AS dst"),
    )
    store.replace(
        OUTPUT_EDGES,
        base_df.selectExpr("*", "'tx:' || txid AS src", "'addr:a' || (id + 1) AS dst"),
    )
    rebuild_index(store, store, BUCKETS)
    return store


def make_upserts(spark, changes: list[tuple]):
    """Build upsert rows that fit both the vertex and output edge schemas, with ``utxo_vout`` set to the height."""
    table = pa.table(
        list(map(list, zip(*changes))), names=["key", "block_height", "rank", "removed"]
    )
    precedence_expr = f"IF(rank IS NULL, NULL, CAST(struct(rank, 0, 0, 0, 0) AS {PRECEDENCE_SCHEMA.simpleString()}))"
    return (
        spark.createDataFrame(table)
        .coalesce(1)
        .selectExpr(
            "'tx:' || key AS vid",
            "string(key) AS txid",
            "'w' AS hash",
            "'b' AS block_hash",
            "block_height",
            "0L AS block_time",
            "vid AS src",
            "'addr:a' AS dst",
            "0L AS edge_rank",
            "txid AS utxo_txid",
            "block_height AS utxo_vout",
            "1D AS value",
            f"{precedence_expr} AS precedence",
            "removed",
        )
    )


def test_single_address_search_scans_one_bucket_per_step_without_shuffling_edges(
    spark, line
):
    with measured("graph_index") as metrics:
        neighbors_df = find_neighborhoods(
            open_graph(line), spark.sql("SELECT 'a7' AS address"), max_hops=2
        )
    assert column(neighbors_df, "neighbor_vid") == ["addr:a7", "addr:a8", "addr:a9"]
    assert (
        4 <= metrics.files <= 8
        and metrics.rows < 4 * 1.2 * TRANSACTIONS / BUCKETS
        and metrics.shuffled_rows < 50
    )


def test_unindexed_search_avoids_full_edge_shuffle_for_large_frontier(
    spark, line, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    graph = Graph.read(Warehouse(session, line.root.path))
    with measured(".parquet") as metrics:
        neighbors_df = find_neighborhoods(
            graph,
            session.range(0, 100, 10).selectExpr("'a' || id AS address"),
            max_hops=1,
        )
    assert neighbors_df.count() == 20 and metrics.shuffled_rows < 300


def test_incident_edges_preserve_type_and_properties_in_both_directions(spark, line):
    vids_df = spark.sql(
        "SELECT explode(array('addr:a5', 'tx:t9', 'tx:t9', 'addr:none', NULL)) AS vid"
    )
    actual = [
        rows(
            get_incident_edges(open_graph(line), vids_df, reverse),
            "edge_type",
            "src",
            "dst",
            "input_index",
            "value",
        )
        for reverse in (False, True)
    ]
    assert actual == [
        [
            ("input_to_tx", "addr:a5", "tx:t5", 0, 1.5),
            ("tx_to_output", "tx:t9", "addr:a10", None, 1.5),
        ],
        [
            ("input_to_tx", "addr:a9", "tx:t9", 0, 1.5),
            ("tx_to_output", "tx:t4", "addr:a5", None, 1.5),
        ],
    ]


def test_vertex_lookup_scans_only_matching_buckets(line, warehouse):
    request_store = warehouse(
        lookup_requests=[
            {"request_id": 1, "txid": "t77"},
            {"request_id": 2, "block_hash": "b900"},
        ]
    )
    with measured("graph_index") as metrics:
        vertices_df = materialize(
            open_graph(line).find_vertices(request_store.read(LOOKUP_REQUESTS))
        )
    assert rows(vertices_df.groupBy("request_id").count()) == [(1, 1), (2, 10)]
    assert 2 <= metrics.files <= 4 and metrics.rows < 2 * 1.4 * TRANSACTIONS / BUCKETS


def test_index_stays_valid_after_upsert_but_is_invalidated_by_compaction(
    spark, warehouse
):
    def get_ann_spending_vids():
        return column(
            get_incident_edges(
                open_graph(store), spark.sql("SELECT 'addr:ann' AS vid")
            ),
            "dst",
        )

    store = warehouse(**graph_rows(make_store_rows(make_valid_chain())))
    rebuild_index(store, store, buckets=2)
    assert isinstance(
        open_graph(Warehouse(spark.newSession(), store.root.path)), IndexedGraph
    )

    new_edges_df = (
        store.read(INPUT_EDGES)
        .filter("src = 'addr:ann'")
        .selectExpr("* EXCEPT (dst)", "'tx:new' AS dst")
    )
    store.upsert(INPUT_EDGES, new_edges_df)
    assert list(open_graph(store).later) == [
        INPUT_EDGES
    ] and get_ann_spending_vids() == ["tx:new", "tx:t1"]
    store.compact(INPUT_EDGES)
    assert not isinstance(open_graph(store), IndexedGraph)
    rebuild_index(store, store, buckets=3)
    assert open_graph(store).buckets == 3 and not open_graph(store).later
    assert get_ann_spending_vids() == ["tx:new", "tx:t1"]


def test_search_still_prunes_buckets_after_upsert(spark, line, tmp_path):
    store = Warehouse(spark, str(shutil.copytree(line.root.path, tmp_path / "store")))
    redirect_expr = "stack(2, dst, true, 'addr:a500', false) AS (dst, removed)"
    store.upsert(
        OUTPUT_EDGES,
        store.read(OUTPUT_EDGES)
        .filter("src = 'tx:t7'")
        .selectExpr("* EXCEPT (dst)", redirect_expr),
    )
    with measured(store.root.path) as metrics:
        neighbors_df = find_neighborhoods(
            open_graph(store), spark.sql("SELECT 'a7' AS address"), max_hops=2
        )
    assert column(neighbors_df, "neighbor_vid") == ["addr:a500", "addr:a501", "addr:a7"]
    assert (
        0 < metrics.rows < 4 * 1.2 * TRANSACTIONS / BUCKETS
        and metrics.shuffled_rows < 50
    )


def test_upserts_resolve_consistently_before_and_after_indexing(
    spark, target, monkeypatch
):
    """Apply five batches of random vertex and edge upserts, including deletes and rows with null precedence."""
    monkeypatch.setattr(upserts, "UPSERTS_PER_MERGE", 3)
    rng = random.Random(5)
    heights = {}
    max_ranks = Counter()
    target.create(INPUT_EDGES)
    for batch_index in range(5):
        changes = [
            (key, rng.randrange(6), rng.choice([None, 1, 2, 3]), rng.random() < 0.3)
            for key in rng.sample(range(400), 280)
        ]
        for key, height, rank, removed in changes:
            if rank is None or rank >= max_ranks[key]:
                heights[key], max_ranks[key] = None if removed else height, max(
                    max_ranks[key], rank or 0
                )
        target.upsert_all(
            dict.fromkeys((TX_VERTICES, OUTPUT_EDGES), make_upserts(spark, changes))
        )
        if batch_index == 1:
            rebuild_index(target, target, buckets=2)

    graph = open_graph(target)
    expected = sorted(
        (f"tx:{key}", height) for key, height in heights.items() if height is not None
    )
    vids_df = materialize(spark.range(400).selectExpr("'tx:' || id AS vertex"))
    request_df = spark.sql(
        "SELECT 1L AS request_id, 2L AS height_from, 3L AS height_to"
    )
    vertices_df = graph.find_vertices(
        union_all(empty_frame(spark, LOOKUP_REQUESTS.schema), request_df)
    )
    assert set(graph.later) == {TX_VERTICES, OUTPUT_EDGES}
    assert rows(graph.vertices_at(vids_df), "vid", "block_height") == expected
    assert (
        rows(graph.edges_at(OUTPUT_EDGES, "src", vids_df), "src", "utxo_vout")
        == expected
    )
    assert rows(vertices_df, "vid", "block_height") == [
        (vid, height) for vid, height in expected if height in (2, 3)
    ]


def test_indexed_queries_match_reference_sql(spark, rough_root, tmp_path):
    store = Warehouse(spark, str(shutil.copytree(rough_root, tmp_path / "store")))
    rebuild_index(store, store, buckets=3)
    assert isinstance(open_graph(store), IndexedGraph)

    def check_query(query):
        assert_matches_sql(
            query(spark, store.root.path), rough_root, get_query_sql(query)
        )

    traversal_queries = (
        queries.address_neighborhoods,
        queries.hop_distances,
        queries.all_paths,
        queries.requested_clusters,
    )
    neighbor_queries = (
        queries.lookup_then_expand,
        queries.one_hop_addresses,
        queries.transaction_neighborhoods,
        queries.funding_edges,
    )
    run_concurrently(spark, check_query, traversal_queries + neighbor_queries)
