"""Check hand-computed results for a small synthetic chain, and for one injected fault per finding type.

height 0   t0   mints 50 for ann and 10 for bob, with a third output that has no address
height 1   t1   ann and bob pay 40 to cy and 19 back to ann
           t2   cy pays 15 and 25 to dee
height 2   t3   dee spends the 25 and pays 23 to eve
           t4   eve pays 23 to fay
height 3   t5   mints 50 for gus, corrected from 999; an empty block competes at this height; t5 has no vertex
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import QUERIES
from tests.chain import (
    SECONDS_PER_DAY,
    END_OF_JANUARY,
    make_block,
    graph_rows,
    make_coinbase_input,
    make_replies,
    make_input,
    make_store_rows,
    tx,
    write_tables,
)
from tests.comparing import rows

JAN, FEB = 202301, 202302
T0 = END_OF_JANUARY - SECONDS_PER_DAY
T1 = END_OF_JANUARY
T2 = END_OF_JANUARY + 1
T3 = END_OF_JANUARY + SECONDS_PER_DAY
ANN, BOB, CY, DEE, EVE, FAY, GUS = EVERYONE = [
    f"addr:{name}" for name in "ann bob cy dee eve fay gus".split()
]


def make_valid_tables() -> dict:
    t0 = tx("t0", [make_coinbase_input()], [("ann", "50"), ("bob", "10"), (None, "0")])
    t1 = tx(
        "t1",
        [make_input("t0", 0, "ann", "50"), make_input("t0", 1, "bob", "10")],
        [("cy", "40"), ("ann", "19")],
        "1",
    )
    t2 = tx(
        "t2", [make_input("t1", 0, "cy", "40")], [("dee", "15"), ("dee", "25")], "0"
    )
    t3 = tx("t3", [make_input("t2", 1, "dee", "25")], [("eve", "23")], "2")
    t4 = tx("t4", [make_input("t3", 0, "eve", "23")], [("fay", "23")], "0")
    store_tables = make_store_rows(
        [
            make_block(0, [t0], time=T0),
            make_block(1, [t1, t2], time=T1),
            make_block(2, [t3, t4], time=T2),
            make_block(3, [], time=T3, hash="rival", ingest_seq=9),
            make_block(
                3,
                [tx("t5", [make_coinbase_input()], [("gus", "999")])],
                time=T3,
                ingest_seq=8,
            ),
            make_block(
                3,
                [tx("t5", [make_coinbase_input()], [("gus", "50")])],
                time=T3,
                revision=1,
            ),
        ]
    )
    graph_tables = graph_rows(store_tables)
    graph_tables["tx_vertices"].pop()
    lookups = [dict(txid="t1"), dict(height_from=2), dict(time_to=T0), dict()]
    return (
        store_tables
        | graph_tables
        | {
            "address_requests": [dict(request_id=1, address="bob")],
            "lookup_requests": [
                dict(request_id=request_id, **lookup)
                for request_id, lookup in enumerate(lookups, 1)
            ],
        }
    )


EXPECTED_VALID_RESULTS = {
    "address_profiles": [
        ("ann", 2, 1, 69, 50, 19, 2, 0, 1, T0, T1),
        ("bob", 1, 1, 10, 10, 0, 2, 0, 1, T0, T1),
        ("cy", 1, 1, 40, 40, 0, 2, 1, 1, T1, T1),
        ("dee", 2, 1, 40, 25, 15, 2, 1, 2, T1, T2),
        ("eve", 1, 1, 23, 23, 0, 2, 2, 2, T2, T2),
        ("fay", 1, 0, 23, 0, 23, 1, 2, 2, T2, T2),
        ("gus", 1, 0, 50, 0, 50, 1, 3, 3, T3, T3),
    ],
    "monthly_closing_balances": [
        ("ann", JAN, 0, 19, 19),
        ("bob", JAN, 0, 0, 0),
        ("cy", JAN, 0, 0, 0),
        ("dee", JAN, 0, 40, 40),
        ("dee", FEB, 40, -25, 15),
        ("eve", FEB, 0, 0, 0),
        ("fay", FEB, 0, 23, 23),
        ("gus", FEB, 0, 50, 50),
    ],
    "received_by_address": [
        ("ann", 69, 50),
        ("bob", 10, 10),
        ("cy", 40, 40),
        ("dee", 40, 25),
        ("eve", 23, 23),
        ("fay", 23, 23),
        ("gus", 50, 50),
    ],
    "new_addresses_per_block": [
        (0, 2, 2, 0, 2),
        (1, 4, 2, 2, 4),
        (2, 3, 2, 1, 6),
        (3, 1, 1, 0, 7),
    ],
    "block_address_roles": [
        (0, "ann", "output", 1, 50),
        (0, "bob", "output", 1, 10),
        (1, "ann", "both", 1, -31),
        (1, "bob", "input", 1, -10),
        (1, "cy", "both", 2, 0),
        (1, "dee", "output", 1, 40),
        (2, "dee", "input", 1, -25),
        (2, "eve", "both", 2, 0),
        (2, "fay", "output", 1, 23),
        (3, "gus", "output", 1, 50),
    ],
    "block_at_each_height": [
        (0, "b0", T0, JAN, 1, 1, 0, None, 1),
        (1, "b1", T1, JAN, 2, 1, 0, "b0", 1),
        (2, "b2", T2, FEB, 2, 1, 0, "b1", 1),
        (3, "b3", T3, FEB, 1, 1, 1, "b2", 2),
    ],
    "month_boundaries": [(JAN, 2, 0, 1, 2, False), (FEB, 3, 2, 3, None, True)],
    "block_summaries": [
        (0, "b0", T0, 1, 0, 1, 0, 3, 60, 50, 2),
        (1, "b1", T1, 2, 1, 3, 100, 4, 99, 40, 4),
        (2, "b2", T2, 2, 2, 2, 48, 2, 46, 23, 3),
        (3, "b3", T3, 1, 0, 1, 0, 1, 50, 50, 1),
    ],
    "high_value_movements": [
        ("block", 1, "1", 99, 40, 4),
        ("block", 2, "0", 60, 50, 3),
        ("block", 3, "3", 50, 50, 1),
        ("block", 4, "2", 46, 23, 2),
        ("month", 1, "202301", 159, 50, 7),
        ("month", 2, "202302", 96, 50, 3),
        ("tx", 1, "t0", 60, 50, 3),
        ("tx", 2, "t1", 59, 40, 2),
        ("tx", 3, "t5", 50, 50, 1),
        ("tx", 4, "t2", 40, 25, 2),
        ("tx", 5, "t3", 23, 23, 1),
        ("tx", 6, "t4", 23, 23, 1),
    ],
    "top_outputs": [
        (JAN, 1, "t0", 0, 0, "ann", 50),
        (JAN, 2, "t1", 0, 1, "cy", 40),
        (JAN, 3, "t2", 1, 1, "dee", 25),
        (JAN, 4, "t1", 1, 1, "ann", 19),
        (JAN, 5, "t2", 0, 1, "dee", 15),
        (JAN, 6, "t0", 1, 0, "bob", 10),
        (JAN, 7, "t0", 2, 0, None, 0),
        (FEB, 1, "t5", 0, 3, "gus", 50),
        (FEB, 2, "t3", 0, 2, "eve", 23),
        (FEB, 3, "t4", 0, 2, "fay", 23),
    ],
    "approx_hub_addresses": [
        ("ann", 3, 15),
        ("bob", 2, 15),
        ("cy", 2, 15),
        ("dee", 3, 15),
        ("eve", 2, 15),
        ("fay", 1, 15),
        ("gus", 2, 15),
    ],
    "lookup_transactions": [
        (1, "t1", "wt1", "b1", 1, T1, True),
        (2, "t3", "wt3", "b2", 2, T2, True),
        (2, "t4", "wt4", "b2", 2, T2, True),
        (2, "t5", "wt5", "b3", 3, T3, False),
        (3, "t0", "wt0", "b0", 0, T0, True),
    ],
    "ledger_vertices": [
        *(
            (vid, "address", vid.removeprefix("addr:"), None, None, None, None, None)
            for vid in EVERYONE
        ),
        ("tx:t0", "tx", None, "t0", "wt0", "b0", 0, T0),
        ("tx:t1", "tx", None, "t1", "wt1", "b1", 1, T1),
        ("tx:t2", "tx", None, "t2", "wt2", "b1", 1, T1),
        ("tx:t3", "tx", None, "t3", "wt3", "b2", 2, T2),
        ("tx:t4", "tx", None, "t4", "wt4", "b2", 2, T2),
        ("tx:t5", "tx", None, "t5", "wt5", "b3", 3, T3),
    ],
    "graph_stats": [
        ("address_endpoints", 7),
        ("dangling_tx_endpoints", 1),
        ("input_to_tx", 5),
        ("total_edges", 14),
        ("total_vertices", 5),
        ("tx", 5),
        ("tx_to_output", 9),
    ],
    "graph_tip_summary": [(2, 2, 2, 2, 1, 3)],
    "graph_sync_gap": [(3, 1, 0, 1, "absent")],
    "explain_blocks": [
        (0, 1, 0, 2, 0, 1, 2, 2, 60),
        (1, 2, 3, 3, 2, 2, 2, 4, 99),
        (2, 2, 2, 2, 1, 1, 1, 3, 46),
    ],
    "address_links": [
        (ANN, CY, 1, 40),
        (BOB, ANN, 1, 19),
        (BOB, CY, 1, 40),
        (CY, DEE, 1, 40),
        (DEE, EVE, 1, 23),
        (EVE, FAY, 1, 23),
    ],
    "transaction_neighborhoods": [
        (1, "input", ANN, 0, "t0", 0, 50, 1, T1),
        (1, "input", BOB, 1, "t0", 1, 10, 1, T1),
        (1, "output", ANN, 1, "t1", 1, 19, 1, T1),
        (1, "output", CY, 0, "t1", 0, 40, 1, T1),
    ],
    "funding_edges": [(1, 0, ANN, "tx:t0", 0, 50, 50), (1, 1, BOB, "tx:t0", 1, 10, 10)],
    "lookup_then_expand": [
        (1, ANN, 1, 1, 19),
        (1, CY, 1, 1, 40),
        (2, EVE, 1, 1, 23),
        (2, FAY, 1, 1, 23),
        (3, ANN, 1, 1, 50),
        (3, BOB, 1, 1, 10),
    ],
    "rank_neighbors_by_received": [
        ("bob", ANN, 1, 69, 1),
        ("bob", CY, 1, 40, 2),
        ("bob", DEE, 2, 40, 3),
        ("bob", EVE, 3, 23, 4),
    ],
    "expand_high_value_outputs": [
        ("ann", 50, ANN, 0),
        ("ann", 50, CY, 1),
        ("ann", 50, DEE, 2),
        ("ann", 50, EVE, 3),
        ("bob", 10, ANN, 1),
        ("bob", 10, BOB, 0),
        ("bob", 10, CY, 1),
        ("bob", 10, DEE, 2),
        ("bob", 10, EVE, 3),
        ("cy", 40, CY, 0),
        ("cy", 40, DEE, 1),
        ("cy", 40, EVE, 2),
        ("cy", 40, FAY, 3),
        ("dee", 25, DEE, 0),
        ("dee", 25, EVE, 1),
        ("dee", 25, FAY, 2),
        ("eve", 23, EVE, 0),
        ("eve", 23, FAY, 1),
        ("fay", 23, FAY, 0),
        ("gus", 50, GUS, 0),
    ],
    "trace_coin_descendants": [
        (1, "t2", 1, 2, 40),
        (1, "t3", 2, 1, 23),
        (1, "t4", 3, 1, 23),
    ],
    "transaction_clusters": [
        *((vid, ANN, 6, 5) for vid in (ANN, BOB, CY, DEE, EVE, FAY)),
        (GUS, GUS, 1, 1),
    ],
    "co_spend_clusters": [
        (ANN, ANN, 2),
        (BOB, ANN, 2),
        (CY, CY, 1),
        (DEE, DEE, 1),
        (EVE, EVE, 1),
    ],
    "cluster_balances": [
        (ANN, 2, 79, 60, 19, 2),
        (CY, 1, 40, 40, 0, 2),
        (DEE, 1, 40, 25, 15, 2),
        (EVE, 1, 23, 23, 0, 2),
    ],
}


def make_faulty_tables() -> dict:
    """Build tables where, at each height h, m{h} mints 5 for a{h} and s{h} pays it to z, then inject faults."""

    def make_mint_and_spend_txs(height: int) -> list:
        spend_input = make_input(
            f"m{height}", 0, f"a{height}", "4" if height == 4 else "5"
        )
        return [
            tx(f"m{height}", [make_coinbase_input()], [(f"a{height}", "5")]),
            tx(f"s{height}", [spend_input], [("z", "5")]),
        ]

    chain = [
        make_block(height, make_mint_and_spend_txs(height)) for height in range(10)
    ]
    chain[6]["tx"][1]["vout"][0]["n"] = 3
    tables = make_store_rows(chain)
    tables |= graph_rows(tables)
    vertices, input_edges, output_edges, block_txs = (
        {row["txid"]: row for row in tables[name]}
        for name in ("tx_vertices", "input_to_tx", "tx_to_output", "block_txs")
    )
    tables["tx_to_output"].remove(output_edges["m0"])
    tables["input_to_tx"].remove(input_edges["s1"])
    output_edges["m2"]["value"] = 6.0
    input_edges["s3"]["txid"] = None
    tables["tx_to_output"].append(output_edges["s5"] | {"edge_rank": 1})

    tables["tx_vertices"].remove(vertices["m0"])
    tables["tx_vertices"].append({"vid": "tx:ghost"})
    for height, (name, bad_value) in enumerate(
        dict(txid="x", hash=None, block_hash="", block_height=0).items(), 1
    ):
        vertices[f"m{height}"][name] = bad_value
    vertices["m5"]["block_time"] = 1

    block_txs["m7"]["block_hash"] = "wm7"
    block_txs["m8"]["block_hash"] = "lost"
    block_txs["m9"] |= dict(block_hash="lost", block_height=99)
    tables["address_ledger"].append(
        tables["address_ledger"][0] | dict(block_hash="m0", revision=-1)
    )
    return tables | {"node_replies": make_replies(chain[6:7])}


EXPECTED_FAULTY_RESULTS = {
    "verify_spend_chains": [
        ("a0", "s0", 0, "m0", 0, "no_output_edge"),
        ("a1", "s1", 0, "m1", 0, "no_input_edge"),
        ("a2", "s2", 0, "m2", 0, "output_edge_differs"),
        ("a3", "s3", 0, "m3", 0, "input_edge_differs"),
        ("a4", "s4", 0, "m4", 0, "values_differ"),
    ],
    "verify_tx_edges": [
        ("input_to_tx", "addr:a1", "tx:s1", "s1", 0, "m1", 0, 5, 1, 0),
        ("input_to_tx", "addr:a3", "tx:s3", "s3", 0, "m3", 0, 5, 1, 0),
        ("input_to_tx", "addr:a3", "tx:s3", None, 0, "m3", 0, 5, 0, 1),
        ("tx_to_output", "tx:m0", "addr:a0", None, None, "m0", 0, 5, 1, 0),
        ("tx_to_output", "tx:m2", "addr:a2", None, None, "m2", 0, 5, 1, 0),
        ("tx_to_output", "tx:m2", "addr:a2", None, None, "m2", 0, 6, 0, 1),
        ("tx_to_output", "tx:s5", "addr:z", None, None, "s5", 0, 5, 1, 2),
    ],
    "verify_tx_vertices": [
        ("tx:ghost", "unexpected", None, None),
        ("tx:m0", "missing", None, None),
        ("tx:m1", "txid", "m1", "x"),
        ("tx:m2", "hash", "wm2", None),
        ("tx:m3", "block_hash", "b3", ""),
        ("tx:m4", "block_height", "4", "0"),
        ("tx:m5", "block_time", str(END_OF_JANUARY), "1"),
        ("tx:m7", "block_hash", "wm7", "b7"),
        ("tx:m8", "block_hash", "lost", "b8"),
        ("tx:m9", "block_hash", "lost", "b9"),
        ("tx:m9", "block_height", "99", "9"),
    ],
    # Inputs fail on a missing edge and a null property; outputs on a missing edge, a wrong value and a duplicate edge.
    "verify_graph_months": [
        (JAN, "tx_inputs", 18, 2, "FAIL"),
        (JAN, "tx_outputs", 17, 3, "FAIL"),
        (JAN, "tx_vertex", 11, 9, "FAIL"),
        (JAN, "utxo_chain", 5, 5, "FAIL"),
    ],
    "graph_load_backlog": [
        ("input_to_tx", "s1", "a1", 0, 1),
        ("tx", "m0", "", 0, 0),
        ("tx_to_output", "m0", "a0", 0, 0),
    ],
    "graph_sync_gap": [(0, 2, 1, 1, "partial"), (1, 2, 1, 1, "partial")],
    "reconcile_balances": [("a4", 1, 0, 1, 0)],
    "orphan_transactions": [
        ("m7", "wm7", 7, "own_hash"),
        ("m8", "lost", 8, "other_block"),
        ("m9", "lost", 99, "no_block"),
    ],
    "incomplete_blocks": [("b9", 9, 2, 1, 1)],
    "validate_block_hashes": [
        ("bad_address_block_hash_rows", 1, False),
        ("bad_block_hash_rows", 1, False),
        ("orphan_transaction_block_hash_rows", 3, False),
    ],
}


def run_queries_concurrently(spark, root: str, query_names: list[str]) -> dict:
    """Run queries concurrently, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: rows(query(spark.newSession(), root)), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    return run_queries_concurrently(
        spark,
        write_tables(tmp_path_factory.mktemp("worked"), **make_valid_tables()),
        list(EXPECTED_VALID_RESULTS),
    )


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    root = write_tables(tmp_path_factory.mktemp("spoilt"), **make_faulty_tables())
    return run_queries_concurrently(
        spark, root, [*EXPECTED_FAULTY_RESULTS, "verify_output_fields"]
    )


@pytest.mark.parametrize("name", EXPECTED_VALID_RESULTS)
def test_query_returns_expected_rows(sound, name):
    assert sound[name].result() == EXPECTED_VALID_RESULTS[name]


@pytest.mark.parametrize("name", EXPECTED_FAULTY_RESULTS)
def test_audit_reports_exactly_the_injected_faults(faulty, name):
    assert faulty[name].result() == EXPECTED_FAULTY_RESULTS[name]


def test_detects_output_index_position_mismatch(faulty):
    (finding,) = faulty["verify_output_fields"].result()
    assert {"s6", "VOUT_POSITION"} <= set(finding)


def test_sampling_selects_lowest_hashes(spark, warehouse):
    def compute_sample_hash(key: object) -> str:
        return hashlib.md5(f"{key}|audit".encode()).hexdigest()

    root = warehouse(
        **make_store_rows(
            [make_block(height, [tx(f"t{height}", [], [])]) for height in range(30)] * 2
        )
    ).root.path
    heights = sorted(sorted(range(30), key=compute_sample_hash)[:20])
    assert rows(QUERIES["sample_blocks"](spark, root)) == [
        (rank, height, f"b{height}", compute_sample_hash(height))
        for rank, height in enumerate(heights, 1)
    ]
    txids = sorted((f"t{height}" for height in range(30)), key=compute_sample_hash)[:5]
    assert rows(QUERIES["sample_transactions"](spark, root), "place", "txid") == list(
        enumerate(txids, 1)
    )
