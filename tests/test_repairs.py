"""Test store and graph repairs, rollbacks and backfills on small chains with synthetic faults."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest

from ledgerloom.operators.forests import resolve_roots
from ledgerloom.plans.backfill import COMPLETED_INPUTS, backfill_prevouts
from ledgerloom.plans.graph_repair import repair_graph
from ledgerloom.plans.intake import BlockIngestor
from ledgerloom.plans.rollback import roll_back_stale_blocks
from ledgerloom.plans.store_repair import repair_store
from ledgerloom.sources.tables import (
    GRAPH_TABLES,
    HEADERS,
    LEDGER,
    REMOVED_LEDGER_ROWS,
    STORE_TABLES,
    TRANSACTIONS,
)
from tests.chain import (
    SECONDS_PER_DAY,
    START_OF_FEBRUARY,
    make_block,
    graph_rows,
    make_ledger_row,
    make_coinbase_input,
    make_replies,
    make_valid_chain,
    make_input,
    make_store_rows,
    tx,
)
from tests.comparing import column, rows, count_rows_read
from tests.stopping import renames_into, stopped_at_rename

MARCH = START_OF_FEBRUARY + 30 * SECONDS_PER_DAY
APRIL = START_OF_FEBRUARY + 60 * SECONDS_PER_DAY


def make_coinbase_block(height: int, *txids: str, value: str = "1", **fields) -> dict:
    return make_block(
        height,
        [tx(txid, [make_coinbase_input()], [("ann", value)]) for txid in txids],
        **fields,
    )


def without_prevout(tx_input: dict) -> dict:
    return tx_input | {"prevout": make_coinbase_input()["prevout"]}


def test_repair_replaces_conflicting_orphaned_and_higher_revision_rows_but_keeps_unverifiable_debits(
    warehouse, target
):
    tx_input = make_input("t0", 0, "ann", "1")
    node_blocks = [
        make_coinbase_block(1, "t1"),
        make_coinbase_block(2, "t2", time=START_OF_FEBRUARY),
        make_block(
            3,
            [tx("t3", [without_prevout(tx_input)], [("bob", "1")])],
            time=START_OF_FEBRUARY,
        ),
        make_coinbase_block(4, "t4", time=APRIL),
        make_coinbase_block(5, "above the tip"),
    ]
    store_rows = make_store_rows(
        [
            make_coinbase_block(0, "t0"),
            node_blocks[0],
            make_coinbase_block(1, "of the rival", hash="rival", ingest_seq=10),
            make_coinbase_block(2, "t2", value="9", time=START_OF_FEBRUARY, revision=7),
            make_block(
                3, [tx("t3", [tx_input], [("bob", "2")])], time=START_OF_FEBRUARY
            ),
            node_blocks[3],
        ]
    )
    orphan_row = make_ledger_row(
        "cy",
        "output",
        "stray",
        0,
        5,
        block_height=2,
        block_time=START_OF_FEBRUARY,
        revision=1,
    )
    store_rows["address_ledger"] += [
        orphan_row,
        orphan_row,
        make_ledger_row("cy", "output", "stray", 0, 6, block_time=MARCH),
    ]
    store = warehouse(node_replies=make_replies(node_blocks), **store_rows)
    target.adopt(store, STORE_TABLES)
    files_before = set(target.read(LEDGER).inputFiles())

    result = repair_store(store, target)
    changes_df = result.changes.filter("table_name IN ('blocks', 'ledger')")
    assert result.changes.count() == 15 and rows(changes_df) == [
        (1, "blocks", 2, 1, 1, 0, 0),
        (1, "ledger", 2, 1, 1, 2, 1),
        (2, "blocks", 1, 1, 0, 0, 0),
        (2, "ledger", 2, 1, 1, 14, 1),
        (3, "blocks", 1, 1, 0, 0, 0),
        (3, "ledger", 2, 2, 0, 1, 0),
    ]
    assert rows(target.read(LEDGER), "txid", "value_delta") == [
        ("t0", 1),
        ("t1", 1),
        ("t2", 1),
        ("t3", -1),
        ("t3", 1),
        ("t4", 1),
    ]
    assert result.still_failing.isEmpty() and rows(result.unaudited) == [(0,)]
    (unchanged_file,) = files_before & set(target.read(LEDGER).inputFiles())
    assert "=202304/" in unchanged_file


def test_repair_queries_table_once_before_and_once_after_and_counts_malformed_rows(
    spark, warehouse, target
):
    node_blocks = [make_coinbase_block(5, "t5")]
    store_rows = make_store_rows(
        [make_coinbase_block(0, "t0"), make_coinbase_block(5, "t5", value="9")]
    )
    old_output, incorrect_output = store_rows["tx_outputs"]
    historical_outputs = [
        old_output | {"vout_index": index} for index in range(1, 5000)
    ]
    overrides = [
        {},
        {"txid": None},
        {"txid": "", "value": None},
        {"txid": "nowhere", "block_height": None},
    ]
    store_rows["tx_outputs"] += [
        *historical_outputs,
        *(incorrect_output | override for override in overrides),
    ]
    store = warehouse(node_replies=make_replies(node_blocks), **store_rows)
    target.adopt(store, STORE_TABLES)

    def run_repair() -> None:
        changes_df = repair_store(store, target).changes
        assert rows(changes_df.filter("table_name = 'outputs'")) == [
            (5, "outputs", 3, 2, 1, 18, 10)
        ]

    # Each of the two queries scans the month partition three times, and the delete scans it twice.
    assert count_rows_read(spark, run_repair) < 9 * len(historical_outputs)


@pytest.mark.parametrize("header_seqs", [[], [None], [3, 3, None], [70]])
def test_ingest_offset_exceeds_all_stored_rows_even_if_header_is_missing(
    warehouse, target, header_seqs
):
    (header,) = make_store_rows([make_coinbase_block(0)])["block_headers"]
    headers = [header | {"ingest_seq": seq} for seq in header_seqs]
    ledger_rows = [
        make_ledger_row("ann", "output", "t0", 0, 1, ingest_seq=seq)
        for seq in (None, 2, 40, 40)
    ]
    store = warehouse(block_headers=headers, address_ledger=ledger_rows)
    assert BlockIngestor(store, target).ingest_offset == (
        71 if 70 in header_seqs else 41
    )


def test_interrupted_repair_resumes_without_replanning(warehouse, target):
    """Both heights contain the same transaction, so a second audit would reassign it to the lower height."""
    node_blocks = [make_coinbase_block(0, "shared"), make_coinbase_block(1, "shared")]
    store = warehouse(
        node_replies=make_replies(node_blocks),
        **make_store_rows([make_coinbase_block(0, "wrong"), make_coinbase_block(1)]),
    )
    with stopped_at_rename(renames_into("block_txs.parquet")):
        repair_store(store, target)
    result = repair_store(store, target)
    assert rows(target.read(TRANSACTIONS), "txid", "block_height") == [("shared", 1)]
    assert rows(result.still_failing) == [(0, "tx_set")]
    counts = rows(
        result.changes.filter("table_name = 'outputs'"),
        "height",
        "rows_before",
        "rows_after",
        "removed_rows",
    )
    assert counts == [(0, 1, 0, 1), (1, 0, 1, 0)]


def test_rollback_restores_shared_transaction_to_canonical_block_and_is_idempotent(
    warehouse, target
):
    chain = [
        make_coinbase_block(0, "t0"),
        make_coinbase_block(1, "shared", value="2"),
        make_coinbase_block(2, "t2"),
        make_coinbase_block(3, "t3"),
        make_coinbase_block(
            1,
            "shared",
            "own",
            value="5",
            hash="loser",
            ingest_seq=10,
            time=START_OF_FEBRUARY,
        ),
        make_coinbase_block(2, hash="heir", previousblockhash="loser", ingest_seq=11),
        make_coinbase_block(7, "t7"),
    ]
    result = roll_back_stale_blocks(warehouse(**make_store_rows(chain)), target)
    assert rows(
        result.blocks,
        "block_hash",
        "tip_hash",
        "depth",
        "stale",
        "tx_rows",
        "value_change",
    ) == [
        ("b0", "b3", 0, False, 1, 0),
        ("b1", "b3", 1, False, 1, 2),
        ("b2", "b3", 2, False, 1, 0),
        ("b3", "b3", 3, False, 1, 0),
        ("b7", "b7", 0, False, 1, 0),
        ("heir", "b3", 2, True, 0, 0),
        ("loser", "b3", 1, True, 0, -10),
    ]
    assert rows(result.breaks) == [(0, "b0", None, "b3"), (7, "b7", "b6", "b7")]

    files_before = [sorted(target.read(table).inputFiles()) for table in STORE_TABLES]
    roll_back_stale_blocks(target, target)
    assert [
        sorted(target.read(table).inputFiles()) for table in STORE_TABLES
    ] == files_before
    assert column(target.read(HEADERS), "height") == [0, 1, 2, 3, 7]


def test_interrupted_rollback_resumes_and_reports_deleted_rows(warehouse, target):
    chain = [
        make_coinbase_block(0, "t0"),
        make_coinbase_block(1, "t1"),
        make_coinbase_block(2, "t2"),
        make_coinbase_block(1, "own", hash="loser", ingest_seq=10),
    ]
    store = warehouse(**make_store_rows(chain))
    with stopped_at_rename(renames_into("address_ledger.parquet")):
        roll_back_stale_blocks(store, target)
    assert not target.has(REMOVED_LEDGER_ROWS)
    result = roll_back_stale_blocks(store, target)
    assert rows(result.blocks.filter("stale"), "block_hash", "value_change") == [
        ("loser", -1)
    ]
    assert column(target.read(LEDGER), "txid") == ["t0", "t1", "t2"]
    assert column(target.read(REMOVED_LEDGER_ROWS), "txid") == ["own"]


def test_resolve_roots_matches_naive_ancestor_traversal(spark):
    rng = Random(2)
    parents = {
        node: rng.choice([node - 1] * 40 + [node // 2, 0]) if node % 400 else None
        for node in range(900)
    }
    weights = {node: rng.random() for node in parents}
    paths_to_root = {node: [node] for node in parents}
    for node, parent in parents.items():
        paths_to_root[node] += paths_to_root.get(parent, [])
    max_subtree_weights = dict(weights)
    for node, path in paths_to_root.items():
        max_subtree_weights |= {
            ancestor: max(max_subtree_weights[ancestor], weights[node])
            for ancestor in path
        }
    nodes_df = spark.createDataFrame(
        [(node, parents[node], weights[node]) for node in parents],
        ["node", "parent", "weight"],
    )
    assert rows(resolve_roots(nodes_df)) == [
        (node, path[-1], len(path) - 1, max_subtree_weights[node])
        for node, path in paths_to_root.items()
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_backfill_fills_inputs_from_stored_and_pending_outputs_and_adds_each_debit_once(
    warehouse, target
):
    funding_block = make_block(
        0,
        [tx("t0", [make_coinbase_input()], [("ann", "5"), (None, "2"), ("bob", "3")])],
    )
    tx_inputs = [
        make_input("t0", 0, None, None),
        make_input("t0", 1, "", None),
        make_input("t0", 2, "eve", None),
        make_input("t0", 3, None, None),
        make_input("t2", 0, "cy", None),
        make_input("t0", 0, "ann", "5"),
    ]
    pending_blocks = [
        make_block(
            1,
            [tx("t1", tx_inputs, []), tx("t2", [make_coinbase_input()], [("cy", "4")])],
            time=START_OF_FEBRUARY,
        )
    ]
    store_rows = make_store_rows([funding_block])
    store_rows["address_ledger"].append(make_ledger_row("cy", "input", "t1", 4, 4))
    store = warehouse(rich_blocks=pending_blocks, **store_rows)
    assert rows(backfill_prevouts(store, target).drop("txid", "block_height")) == [
        (0, "filled", "ann", 5, True),
        (1, "filled", None, 2, False),
        (2, "conflict", "eve", None, False),
        (3, "no_source", None, None, False),
        (4, "filled", "cy", 4, False),
        (5, "unchanged", "ann", 5, False),
    ]
    assert not any(column(backfill_prevouts(store, target), "debit_added"))
    added_rows = rows(
        target.read(LEDGER).exceptAll(store.read(LEDGER)),
        "address",
        "utxo_txid",
        "value_delta",
        "block_hash",
    )
    assert added_rows == [("ann", "t0", Decimal(-5), "b1")]
    assert (target.root / "completed_inputs.parquet").partitions(
        COMPLETED_INPUTS.month
    ) == [202301, 202302]


def test_interrupted_graph_repair_resumes_with_original_tip(warehouse, target):
    """An orphaned vertex sets the tip to height 2, and is itself deleted by the repair."""
    store_rows = make_store_rows(make_valid_chain())
    graph_tables = graph_rows(make_store_rows(make_valid_chain()[:2]))
    graph_tables["tx_vertices"].append({"vid": "tx:stray", "block_height": 2})
    graph_tables["tx_vertices"][0] |= {"block_time": None}
    graph_tables["input_to_tx"][0] |= {"value": 50 + 1e-10}
    graph_tables["input_to_tx"][1] |= {"value": 20.5}
    graph_tables["tx_to_output"][0] |= {"edge_rank": 8}
    store = warehouse(**store_rows, **graph_tables)
    with stopped_at_rename(renames_into("input_to_tx.upserts")):
        repair_graph(store, target)
    result = repair_graph(store, target)
    assert rows(
        result.repairs,
        "src",
        "dst",
        "action",
        "block_height",
        "value_before",
        "value_after",
    ) == [
        ("addr:bob", "tx:t2", "corrected", 1, 20.5, 20),
        ("addr:cy", "tx:t3", "added", 2, None, 19),
        ("tx:stray", "", "removed", None, None, None),
        ("tx:t0", "", "corrected", 0, None, None),
        ("tx:t0", "addr:ann", "added", 0, None, 50),
        ("tx:t0", "addr:ann", "removed", None, 50, None),
        ("tx:t3", "", "added", 2, None, None),
        ("tx:t3", "addr:dee", "added", 2, None, 18.5),
    ]
    assert result.still_differing.isEmpty() and [
        target.read(table).count() for table in GRAPH_TABLES
    ] == [4, 3, 5]
    assert 50 + 1e-10 in column(target.read(GRAPH_TABLES[1]), "value")
