"""Tests for syncing, rebuilding, merging and compacting the flat tables, including crash recovery and reruns."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.functions.ranges import HeightRange
from ledgerloom.ledger.balances import balances
from ledgerloom.plans import rebuild
from ledgerloom.plans.block_sync import normalise_replies, sync_blocks
from ledgerloom.plans.ledger_upkeep import compact_ledger, merge_blocks
from ledgerloom.sources.tables import (
    DOWNSTREAM_TABLES,
    HEADERS,
    LEDGER,
    NESTED_BLOCKS,
    NESTED_PAYMENTS,
    NODE_REPLIES,
    REJECTED_REPLIES,
    STORE_TABLES,
)
from ledgerloom.sources.warehouse import Warehouse
from tests.chain import (
    START_OF_FEBRUARY,
    add_file,
    make_block,
    document,
    make_coinbase_input,
    make_replies,
    make_reply,
    make_valid_chain,
    make_store_rows,
    tx,
)
from tests.comparing import column, rows
from tests.stopping import renames_into, stopped_at_rename

CHAIN = make_valid_chain()
EXPECTED_BALANCES = [
    ("ann", Decimal("79.99999999")),
    ("bob", 0),
    ("cy", 0),
    ("dee", Decimal("18.5")),
]


def snapshot_tables(store: Warehouse, tables=STORE_TABLES) -> list[list]:
    return [column(store.current(table), "to_json(struct(*))") for table in tables]


def test_sync_writes_monthly_partitions_and_is_idempotent(warehouse, target):
    store = warehouse(node_replies=make_replies(CHAIN))
    assert column(sync_blocks(store, target).synced, "height") == [0, 1, 2, 3]
    expected = warehouse(**make_store_rows(CHAIN))
    assert snapshot_tables(target, DOWNSTREAM_TABLES) == snapshot_tables(
        expected, DOWNSTREAM_TABLES
    )
    for table in STORE_TABLES:
        assert (target.root / f"{table.name}.parquet").partitions(table.month) == [
            202301,
            202302,
        ]

    rerun = sync_blocks(store, target)
    assert (rerun.start, rerun.synced.count(), target.read(HEADERS).count()) == (
        4,
        0,
        4,
    )


def test_in_place_sync_stops_before_unreadable_height_and_resumes_once_readable(target):
    root = Path(target.root.path)
    replies = make_replies(CHAIN)
    replies[2]["doc"] = ""
    add_file(root, NODE_REPLIES, replies)
    first_run = sync_blocks(target, target)
    assert (first_run.failed_height, first_run.failure) == (2, "no_document")
    assert column(target.read(HEADERS), "height") == [0, 1]

    add_file(root, NODE_REPLIES, [make_reply(9, 2, document(CHAIN[2]))])
    second_run = sync_blocks(target, target)
    assert (second_run.failed_height, column(second_run.synced, "height")) == (
        None,
        [2, 3],
    )
    assert rows(balances(target.current(LEDGER))) == EXPECTED_BALANCES


def test_partially_written_tip_is_reloaded_with_higher_ingest_seq(warehouse, target):
    partial_block = CHAIN[1] | {"tx": CHAIN[1]["tx"][:1], "ingest_seq": 700}
    store = warehouse(
        node_replies=make_replies(CHAIN), **make_store_rows([CHAIN[0], partial_block])
    )
    assert column(sync_blocks(store, target).synced, "height") == [1, 2, 3]
    assert min(column(target.read(LEDGER), "ingest_seq")) > 700


@pytest.mark.parametrize("lost", [HEADERS, LEDGER], ids=lambda table: table.name)
def test_sync_retried_after_crash_matches_uninterrupted_run(
    spark, warehouse, target, lost
):
    store = warehouse(
        node_replies=make_replies(CHAIN), **make_store_rows([CHAIN[0] | {"tx": []}])
    )
    with stopped_at_rename(renames_into(f"{lost.name}.parquet")):
        sync_blocks(store, target)
    sync_blocks(store, target)

    baseline = Warehouse.scratch(spark)
    sync_blocks(store, baseline)
    assert snapshot_tables(target) == snapshot_tables(baseline)
    assert all(
        target.read(table).count() == baseline.read(table).count()
        for table in STORE_TABLES
    )
    assert sync_blocks(store, target, dry_run=True).start == 4


def test_dry_run_over_height_range_writes_nothing(warehouse, target):
    result = sync_blocks(
        warehouse(node_replies=make_replies(CHAIN)),
        target,
        HeightRange(1, 2),
        dry_run=True,
    )
    block_stats = rows(result.synced, "height", "block_month", "tx_rows", "ledger_rows")
    assert block_stats == [(1, 202301, 2, 5), (2, 202302, 1, 2)]
    assert not target.root.exists()


def test_replies_are_stored_as_blocks_or_quarantined(warehouse, target):
    store = warehouse(
        node_replies=[
            *make_replies(CHAIN),
            make_reply(8, 4, "{"),
            make_reply(9, 5, None),
        ]
    )
    normalise_replies(store.read(NODE_REPLIES), target)
    assert rows(target.read(NESTED_BLOCKS), "height", "revision") == [
        (height, 0) for height in range(4)
    ]
    assert rows(target.read(REJECTED_REPLIES)) == [
        (8, 4, "malformed", "{"),
        (9, 5, "no_document", None),
    ]


def test_rebuild_overwrites_previous_output(warehouse, target):
    rebuild.rebuild_downstream(warehouse(rich_blocks=CHAIN), target)
    store = warehouse(rich_blocks=CHAIN[:2], **make_store_rows(CHAIN[:2]))
    rebuild.rebuild_downstream(store, target)
    assert snapshot_tables(target, DOWNSTREAM_TABLES) == snapshot_tables(
        store, DOWNSTREAM_TABLES
    )
    assert target.read(LEDGER).count() == store.read(LEDGER).count()


def test_blocks_to_graph_reports_row_counts_and_overlong_ids(warehouse, target):
    long_address = "é" * 48
    chain = [
        *CHAIN,
        make_block(
            4,
            [tx("t5", [make_coinbase_input()], [(long_address, "1"), ("x" * 95, "1")])],
        ),
    ]
    result = rebuild.blocks_to_graph(warehouse(rich_blocks=chain * 2), target)
    assert result.rows == {"tx": 6, "input_to_tx": 3, "tx_to_output": 8}
    assert rows(result.overlong_ids) == [(f"addr:{long_address}", 101)]


def test_rebuild_graph_raises_on_row_count_mismatch(warehouse, monkeypatch):
    original_fn = rebuild.transaction_vertices
    monkeypatch.setattr(
        rebuild,
        "transaction_vertices",
        lambda df: original_fn(df).filter("txid <> 't1'"),
    )
    with pytest.raises(rebuild.CountMismatchError, match="tx: 4 of 5"):
        rebuild.rebuild_graph(warehouse(**make_store_rows(CHAIN)))


def test_merge_moves_key_to_new_month_partition_and_is_idempotent(warehouse, target):
    corrected = CHAIN[0] | {"revision": 1, "time": START_OF_FEBRUARY}
    stale = CHAIN[2] | {"ingest_seq": -1, "hash": "stale"}
    store = warehouse(
        rich_blocks=[corrected, stale, CHAIN[3]], **make_store_rows(CHAIN[:3])
    )
    batch_df = store.read(NESTED_PAYMENTS)
    outcomes = rows(merge_blocks(batch_df, store, target), "txid", "outcome")
    assert outcomes == [
        ("t0", "replaced"),
        ("t3", "kept"),
        ("t3", "kept"),
        ("t4", "added"),
    ]
    expected = snapshot_tables(
        warehouse(**make_store_rows([corrected, *CHAIN[1:]])), [LEDGER]
    )
    assert snapshot_tables(target, [LEDGER]) == expected

    assert set(column(merge_blocks(batch_df, target, target), "outcome")) == {"kept"}
    assert snapshot_tables(target, [LEDGER]) == expected


def test_compact_ledger_sorts_within_partitions_and_can_run_in_place(
    spark, rough_root, target
):
    store = Warehouse(spark, rough_root)
    compact_ledger(store, target)
    assert set(column(compact_ledger(target, target), "versions")) == {1}
    assert rows(target.read(LEDGER)) == rows(store.current(LEDGER))
    for partition_dir in Path(target.root.path, "address_ledger.parquet").glob(
        "address_month=*"
    ):
        stored_rows = [
            row
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        sort_keys = [
            tuple(row[name] for name in LEDGER.sorted_by) for row in stored_rows
        ]
        assert sort_keys == sorted(sort_keys)
