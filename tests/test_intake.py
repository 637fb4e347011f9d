"""Test that backfill and streaming ingest replies exactly once and hold those after a gap. Bad replies are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

from ledgerloom.functions.ranges import HeightRange, InvalidRange
from ledgerloom.plans.block_sync import sync_blocks
from ledgerloom.plans.intake import (
    HELD_REPLIES,
    REPLY_LOG,
    unreadable_heights,
    get_pending_replies,
)
from ledgerloom.sources.tables import (
    HEADERS,
    LEDGER,
    NODE_REPLIES,
    REJECTED_REPLIES,
    STORE_TABLES,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.blocks import backfill_and_stream, follow_node
from ledgerloom.streaming.runner import StreamRunner
from tests.chain import (
    add_file,
    make_block,
    document,
    make_coinbase_input,
    make_reply,
    make_store_rows,
    tx,
)
from tests.comparing import column, rows
from tests.stopping import renames_into, stopped_at_rename

# (height, coinbase value) indexed by ``fetch_seq``; None marks a malformed reply. The store's initial tip is height 1.
REPLY_SEQUENCE = [
    (0, None),
    (1, 1),
    (2, 20),
    (3, None),
    (4, 40),
    (5, None),
    (6, 60),
    (2, 21),
    (3, 30),
    (2, None),
    (4, 41),
]
STORED = [2, 4, 7, 8, 10]


def make_coinbase_block(height: int, value: int) -> dict:
    return make_block(
        height,
        [tx(f"t{height}", [make_coinbase_input()], [("ann", str(value))])],
        ingest_seq=500 + height,
    )


def add_reply_file(
    store: Warehouse, start_seq: int, end_seq: int | None = None
) -> None:
    reply_specs = list(enumerate(REPLY_SEQUENCE))[start_seq:end_seq]
    replies = [
        make_reply(
            seq, height, document(make_coinbase_block(height, value)) if value else "{"
        )
        for seq, (height, value) in reply_specs
    ]
    add_file(Path(store.root.path), NODE_REPLIES, replies)


@pytest.fixture
def store(spark, tmp_path):
    for table in STORE_TABLES:
        add_file(
            tmp_path / "store",
            table,
            make_store_rows([make_coinbase_block(0, 1), make_coinbase_block(1, 1)])[
                table.name
            ],
        )
    return Warehouse(spark, str(tmp_path / "store"))


def assert_ingested_exactly_once(target: Warehouse) -> None:
    assert [target.read(table).count() for table in STORE_TABLES] == [
        2 + len(STORED)
    ] * 5
    assert column(target.read(HEADERS), "ingest_seq") == [
        500,
        501,
        *(502 + seq for seq in STORED),
    ]
    assert column(target.current(LEDGER), "value") == [1, 1, 21, 30, 41]
    assert rows(target.read(REJECTED_REPLIES), "fetch_seq", "reason") == [
        (seq, "malformed") for seq in (3, 5, 9)
    ]
    assert rows(target.read(HELD_REPLIES), "fetch_seq", "block.hash") == [(6, "b6")]
    assert rows(unreadable_heights(target.read(REPLY_LOG))) == [(5, 5, 1)]
    assert rows(
        get_pending_replies(target.read(REPLY_LOG)),
        "fetch_seq",
        "height",
        "behind_height",
    ) == [(6, 6, 5)]


@pytest.mark.parametrize(("handover", "per_commit"), [(11, 4), (7, 100), (2, 100)])
def test_ingestion_is_independent_of_batch_size_and_streaming_cutover(
    store, target, handover, per_commit
):
    class LateDataRunner(StreamRunner):
        def start(self, *args):
            add_reply_file(store, handover)
            add_reply_file(store, handover - 1)
            super().start(*args)

    add_reply_file(store, 0, handover)
    backfill_and_stream(store, LateDataRunner(target, once=True), per_commit=per_commit)
    assert_ingested_exactly_once(target)


def test_ingests_exactly_once_after_mid_commit_interruption_in_backfill_and_streaming(
    store, target
):
    class InterruptedStreamRunner(StreamRunner):
        def start(self, *args):
            assert rows(
                get_pending_replies(target.read(REPLY_LOG)),
                "fetch_seq",
                "behind_height",
            ) == [(4, 3), (6, 3)]
            add_reply_file(store, 7)
            with stopped_at_rename(renames_into("tx_outputs.parquet")):
                super().start(*args)

    add_reply_file(store, 0, 7)
    with stopped_at_rename(renames_into("address_ledger.parquet")):
        backfill_and_stream(store, StreamRunner(target, once=True))
    backfill_and_stream(store, InterruptedStreamRunner(target, once=True))
    intake = backfill_and_stream(store, StreamRunner(target, once=True))
    assert_ingested_exactly_once(target)
    assert rows(intake.stored_blocks(), "height", "inserts", "net_value") == [
        (2, 2, 21),
        (3, 1, 30),
        (4, 2, 41),
    ]
    with pytest.raises(InvalidRange, match="from height 2"):
        backfill_and_stream(store, StreamRunner(target, once=True), start=0)


def test_stream_ingests_remaining_replies_after_partial_sync(target):
    add_reply_file(target, 0)
    sync_blocks(target, target, HeightRange(3, 4))
    follow_node(target.stream(NODE_REPLIES), StreamRunner(target, once=True))
    assert column(target.read(LEDGER), "value") == [1, 20, 21, 30, 41, 60]
    assert column(target.read(REJECTED_REPLIES), "fetch_seq") == [0, 3, 5, 9]
    assert column(
        target.read(REPLY_LOG).filter("outcome = 'superseded'"), "fetch_seq"
    ) == [4]


def test_pending_replies_match_brute_force(spark):
    rng = Random(1)
    seqs = sorted(rng.sample(range(-9_000, 30_000), 400))
    log = [
        (
            seq,
            index // 3 + rng.randrange(-40, 9),
            rng.choice(["held", "rejected", "stored"]),
        )
        for index, seq in enumerate(seqs)
    ]
    readable_heights = {height for _, height, outcome in log if outcome != "rejected"}

    def find_lowest_gap(seq: int, height: int) -> int | None:
        return min(
            (
                other_height
                for other_seq, other_height, _ in log
                if other_seq < seq
                and other_height < height
                and other_height not in readable_heights
            ),
            default=None,
        )

    expected = [
        (seq, height, outcome, find_lowest_gap(seq, height))
        for seq, height, outcome in log
        if outcome == "held"
    ]
    assert (
        rows(get_pending_replies(spark.createDataFrame(log, REPLY_LOG.schema)))
        == expected
    )
    assert (
        1 < sum(behind_height is None for *_, behind_height in expected) < len(expected)
    )
