"""Streaming results must match a full batch run despite out-of-order input, restarts and replays."""

from __future__ import annotations

import os
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.graph.model import Graph
from ledgerloom.graph.summaries import compute_vertex_degrees
from ledgerloom.ledger.blocks import compute_table_totals
from ledgerloom.plans.block_sync import append_blocks, sync_blocks
from ledgerloom.plans.queries import rebuild_downstream_tables
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import materialize, get_shared_folder
from ledgerloom.sources.tables import LEDGER
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.statements import get_query_sql
from ledgerloom.streaming import blocks, graph, queries, views
from ledgerloom.streaming.runner import StreamRunner
from tests.chain import (
    SECONDS_PER_DAY,
    START_OF_FEBRUARY,
    add_file,
    make_block,
    document,
    make_ledger_row,
    make_coinbase_input,
    make_replies,
    make_reply,
    make_valid_chain,
    tx,
)
from tests.comparing import assert_matches_sql, column, measured, rows
from tests.rough import generate_fuzzed_tables

pytestmark = pytest.mark.usefixtures("without_broadcasts")

FUZZED_TABLES = generate_fuzzed_tables(seed=1)


class FaultInjectingRunner(StreamRunner):
    """Fail each query after its second micro-batch is written but before it is committed, then restart it."""

    def start(self, name, stream, handle_batch):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made to fail")

        try:
            super().start(name, stream, handle_then_fail)
        except StreamingQueryException as error:
            assert "made to fail" in str(error)
            super().start(name, stream, handle_batch)


@pytest.fixture
def arrivals(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "arrivals"))


@pytest.fixture
def in_three_pieces(arrivals, target):
    """Return a generator function that writes a table as three files, yielding a stream and a new runner after each."""

    def write_in_chunks(table):
        for chunk_index in range(3):
            add_file(
                Path(arrivals.root.path),
                table,
                FUZZED_TABLES[table.name][chunk_index::3],
            )
            yield arrivals.stream(table), FaultInjectingRunner(target, once=True)

    return write_in_chunks


def track_all_views(source, runner):
    for view in (views.BALANCES, views.BLOCK_ACTIVITY, views.UNSPENT_COINS):
        views.track(view, source, runner)


def test_node_reply_stream_matches_batch_sql(in_three_pieces, target, rough_root):
    for stream, runner in in_three_pieces(tables.NODE_REPLIES):
        blocks.follow_node(stream, runner)
    totals_df = compute_table_totals(
        {table: target.current(table) for table in tables.STORE_TABLES}
    )
    assert_matches_sql(totals_df, rough_root, get_query_sql(queries.stream_sync_blocks))
    loaded_seqs = column(target.read(tables.HEADERS), "ingest_seq")
    rejected_seqs = column(target.read(tables.REJECTED_REPLIES), "fetch_seq")
    assert sorted([*loaded_seqs, *rejected_seqs]) == list(
        range(len(FUZZED_TABLES["node_replies"]))
    )


def test_nested_block_stream_matches_batch_sql(in_three_pieces, target, rough_root):
    for stream, runner in in_three_pieces(tables.NESTED_BLOCKS):
        blocks.follow_blocks(stream, runner)
        blocks.check_blocks(stream, runner)
    totals_df = compute_table_totals(
        {table: target.current(table) for table in tables.DOWNSTREAM_TABLES}
    )
    assert_matches_sql(totals_df, rough_root, get_query_sql(rebuild_downstream_tables))
    assert target.read(tables.TRANSACTIONS).count() == sum(
        len(block["tx"]) for block in FUZZED_TABLES["rich_blocks"]
    )
    assert_matches_sql(
        target.read(blocks.BLOCK_FINDINGS),
        rough_root,
        get_query_sql(queries.stream_block_checks),
    )


def test_corrections_retract_results_of_earlier_batches(arrivals, target):
    def ingest_and_read_views(*ledger_rows):
        add_file(Path(arrivals.root.path), LEDGER, list(ledger_rows))
        track_all_views(arrivals, StreamRunner(target, once=True))
        activity = rows(
            target.read(views.BLOCK_ACTIVITY),
            "block_height",
            "ledger_rows",
            "unique_addresses",
        )
        return (
            rows(target.read(views.BALANCES)),
            column(target.read(views.UNSPENT_COINS), "txid"),
            activity,
        )

    t1_credit, t2_credit = (
        make_ledger_row("ann", "output", txid, 0, value)
        for txid, value in [("t1", 5), ("t2", 7)]
    )
    early_debit = make_ledger_row(
        "ann", "input", "t3", 0, 5, utxo_txid="t1", block_height=9, ingest_seq=1
    )
    assert ingest_and_read_views(early_debit, t2_credit) == (
        [("ann", 2, 2, 9)],
        ["t2"],
        [(0, 1, 1), (9, 1, 1)],
    )
    assert ingest_and_read_views(t1_credit, t2_credit) == (
        [("ann", 7, 3, 9)],
        ["t2"],
        [(0, 2, 1), (9, 1, 1)],
    )

    corrected_debit = make_ledger_row(
        "ann", "input", "t3", 0, 7, utxo_txid="t2", block_height=4, revision=1
    )
    stale_debit = early_debit | {"ingest_seq": 8}
    assert ingest_and_read_views(corrected_debit, stale_debit) == (
        [("ann", 5, 3, 4)],
        ["t1"],
        [(0, 2, 1), (4, 1, 1)],
    )


def test_empty_source_produces_empty_tables(spark, arrivals):
    arrivals.create(LEDGER)
    assert queries.stream_sync_graph(spark, arrivals.root.path).isEmpty()
    assert queries.stream_unspent_outputs(spark, arrivals.root.path).isEmpty()


def test_late_file_with_year_old_mtime_is_processed(arrivals, target):
    root = Path(arrivals.root.path)
    add_file(
        root, LEDGER, [make_ledger_row("ann", "output", "t9", 0, 5, block_height=9)]
    )
    views.track_first_appearances(arrivals, StreamRunner(target, once=True))
    late_file = add_file(
        root, LEDGER, [make_ledger_row("ann", "output", "t1", 0, 5, block_height=1)]
    )
    os.utime(late_file, (time.time() - 365 * SECONDS_PER_DAY,) * 2)
    views.track_first_appearances(arrivals, StreamRunner(target, once=True))
    assert column(target.read(views.FIRST_APPEARANCES), "first_txid") == ["t1"]


def test_polling_streams_propagate_replies_to_balances_in_one_warehouse(target):
    target.create(tables.NODE_REPLIES)
    runner = StreamRunner(target, poll_seconds=1)
    try:
        blocks.follow_node(
            target.stream(tables.NODE_REPLIES, files_per_batch=1), runner
        )
        views.track(views.BALANCES, target, runner)
        for chunk_index in range(2):
            add_file(
                Path(target.root.path),
                tables.NODE_REPLIES,
                make_replies(make_valid_chain())[chunk_index::2],
            )
        expected = [0, 0, Decimal("18.5"), Decimal("79.99999999")]
        deadline = time.monotonic() + 300
        while (
            column(target.read(views.BALANCES, missing_ok=True), "balance") != expected
        ):
            assert time.monotonic() < deadline and all(
                query.isActive for query in runner.queries
            )
            time.sleep(0.5)
    finally:
        runner.stop()


def test_stream_resumes_where_batch_sync_ended(warehouse, target):
    def make_coinbase_block(value: str, **overrides):
        return make_block(
            0, [tx("t0", [make_coinbase_input()], [("ann", value)])], ntx=2, **overrides
        )

    def write_reply(fetch_seq: int, value: str) -> None:
        add_file(
            Path(target.root.path),
            tables.NODE_REPLIES,
            [make_reply(fetch_seq, 0, document(make_coinbase_block(value)))],
        )

    append_blocks(
        warehouse(rich_blocks=[make_coinbase_block("3", ingest_seq=100)]).read(
            tables.NESTED_BLOCKS
        ),
        target,
    )
    write_reply(1, "5")
    sync_blocks(target, target)
    write_reply(2, "7")
    blocks.follow_node(
        target.stream(tables.NODE_REPLIES), StreamRunner(target, once=True)
    )
    assert column(target.current(LEDGER), "value") == [7] and column(
        target.read(LEDGER), "value"
    ) == [3, 5, 7]

    write_reply(3, "6")
    sync_blocks(target, target)
    assert column(target.current(LEDGER), "value") == [6]


def test_graph_stream_is_stateless_and_ignores_stale_row_after_compaction(
    arrivals, target
):
    def ingest_and_read_degrees(value: int, revision: int) -> list[tuple]:
        row = make_ledger_row(
            "ann", "output", "t1", 0, value, block_height=value, revision=revision
        )
        add_file(Path(arrivals.root.path), LEDGER, [row])
        graph.follow_ledger_into_graph(arrivals, StreamRunner(target, once=True))
        return rows(
            compute_vertex_degrees(Graph.read(target)), "block_height", "output_value"
        )

    assert ingest_and_read_degrees(5, revision=1) == [(5, 5)]
    for table in (tables.TX_VERTICES, *tables.WIDE_EDGE_TABLES):
        target.compact(table)
    assert ingest_and_read_degrees(9, revision=0) == [
        (5, 5)
    ] and ingest_and_read_degrees(2, revision=2) == [(2, 2)]
    assert "state" not in (target.root / "_checkpoints/graph").names()


def test_views_are_stateless_and_correction_reads_only_affected_months(
    arrivals, target, monkeypatch
):
    # Undo the without_broadcasts patch so that these batches take the small-batch path.
    monkeypatch.undo()

    def write_outputs(height: int, txid: str, revision: int = 0) -> None:
        overrides = dict(
            block_height=height,
            block_time=START_OF_FEBRUARY + 31 * SECONDS_PER_DAY * height,
            revision=revision,
        )
        add_file(
            Path(arrivals.root.path),
            LEDGER,
            [
                make_ledger_row("hub", "output", txid, n, 1, **overrides)
                for n in range(100)
            ],
        )

    for height in range(6):
        write_outputs(height, f"t{height}")
    runner = StreamRunner(target, once=True)
    views.track(views.BALANCES, arrivals, runner, files_per_batch=1)
    assert [
        progress["stateOperators"] for progress in runner.queries[0].recentProgress
    ] == [[]] * 6

    write_outputs(4, "t5", revision=1)
    with measured("arrivals") as metrics:
        views.track(views.BALANCES, arrivals, StreamRunner(target, once=True))
    assert rows(target.read(views.BALANCES)) == [("hub", 600, 600, 4)]
    # Both versions of the transaction (200 rows) identify the affected months, which hold three files (300 rows).
    assert metrics.rows == 200 + 300


def test_data_materialized_by_handler_is_deleted_after_batch(spark, arrivals, target):
    add_file(Path(arrivals.root.path), LEDGER, FUZZED_TABLES[LEDGER.name])
    initial_dirs = get_shared_folder(spark).names()
    counts = []
    runner = StreamRunner(target, once=True)
    runner.start(
        "count",
        arrivals.stream(LEDGER),
        lambda batch_df, _: counts.append(materialize(batch_df).count()),
    )
    assert (
        counts == [len(FUZZED_TABLES[LEDGER.name])]
        and get_shared_folder(spark).names() == initial_dirs
    )
