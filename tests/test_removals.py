"""After ledger deletes, streaming jobs must match a run over only the remaining rows. All data is synthetic."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.graph.model import Graph
from ledgerloom.graph.projection import (
    build_address_vertices,
    get_loadable_rows,
    get_skipped_rows,
)
from ledgerloom.graph.summaries import compute_vertex_degrees
from ledgerloom.plans.store_repair import repair_store
from ledgerloom.session import run_concurrently
from ledgerloom.sources.tables import (
    ADDRESS_VERTICES,
    LEDGER,
    SKIPPED_LEDGER_ROWS,
    STORE_TABLES,
    TX_VERTICES,
    WIDE_EDGE_TABLES,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import graph, queries, views
from ledgerloom.streaming.runner import StreamRunner
from tests.chain import (
    START_OF_FEBRUARY,
    make_block,
    make_ledger_row,
    make_coinbase_input,
    make_replies,
    make_store_rows,
    tx,
)
from tests.comparing import rows

STREAMING_JOBS = [
    graph.follow_ledger_into_graph,
    views.track_first_appearances,
    *(
        partial(views.track, view)
        for view in (views.BALANCES, views.BLOCK_ACTIVITY, views.UNSPENT_COINS)
    ),
]


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def ledger_of(warehouse):
    return lambda *ledger_rows: warehouse(address_ledger=list(ledger_rows)).read(LEDGER)


def remove(store: Warehouse, condition: str) -> None:
    with store.changing(LEDGER) as changes:
        changes.remove(LEDGER, store.read(LEDGER).filter(condition))


def test_deleted_row_does_not_supersede_later_inserts(store, target, ledger_of):
    def run_streams() -> tuple[list, list]:
        run_concurrently(
            store.spark,
            lambda job: job(store, StreamRunner(target, once=True)),
            STREAMING_JOBS[:2],
        )
        degrees = rows(
            compute_vertex_degrees(Graph.read(target)), "block_height", "output_value"
        )
        return degrees, rows(target.read(views.FIRST_APPEARANCES), "first_height")

    store.append(
        LEDGER,
        ledger_of(
            make_ledger_row("ann", "output", "t1", 0, 9, block_height=1, revision=7)
        ),
    )
    assert run_streams() == ([(1, 9)], [(1,)])
    run_concurrently(store.spark, target.compact, [TX_VERTICES, *WIDE_EDGE_TABLES])
    remove(store, "revision = 7")
    assert run_streams() == ([], []) and target.read(ADDRESS_VERTICES).isEmpty()
    store.append(
        LEDGER, ledger_of(make_ledger_row("ann", "output", "t1", 0, 5, block_height=2))
    )
    assert run_streams() == ([(2, 5)], [(2,)])


def test_balances_recover_after_repair_replaces_files_of_uncommitted_batch(
    store, target, warehouse
):
    class FailingStreamRunner(StreamRunner):
        def start(self, name, stream, handle_batch):
            def handle_then_fail(batch_df, batch_id):
                handle_batch(batch_df, batch_id)
                raise RuntimeError("made to fail")

            super().start(name, stream, handle_then_fail)

    def make_payment_block(height: int, address: str, value: str, **fields) -> dict:
        return make_block(
            height,
            [tx(f"to {address}", [make_coinbase_input()], [(address, value)])],
            **fields,
        )

    node_blocks = [make_payment_block(0, "ann", "1"), make_payment_block(1, "bob", "2")]
    source = warehouse(
        node_replies=make_replies(node_blocks),
        **make_store_rows(
            [node_blocks[0], make_payment_block(1, "eve", "8", time=START_OF_FEBRUARY)]
        ),
    )
    store.adopt(source, STORE_TABLES)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        views.track(views.BALANCES, store, FailingStreamRunner(target, once=True))
    assert rows(target.read(views.BALANCES), "address", "balance") == [
        ("ann", 1),
        ("eve", 8),
    ]
    repair_store(source, store)
    views.track(views.BALANCES, store, StreamRunner(target, once=True))
    assert rows(target.read(views.BALANCES), "address", "balance") == [
        ("ann", 1),
        ("bob", 2),
    ]
